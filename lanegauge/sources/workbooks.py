"""Distributed reader for Excel workbooks.

Spark has no Excel source, so each task unzips its own workbooks and streams the cell values of
their first sheets. A workbook is not splittable, but the format caps a sheet at 1,048,576 rows.
Cells are returned as strings; validation and casting are left to Spark expressions.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched
from string import digits
from typing import IO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanegauge.cluster import register_pickle_by_value
from lanegauge.schema import RAW_SCHEMA, REQUIRED_HEADERS

register_pickle_by_value(__name__)

_HEADER_ROW = 1
_ROWS_PER_BATCH = 10_000
# Small chunks keep few elements alive; otherwise garbage collection takes half the run time.
_CHUNK_BYTES = 16_384
# Matches a row's start tag and the plain cells after it (no formulas, rich text or XML escapes).
_PLAIN_ROW = re.compile(
    rb'(<row(?: [^<>]*")?>)((?:<c r="[A-Z]{1,3}+[0-9]++"(?: s="[0-9]++"|)(?:'
    rb'(?:>| t="[sn]">)<v>[^<>&]*+</v></c>| t="inlineStr"><is><t>[^<>&]*+</t></is></c>|/>'
    rb"))++)"
)
# Captures a plain cell's column letters, shared-string flag and text.
_PLAIN_CELL = re.compile(
    r'<c r="([A-Z]++)[^t>]*+(?:t="(s)"|[^>]*+)>(?:<v>|<is><t>|)([^<]*+)'
)
# Shared-string equivalents: an end tag with the plain strings after it, and each string's text.
_PLAIN_STRINGS = re.compile(rb"(</si>)((?:<si><t>[^<>&]*+</t></si>)++)")
_PLAIN_STRING = re.compile(r"<t>([^<]*+)")
_RECORD_SCHEMA = f"row_no bigint, readable boolean, header array<string>, row_count bigint, {RAW_SCHEMA}"
# Exceptions raised by truncated, encrypted, corrupt and non-XLSX files.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def read_workbooks(workbooks: DataFrame, with_rows: bool = True) -> DataFrame:
    """Decode the binary ``content`` column into records, passing the other columns through.

    Each workbook produces one summary record with ``readable``, ``header`` and ``row_count``.
    If ``with_rows`` is true, it also produces one record per data row, with its ``row_no`` and
    the required cells as strings. Corruption may only be detected at the end of a file, so rows
    are valid only if the summary record marks the workbook as readable.
    """
    record_schema = StructType.fromDDL(_RECORD_SCHEMA)
    schema = StructType(workbooks.drop("content").schema.fields + record_schema.fields)
    record_types = to_arrow_schema(record_schema).types

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = (
                (workbook_index, *record)
                for workbook_index, content in enumerate(batch["content"])
                for record in _decode_workbook(content.as_py(), with_rows)
            )
            for chunk in batched(decoded, _ROWS_PER_BATCH):
                workbook_indices, *columns = zip(*chunk, strict=True)
                passthrough = (
                    batch.drop_columns("content").take(list(workbook_indices)).columns
                )
                record_arrays = list(map(pa.array, columns, record_types))
                yield pa.record_batch(passthrough + record_arrays, schema.names)

    return workbooks.mapInArrow(decode_batches, schema)


def is_workbook_summary() -> Column:
    """Return whether a :func:`read_workbooks` record is a workbook summary, not a data row."""
    return col("readable").isNotNull()


def _decode_workbook(content: bytes, with_rows: bool) -> Iterator[tuple]:
    header, row_count, null_cells = {}, 0, [None] * len(REQUIRED_HEADERS)
    required_columns = null_cells
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for row_no, cells in _iter_first_sheet_rows(archive):
                if row_no == _HEADER_ROW:
                    header = dict(sorted(cells.items()))
                    first_column = {
                        name: column for column, name in reversed(header.items())
                    }
                    required_columns = [
                        first_column.get(name) for name in REQUIRED_HEADERS
                    ]
                    continue
                row_count += 1
                if with_rows:
                    yield row_no, None, None, None, *map(cells.get, required_columns)
    except _DAMAGE:
        yield None, False, None, None, *null_cells
    else:
        yield None, True, list(header.values()), row_count, *null_cells


def _iter_first_sheet_rows(
    archive: zipfile.ZipFile,
) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each non-empty row's number and its non-empty cells, keyed by column number."""
    workbook_part = dict(_read_relationships(archive, "").values())["officeDocument"]
    parts = _read_relationships(archive, workbook_part)
    workbook = ElementTree.fromstring(archive.read(workbook_part))
    namespace = workbook.tag.removesuffix("workbook")
    first_sheet = workbook.findall(f"{namespace}sheets/{namespace}sheet")[0]
    rel_id = {key.rpartition("}")[2]: value for key, value in first_sheet.items()}["id"]

    strings_part = dict(parts.values()).get("sharedStrings")
    strings = (
        _read_shared_strings(archive, strings_part, namespace) if strings_part else []
    )

    row_no, column_numbers = 0, _ColumnNumberCache()
    value_tag = f"{namespace}v"
    inline_tag = f"{namespace}is"
    plain_tag = f"{namespace}plainRun"
    for row in _iter_child_elements(
        archive, parts[rel_id][1], f"*/{namespace}sheetData", _PLAIN_ROW
    ):
        row_no = int(row.get("r", row_no + 1))
        column = 0
        cells = {}
        for cell in row:
            if cell.tag == plain_tag:
                for letters, shared_flag, text in _PLAIN_CELL.findall(cell.text or ""):
                    column = column_numbers[letters]
                    if shared_flag and text:
                        text = strings[int(text)]
                    if text:
                        cells[column] = text
                continue
            address = cell.get("r")
            cell_type = cell.get("t")
            text = cell.findtext(value_tag)
            column = column_numbers[address.rstrip(digits)] if address else column + 1
            if cell_type == "inlineStr":
                text = "".join(
                    [
                        _extract_rich_text(item, namespace)
                        for item in cell.findall(inline_tag)
                    ]
                )
            elif cell_type == "s" and text:
                text = strings[int(text)]
            if text:
                cells[column] = text
        if cells:
            yield row_no, cells


def _read_shared_strings(
    archive: zipfile.ZipFile, part: str, namespace: str
) -> list[str]:
    strings = []
    for item in _iter_child_elements(archive, part, f"{namespace}sst", _PLAIN_STRINGS):
        if item.tag == f"{namespace}plainRun":
            strings += _PLAIN_STRING.findall(item.text or "")
        else:
            strings.append(_extract_rich_text(item, namespace))
    return strings


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Map each of a part's relationship IDs to its type and target path."""
    folder, name = posixpath.split(part)
    rels = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.attrib["Id"]: (
            rel.attrib["Type"].rpartition("/")[2],
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in rels
    }


def _iter_child_elements(
    archive: zipfile.ZipFile, part: str, path: str, plain_pattern: re.Pattern[bytes]
) -> Iterator[ElementTree.Element]:
    """Yield the children of the element at ``path``, keeping one chunk in memory at a time."""
    builder = ElementTree.TreeBuilder()
    # The parser builds the tree under this wrapper element, which exposes it during parsing.
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        for chunk in _iter_collapsed_chunks(stream, plain_pattern):
            parser.feed(chunk)
            for parent in document.findall(path):
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.findall(f"{path}/*")


def _iter_collapsed_chunks(
    stream: IO[bytes], plain_pattern: re.Pattern[bytes]
) -> Iterator[bytes]:
    """Yield XML chunks with each run of plain cells or strings collapsed into one ``plainRun``.

    Building an element for each one is much slower than scanning the run's text. The parser still
    checks the whole part, and builds elements for anything that is not plain or spans chunks.
    """
    can_collapse, last_byte = True, b""
    while chunk := stream.read(_CHUNK_BYTES):
        # Matching tags as raw bytes is unsafe after a doctype, in a CDATA section or in UTF-16.
        can_collapse = (
            can_collapse and b"<!" not in last_byte + chunk and b"\0" not in chunk
        )
        last_byte = chunk[-1:]
        yield plain_pattern.sub(_collapse_plain_run, chunk) if can_collapse else chunk


def _collapse_plain_run(run: re.Match[bytes]) -> bytes:
    return b"%b<plainRun><![CDATA[%b]]></plainRun>" % run.groups()


def _extract_rich_text(item: ElementTree.Element, namespace: str) -> str:
    """Concatenate a string's plain text and rich-text runs, excluding phonetic hints."""
    runs = [item, *item.findall(f"{namespace}r")]
    return "".join([run.findtext(f"{namespace}t", "") for run in runs])


class _ColumnNumberCache(dict):
    """Memoized mapping from column letters to 1-based column numbers (A is 1)."""

    def __missing__(self, letters: str) -> int:
        self[letters] = (
            self[letters[:-1]] * 26 + ord(letters[-1]) - ord("A") + 1 if letters else 0
        )
        return self[letters]
