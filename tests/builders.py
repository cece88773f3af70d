"""Builders for small test inputs. All towns, prices and files are synthetic."""

import io
import json
import zipfile
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lanegauge.schema import FIELDS, REQUIRED_HEADERS
from lanegauge.sources.landing import Landing
from lanegauge.sources.tables import SCHEMAS, table_path

NOON = datetime(2025, 1, 1, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def month(offset: int) -> int:
    """Return the month key ``offset`` months after January 2021."""
    return (2021 + offset // 12) * 100 + offset % 12 + 1


def make_shipment(
    month_key: int = 202101, lane: str = "A → B", rate: float = 100.0, **columns
) -> dict:
    """Build an eligible row priced at ``rate`` per tonne-kilometre, with ``columns`` overrides."""
    origin, destination = lane.split(" → ")
    row = {
        "month_key": month_key,
        "vehicle_config": "Tractocamión 3S3",
        "origin_code": 1,
        "origin_name": origin,
        "dest_code": 2,
        "dest_name": destination,
        "commodity_code": 10,
        "commodity": "MAIZ",
        "trips": 1,
        "kg": 30_000.0 * (columns.get("trips") or 1),
        "km": 500.0,
        "zero_value_trips": 0,
        "liquid_trips": 0,
        "gallons": 0.0,
        "return_km": 0.0,
        "return_kg": 0.0,
        **columns,
    }
    return {"paid": rate * (row["kg"] or 1000.0) / 1000 * (row["km"] or 1.0), **row}


def make_lane_series(lane: str, rates: Iterable[float | None], **columns) -> list[dict]:
    """Build one row per month for a lane, starting in January 2021. None skips the month."""
    return [
        make_shipment(month(i), lane, rate, **columns)
        for i, rate in enumerate(rates)
        if rate
    ]


def as_cells(row: dict, **cells: str | None) -> dict:
    """Convert a shipment to workbook text cells, applying ``cells`` as overrides."""
    defaults = {
        f.cell: None if row[f.name] is None else str(row[f.name]) for f in FIELDS
    }
    return {**defaults, **cells}


def download_file_name(month_key: int, suffix: str = "") -> str:
    return f"EstadisticasRNDC_{month_key}{suffix}.xlsx"


def drop(
    month_key: int, size: int = 10, name: str = "", header=REQUIRED_HEADERS, **cells
) -> dict:
    """Build a landing file of valid rows, applying ``cells`` as overrides to the first row."""
    rows = [
        as_cells(make_shipment(month_key), **({} if i else cells)) for i in range(size)
    ]
    return {
        "file_name": name or download_file_name(month_key),
        "header": header,
        "rows": rows,
    }


def make_landing_file_from_shipments(shipments: Sequence[dict], **file_kwargs) -> dict:
    """Build a landing file from shipments, named after the first shipment's month."""
    return {
        **drop(shipments[0]["month_key"], **file_kwargs),
        "rows": list(map(as_cells, shipments)),
    }


def make_landing_tables(landing_files: Sequence[dict]) -> dict[str, list[dict]]:
    """Build the ``drop_files`` and ``drop_rows`` tables. File IDs start at 1."""
    files = [
        {"file_id": i, "landed_at": NOON, **file}
        for i, file in enumerate(landing_files, 1)
    ]
    rows = [
        {"file_id": file["file_id"], **row} for file in files for row in file["rows"]
    ]
    return {
        "drop_files": files,
        "drop_rows": [{"row_id": i, **r} for i, r in enumerate(rows)],
    }


def make_landing(spark: SparkSession, *files: dict) -> Landing:
    return Landing.from_tables(
        *(make_df(spark, *table) for table in make_landing_tables(files).items())
    )


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    fields = [column.split(" ") for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def make_single_column_df(
    spark: SparkSession, values: Sequence, data_type: str
) -> DataFrame:
    """Build a DataFrame with a single ``value`` column, preserving input order."""
    return spark.createDataFrame(
        pa.table({"value": pa.array(values, _ARROW_TYPES[data_type])})
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``folder``. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def get_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Return the modification time of each data file under ``folder``, for detecting rewrites."""
    return {
        path: path.stat().st_mtime_ns for path in list_output_files(folder, "part-*")
    }


def list_output_files(folder: Path | str, pattern: str = "*") -> list[Path]:
    """List the files under ``folder`` recursively, excluding run reports."""
    files = (path for path in Path(folder).rglob(pattern) if path.is_file())
    return [path for path in files if "_report" not in path.relative_to(folder).parts]


def make_xlsx_from_xml(sheet_data: str, shared_strings: str = "") -> bytes:
    """Build a workbook from raw XML. The first tab is ``sheet2.xml``; ``sheet1.xml`` is a dummy."""

    def make_relationships_xml(*targets: tuple[str, str]) -> str:
        items = [
            f'<Relationship Id="r{i}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        ]
        return f"<Relationships>{''.join(items)}</Relationships>"

    def make_sheet_xml(rows: str) -> str:
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": make_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": make_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
            '<sheet name="Datos" sheetId="2" r:id="r1"/><sheet name="Notas" sheetId="1" r:id="r0"/>'
            "</sheets></workbook>"
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
        "xl/worksheets/sheet1.xml": make_sheet_xml(
            '<row r="1"><c r="A1"><v>0</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": make_sheet_xml(sheet_data),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_workbook(file: dict) -> bytes:
    """Serialize a landing file built by :func:`drop` to XLSX bytes."""
    header = file["header"] or []
    lines = [
        header,
        *[[row.get((name or "").lower()) for name in header] for row in file["rows"]],
    ]

    def make_cell_xml(text: str | None) -> str:
        return (
            "<c/>"
            if text is None
            else f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>'
        )

    return make_xlsx_from_xml(
        "".join(f"<row>{''.join(map(make_cell_xml, line))}</row>" for line in lines)
    )


def write_workbooks(folder: Path, *files: dict) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    for file in files:
        (folder / file["file_name"]).write_bytes(make_workbook(file))


def make_workbook_rows(*folders: Sequence[dict]) -> list[dict]:
    """Build the workbooks table from folders of files. Workbook and folder IDs start at 1."""
    files = [
        (folder_id, file)
        for folder_id, folder in enumerate(folders, 1)
        for file in folder
    ]
    return [
        {
            "workbook_id": i,
            "folder_id": folder_id,
            "landed_at": NOON,
            "content": make_workbook(file),
        }
        | file
        for i, (folder_id, file) in enumerate(files, 1)
    ]


def make_index_document(
    lanes: dict, factor_pct: float | None = 0.5, month_key: int = 202101
) -> str:
    body = {
        "mes_analizado": f"{month_key // 100}-{month_key % 100:02d}",
        "meses_disponibles": 20,
        "factor_comun_pct": factor_pct,
        "corredores": lanes,
    }
    return json.dumps(body, indent=2, ensure_ascii=False)


def make_index_file(doc_id: int, body: str, month_key: int = 202101, **columns) -> dict:
    name = f"indice_{month_key}.json"
    defaults = {"edition_id": 1, "file_name": name, "written_at": NOON}
    return {"doc_id": doc_id, "body": body, **defaults, **columns}
