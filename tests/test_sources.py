"""Tests for file, workbook, extract and keyed table I/O. All test files are synthetic."""

import io
import math
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lanegauge.schema import RAW_COLUMNS, FIELDS, REQUIRED_HEADERS
from lanegauge.sources import extracts
from lanegauge.sources.files import list_files, read_files, write_files
from lanegauge.sources.keyed_table import KeyedTable
from lanegauge.sources.workbooks import read_workbooks
from tests.builders import (
    make_single_column_df,
    drop,
    make_df,
    make_xlsx_from_xml,
    make_shipment,
    get_file_mtimes,
    make_workbook,
)
from tests.comparing import assert_same_rows, to_sorted_records


def decode_workbooks(spark, *contents: bytes) -> tuple[list[dict], list[dict]]:
    """Return the file-level metadata records and data rows of the workbooks, in input order."""
    workbooks = make_single_column_df(spark, contents, "binary").toDF("content")
    records = read_workbooks(workbooks).toArrow().to_pylist()
    return [r for r in records if r["row_no"] is None], [
        r for r in records if r["row_no"]
    ]


def test_files_round_trip_with_special_characters_in_paths(spark, tmp_path):
    root = str(tmp_path / "año [1] 100% a+b")
    files = {
        "top.bin": b"\x00\xff",
        "norte/2021/a b%20+ñ.xlsx": b"x" * 99,
        "sur/empty": b"",
    }
    hidden = {"_notes": b"", "sur/.lock": b"", ".trash/old": b""}
    table = pa.table(
        {"file_id": [*files, *hidden], "content": [*files.values(), *hidden.values()]}
    )
    write_files(spark.createDataFrame(table), root)

    rows = read_files(list_files(spark, root), root).collect()
    assert {row.file_id: row.content for row in rows} == files
    assert {(row.folder, row.file_name, row.size) for row in rows} == {
        (".", "top.bin", 2),
        ("norte/2021", "a b%20+ñ.xlsx", 99),
        ("sur", "empty", 0),
    }


def test_list_files_raises_on_missing_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_files(spark, str(tmp_path / "mistyped"))


def test_cells_parse_consistently_across_storage_types(spark):
    shared_strings_xml = (
        "<si><t>MES</t></si>"
        "<si><r><t>MER</t></r><r><t>CANCIA</t></r><rPh><t>hint</t></rPh></si>"
        '<si><t xml:space="preserve"> sal &amp; cal </t></si>'
    )
    sheet_xml = (
        '<row r="1"><c r="B1" t="s"><v>0</v></c><c r="AA1" t="s"><v>1</v></c>'
        '<c r="AB1" t="inlineStr"><is><t>MES</t></is></c></row>'
        '<row r="2"><c r="B2"><v>202101</v></c><c r="AA2" t="s"><v>2</v></c>'
        '<c r="AB2"><v>7</v></c></row>'
        '<row r="3"><c r="B3"/></row>'
        '<row r="9"><c r="AA9" t="str"><f>UPPER("x")</f><v>X</v></c></row>'
        "<row><c><v>1</v></c></row>"
    )
    (metadata,), rows = decode_workbooks(
        spark, make_xlsx_from_xml(sheet_xml, shared_strings_xml)
    )
    assert (metadata["header"], metadata["row_count"]) == (
        ["MES", "MERCANCIA", "MES"],
        3,
    )
    assert [(row["row_no"], row["mes"], row["mercancia"]) for row in rows] == [
        (2, "202101", " sal & cal "),
        (9, None, "X"),
        (10, None, None),
    ]


def test_multi_batch_sheet_is_read_completely(spark):
    file = drop(202101, size=10_500)
    for i, row in enumerate(file["rows"]):
        row["mercancia"] = f"ñ{i}"
    (metadata,), rows = decode_workbooks(spark, make_workbook(file))
    assert (metadata["header"], metadata["row_count"]) == (REQUIRED_HEADERS, 10_500)
    assert [{name: row[name] for name in RAW_COLUMNS} for row in rows] == file["rows"]


def test_corrupt_files_are_marked_unreadable_without_affecting_others(spark):
    valid_workbook = make_workbook(drop(202101))
    non_xlsx_zip = io.BytesIO()
    with zipfile.ZipFile(non_xlsx_zip, "w") as archive:
        archive.writestr("notes.txt", "no sheets here")
    # Deliberately corrupted for the test.
    corrupt_files = [
        b"",
        b"<html>503</html>",
        valid_workbook[:-30],
        non_xlsx_zip.getvalue(),
        make_xlsx_from_xml("<row><c><v>1</v></c></row><row>"),
        make_xlsx_from_xml('<row><c t="s"><v>5</v></c></row>'),
    ]
    metadata, _ = decode_workbooks(
        spark, *corrupt_files, valid_workbook, make_xlsx_from_xml("")
    )
    assert [record["readable"] for record in metadata] == [False] * len(
        corrupt_files
    ) + [True, True]
    assert (metadata[-1]["header"], metadata[-1]["row_count"]) == ([], 0)


def test_stored_month_overrides_history(spark, tmp_path):
    old_rows = [make_shipment(202101), make_shipment(202102)]
    new_rows = [make_shipment(202102, rate=5.0, commodity=None)] * 2 + [
        make_shipment(202103)
    ]
    store = extracts.ExtractStore(
        spark, str(tmp_path / "store"), make_df(spark, "shipments", old_rows)
    )
    store.write(make_df(spark, "shipments", new_rows))
    assert store.months() == [202101, 202102, 202103]
    assert_same_rows(store.read(), old_rows[:1] + new_rows)
    assert_same_rows(store.read([202101, 202102]), old_rows[:1] + new_rows[:2])


def test_read_extracts_normalises_schema_drift(spark, tmp_path):
    rows = [
        make_shipment(202101),
        make_shipment(202102, kg=0.5, return_kg=None),
        make_shipment(202103, km=None),
    ]
    drifted_rows = [
        {**rows[0], "kg": 30_000, "trips": 1.0},
        {name: rows[1][name] for name in reversed(rows[1]) if name != "return_kg"},
        {field.header: rows[2][field.name] for field in FIELDS}
        | {"KILOMETROS": math.nan, "X": 1},
    ]
    for i, row in enumerate(drifted_rows):
        pq.write_table(
            pa.Table.from_pylist([row, row]), tmp_path / f"extracto [ñ] {i}.parquet"
        )
    assert_same_rows(extracts.read_extracts(spark, str(tmp_path)), rows * 2)


def test_store_uses_external_extracts_in_subfolders_as_history(spark, tmp_path):
    root = tmp_path / "año 100% [1]"
    (root / "2021").mkdir(parents=True)
    old_rows = [make_shipment(202101), make_shipment(202102)]
    pq.write_table(pa.Table.from_pylist(old_rows), root / "2021/todo.parquet")
    new_rows = [make_shipment(202102, rate=5.0), make_shipment(202103)]
    extracts.ExtractStore(spark, str(root)).write(make_df(spark, "shipments", new_rows))
    store = extracts.open_extracts(spark, str(root))
    assert_same_rows(store.history, old_rows)
    assert_same_rows(store.read(), old_rows[:1] + new_rows)


def test_read_extracts_rejects_unrecognised_schema(spark, tmp_path):
    pq.write_table(pa.Table.from_pylist([make_shipment()]), tmp_path / "a.parquet")
    pq.write_table(pa.table({"MES": [202102], "weight": [1.0]}), tmp_path / "b.parquet")
    with pytest.raises(ValueError, match="b.parquet is no extract"):
        extracts.read_extracts(spark, str(tmp_path))


def test_read_extracts_raises_when_no_extracts_found(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("no extract")
    for folder in (tmp_path, tmp_path / "mistyped"):
        with pytest.raises(FileNotFoundError):
            extracts.read_extracts(spark, str(folder))


class TestKeyedTable:
    schema = "key string, version int, month int"

    @pytest.fixture
    def table(self, spark, tmp_path) -> KeyedTable:
        table = KeyedTable(
            str(tmp_path / "table"), self.schema, ["key"], ["version"], "month"
        )
        table.upsert(
            spark.createDataFrame([("a", 1, 1), ("b", 5, 2), ("c", 1, 2)], self.schema)
        )
        return table

    def versions(self, spark, table: KeyedTable) -> list[tuple[str, int]]:
        return [
            (row["key"], row["version"]) for row in to_sorted_records(table.read(spark))
        ]

    def test_upsert_keeps_latest_version_and_skips_unaffected_partitions(
        self, spark, table
    ):
        mtimes_before = get_file_mtimes(f"{table.path}/month=1")
        table.upsert(
            spark.createDataFrame([("b", 4, 2), ("c", 2, 2), ("d", 1, 3)], self.schema)
        )
        assert self.versions(spark, table) == [("a", 1), ("b", 5), ("c", 2), ("d", 1)]
        assert get_file_mtimes(f"{table.path}/month=1") == mtimes_before

    def test_retried_upsert_restores_partition_lost_during_swap(
        self, spark, table, tmp_path
    ):
        updates = spark.createDataFrame([("c", 2, 2)], self.schema)
        table.upsert(updates)
        (tmp_path / "table/month=2").rename(tmp_path / "lost")
        table.upsert(updates)
        assert self.versions(spark, table) == [("a", 1), ("b", 5), ("c", 2)]
