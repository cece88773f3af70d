"""Tests that streams match batch results regardless of micro-batching, input order or replays."""

import os
from collections.abc import Callable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lanegauge import IndexRules, IngestRules
from lanegauge.cluster import get_checkpoint_dir
from lanegauge.jobs.ingest import ingest_folders
from lanegauge.plans import streams
from lanegauge.sources.extracts import ExtractStore, read_extracts
from lanegauge.sources.paths import list_names
from lanegauge.sources.tables import read_table, table_path
from lanegauge.streaming import arrivals, rates, runner
from tests.builders import (
    NOON,
    make_arrow_table,
    drop,
    make_landing_tables,
    make_df,
    make_lane_series,
    make_workbook_rows,
    write_tables,
    write_workbooks,
)

RULES = IngestRules(min_rows=10)


def append_table_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet file to a table, with an mtime one year earlier than the previous file's."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(exist_ok=True)
    file_count = len(list(table_dir.iterdir()))
    path = table_dir / f"{file_count}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), path)
    mtime = NOON.replace(year=NOON.year - file_count).timestamp()
    os.utime(path, (mtime, mtime))


def start_and_crash(stream, write_batch, *options):
    """Test double for ``runner.start`` that fails after writing a batch, before its commit."""

    def write_then_fail(*batch_args):
        write_batch(*batch_args)
        raise RuntimeError("stopped for the test")

    return runner.start(stream, write_then_fail, *options)


def run_stream_with_replay(
    tmp_path: Path, table_name: str, rows: list[dict], module, start_query: Callable
) -> None:
    """Stream randomly ordered rows in two batches; the second fails once and is replayed."""
    rows = Random(0).sample(rows, len(rows))
    append_table_file(tmp_path, table_name, rows[::2])
    start_query().awaitTermination()
    append_table_file(tmp_path, table_name, rows[1::2])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(module, "start", start_and_crash)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            start_query().awaitTermination()
    start_query().awaitTermination()


def test_late_arriving_month_can_empty_basket(spark, tmp_path):
    def append_and_get_lanes(rows: list[dict]) -> list[str]:
        append_table_file(tmp_path, "shipments", rows)
        shipments_dir = table_path(str(tmp_path), "shipments")
        out_dir = str(tmp_path / "out")
        rates.follow_index(
            spark, shipments_dir, out_dir, IndexRules(top_n=1)
        ).awaitTermination()
        return [row.lane for row in rates.read_latest_index(spark, out_dir).collect()]

    assert append_and_get_lanes(make_lane_series("A → B", [None, 100])) == ["A → B"]
    assert (
        append_and_get_lanes(
            make_lane_series("busy but light → B", [100], trips=50, kg=1000.0)
        )
        == []
    )


def test_overwritten_month_replaces_previous_rows(spark, tmp_path):
    store = ExtractStore(spark, str(tmp_path / "store"))
    rules = IndexRules(top_n=1)

    def write_and_run_streams(rows: list[dict]) -> tuple[list, list]:
        store.write(make_df(spark, "shipments", rows))
        rates.follow_lane_rates(spark, store.path, f"{tmp_path}/a").awaitTermination()
        rates.follow_index(spark, store.path, f"{tmp_path}/b", rules).awaitTermination()
        rates_df = rates.read_rates(spark, f"{tmp_path}/a").select(
            "month_key", "row_count", "rate"
        )
        index_df = rates.read_latest_index(spark, f"{tmp_path}/b").select(
            "lane", "month_key", "rate"
        )
        return sorted(rates_df.collect()), index_df.collect()

    _, index_rows = write_and_run_streams(
        make_lane_series("A → B", [100]) * 10
        + make_lane_series("C → D", [None, 50], trips=99)
    )
    assert index_rows == [("C → D", 202102, 50)]
    corrected_rows = make_lane_series("A → B", [200]) * 10 + make_lane_series(
        "C → D", [None, 50], km=1.0
    )
    assert write_and_run_streams(corrected_rows) == (
        [(202101, 10, 200)],
        [("A → B", 202101, 200)],
    )


def test_trip_count_overflow_yields_null_without_failing_streams(spark, tmp_path):
    overflow_file = drop(202101, viajestotales="9e18")
    overflow_file["rows"] *= 2
    files = [overflow_file, drop(202102)]
    data_dir = write_tables(
        tmp_path, **make_landing_tables(files), workbooks=make_workbook_rows(files)
    )
    counts = sorted(streams.stream_drop_checks(spark, data_dir).collect())
    ledger = sorted(streams.stream_workbook_ingest(spark, data_dir).collect())
    assert (
        [row.trips for row in counts]
        == [row.trips_written for row in ledger]
        == [None, 10]
    )


def test_workbooks_are_validated_independently(spark, tmp_path):
    files = [
        {**drop(202101), "content": b"cut off"},
        drop(202102, header=["MES"]),
        drop(202103, size=9),
        drop(202104, kilogramos="-1", viajestotales="1d"),
        drop(202105, kilogramos="-1", galones="x"),
        drop(202106, mes="202105"),
        drop(202107, viajestotales="2.0"),
        drop(202107, name="notas.xlsx"),
    ]
    data_dir = write_tables(tmp_path, workbooks=make_workbook_rows(files))
    ledger = streams.stream_workbook_ingest(spark, data_dir)
    assert [row[1:] for row in sorted(ledger.collect())] == [
        (202101, "rejected", "unreadable", 0, 0),
        (202102, "rejected", "missing_columns", 0, 0),
        (202103, "rejected", "too_few_rows", 0, 0),
        (202104, "rejected", "not_numeric", 0, 0),
        (202105, "rejected", "negative", 0, 0),
        (202106, "rejected", "wrong_month", 0, 0),
        (202107, "loaded", None, 10, 11),
        (None, "skipped", None, 0, 0),
    ]


def test_workbooks_in_subfolders_are_loaded_exactly_once(spark, tmp_path):
    def run_stream():
        arrivals.start_landing_stream(
            spark, str(raw_dir), out_dir, RULES
        ).awaitTermination()

    raw_dir = tmp_path / "raw año [1]+"
    out_dir = str(tmp_path / "out")
    write_workbooks(raw_dir / "el norte", drop(202102), drop(202103, size=1))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(arrivals, "start", start_and_crash)
        run_stream()
    write_workbooks(raw_dir / "el norte", drop(202101))
    run_stream()
    ledger = arrivals.read_ledger(spark, out_dir).select(
        "folder", "month_key", "status"
    )
    assert sorted(ledger.collect()) == [
        ("el norte", 202101, "loaded"),
        ("el norte", 202102, "loaded"),
        ("el norte", 202103, "rejected"),
    ]

    write_workbooks(raw_dir / "el norte", drop(202103))
    ingest_folders(spark, str(raw_dir), f"{out_dir}/extracts", RULES)
    assert read_extracts(spark, f"{out_dir}/extracts").count() == 30


def test_landing_stream_reports_empty_and_hidden_files_and_cleans_up_temp_tables(
    spark, tmp_path
):
    def list_temp_tables() -> set[str]:
        return set(
            list_names(spark, f"{get_checkpoint_dir(spark)}/lanegauge", "table-*")
        )

    raw_dir = tmp_path / "raw"
    out_dir = str(tmp_path / "out")
    tables_before = list_temp_tables()
    write_workbooks(raw_dir, drop(202101, name="_notas.xlsx"))
    (raw_dir / drop(202112)["file_name"]).touch()
    for month_key in (202101, 202102, 202103):
        write_workbooks(raw_dir, drop(month_key))
        arrivals.start_landing_stream(
            spark, str(raw_dir), out_dir, RULES
        ).awaitTermination()
    ledger = sorted(arrivals.read_ledger(spark, out_dir).collect())
    expected = [("loaded", None, True)] * 3 + [("rejected", "unreadable", False)]
    assert [
        (row.status, row.reason, row.bytes_written > 0) for row in ledger[:-1]
    ] == expected
    assert (ledger[-1].file_name, ledger[-1].status) == ("_notas.xlsx", "skipped")
    assert list_temp_tables() == tables_before
