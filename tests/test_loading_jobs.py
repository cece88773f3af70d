"""Test the output and reports of the loading jobs, including failure recovery and idempotency."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from lanegauge import IngestRules
from lanegauge.jobs import convert, ingest, publishing, rate_table, repairs
from lanegauge.operators.lanes import aggregate_lane_months
from lanegauge.plans import loading, quality
from lanegauge.sources.extracts import ExtractStore, read_extracts
from tests.builders import (
    download_file_name,
    drop,
    make_landing_file_from_shipments,
    make_df,
    make_landing,
    make_shipment,
    get_file_mtimes,
    make_workbook_rows,
    write_tables,
    write_workbooks,
)
from tests.comparing import assert_same_rows

RULES = IngestRules(min_rows=10)


@pytest.fixture
def store(spark, tmp_path) -> ExtractStore:
    return ExtractStore(spark, str(tmp_path / "store"))


def collect_statuses(ledger_df) -> list[str]:
    return [row.status for row in sorted(ledger_df.collect())]


def test_ingest_stops_at_invalid_file_and_resumes_after_replacement(
    spark, store, tmp_path, caplog
):
    raw_dir = tmp_path / "raw"
    duplicate_file = drop(202101, name=download_file_name(202101, " (1)"))
    write_workbooks(
        raw_dir,
        duplicate_file,
        drop(202101),
        drop(202102, kilometros="-1"),
        drop(202103),
    )
    ledger_df = ingest.ingest_folder(spark, str(raw_dir), store.path, RULES)
    assert collect_statuses(ledger_df) == ["skipped", "loaded", "rejected", "not_tried"]
    assert (
        "202102.xlsx: negative KILOMETROS" in caplog.text and "(1).xlsx" in caplog.text
    )
    january_mtimes = get_file_mtimes(store.path)
    loaded_entry = ledger_df.filter("status = 'loaded'").first()
    assert (loaded_entry.rows_written, loaded_entry.trips_written) == (10, 10)
    assert loaded_entry.bytes_written == sum(
        path.stat().st_size for path in january_mtimes
    )

    write_workbooks(raw_dir, drop(202101, size=0), drop(202102))
    ledger_df = ingest.ingest_folder(spark, str(raw_dir), store.path, RULES)
    assert collect_statuses(ledger_df) == [
        "skipped",
        "already_loaded",
        "loaded",
        "loaded",
    ]
    assert january_mtimes.items() <= get_file_mtimes(store.path).items()
    assert_same_rows(
        store.read(),
        [make_shipment(month_key) for month_key in (202101, 202102, 202103)] * 10,
    )

    all_mtimes = get_file_mtimes(store.path)
    ledger_df = ingest.ingest_folder(spark, str(raw_dir), store.path, RULES)
    assert collect_statuses(ledger_df) == ["skipped"] + ["already_loaded"] * 3
    assert get_file_mtimes(store.path) == all_mtimes


def test_file_with_many_null_labels_loads_with_warning(spark, store, caplog):
    files = drop(202101, mercancia=None), drop(202102, size=9, mercancia=None)
    ledger_df = ingest.ingest(
        make_landing(spark, *files), store, IngestRules(min_rows=9)
    )
    assert [row.warned for row in sorted(ledger_df.collect())] == [False, True]
    assert store.months() == [202101, 202102]
    assert "202102.xlsx, but many" in caplog.text


def test_failed_write_does_not_mark_month_as_loaded(spark, store):
    shipments_df = make_df(
        spark, "shipments", [make_shipment(trips=i) for i in range(40)]
    ).repartition(4)
    failing_col = when(col("trips") == 39, raise_error("disk lost")).otherwise(
        col("trips")
    )
    with pytest.raises(PySparkException, match="disk lost"):
        store.write(shipments_df.withColumn("trips", failing_col))
    assert store.months() == []
    assert collect_statuses(
        ingest.ingest(make_landing(spark, drop(202101)), store, RULES)
    ) == ["loaded"]
    assert store.read().count() == 10


def test_invalid_file_blocks_only_its_own_folder(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    output_dir = str(tmp_path / "out")
    write_workbooks(raw_dir / "007", drop(202101), drop(202103))
    (raw_dir / "007" / download_file_name(202102)).write_bytes(b"")
    write_workbooks(raw_dir / "sur" / "a=b+c 1%", drop(202102))
    ledger_df = ingest.ingest_folders(spark, str(raw_dir), output_dir, RULES)
    assert collect_statuses(ledger_df) == ["loaded", "rejected", "not_tried", "loaded"]
    assert ledger_df.filter("status = 'rejected'").first().reason == "unreadable"
    first_run_mtimes = get_file_mtimes(output_dir)
    sizes = [row.bytes_written for row in ledger_df.collect() if row.bytes_written]
    assert sorted(sizes) == sorted(path.stat().st_size for path in first_run_mtimes)

    write_workbooks(raw_dir / "007", drop(202102))
    ledger_df = ingest.ingest_folders(spark, str(raw_dir), output_dir, RULES)
    assert collect_statuses(ledger_df) == [
        "already_loaded",
        "loaded",
        "loaded",
        "already_loaded",
    ]
    assert first_run_mtimes.items() <= get_file_mtimes(output_dir).items()
    assert read_extracts(spark, output_dir).count() == 40


def test_convert_skips_converted_files_and_reports_failures(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    output_dir = str(tmp_path / "out")
    write_workbooks(raw_dir, drop(202101, size=2), drop(202102, header=["MES"]))
    write_workbooks(raw_dir, drop(202103, size=0))
    report = sorted(convert.convert_folder(spark, str(raw_dir), output_dir).collect())
    assert [row[2:] for row in report] == [
        (None, 2),
        ("missing_columns", 10),
        (None, 0),
    ]
    first_run_mtimes = get_file_mtimes(output_dir)

    write_workbooks(raw_dir, drop(202101, size=5), drop(202102, size=1))
    (retried_entry,) = convert.convert_folder(spark, str(raw_dir), output_dir).collect()
    assert retried_entry[1:] == (download_file_name(202102), None, 1)
    assert first_run_mtimes.items() <= get_file_mtimes(output_dir).items()
    assert convert.read_converted(spark, output_dir, "file_id", "string").count() == 3


def test_read_converted_avoids_driver_side_file_listing(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    output_dir = str(tmp_path / "out")
    write_workbooks(raw_dir / "a+b", drop(202101, size=2), drop(202102, size=1))
    convert.convert_folder(spark, str(raw_dir), output_dir)
    converted_df = convert.read_converted(spark, output_dir, "file_id", "string")
    assert len(get_file_mtimes(output_dir)) == 2 and converted_df.inputFiles() == []
    first_id, second_id = (
        f"a+b/{download_file_name(month_key)}" for month_key in (202101, 202102)
    )
    assert sorted(row[:2] for row in converted_df.collect()) == [
        (first_id, 2),
        (first_id, 3),
        (second_id, 2),
    ]


def test_profiles_compare_headers_with_first_readable_file(spark, tmp_path):
    first_folder = [
        {**drop(202101), "content": b"cut off"},
        drop(202102, size=3, header=["MES", None, "B", "MES"]),
        drop(202103, size=0, header=["b", "MES", "A"]),
        drop(202104, name="notas.xlsx"),
    ]
    workbooks = make_workbook_rows(first_folder, [drop(202105, size=1, header=["MES"])])
    profiles_df = quality.profile_workbooks(
        spark, write_tables(tmp_path, workbooks=workbooks)
    )
    assert sorted(profiles_df.collect()) == [
        (1, 1, False, None, None, None, None, None),
        (2, 1, True, 3, 3, ["MES", "B", "MES"], [], []),
        (3, 1, True, 0, 3, ["b", "MES", "A"], ["B"], ["A", "b"]),
        (5, 2, True, 1, 1, ["MES"], [], []),
    ]


def test_publish_copies_only_missing_months(spark, store, tmp_path):
    published_store = ExtractStore(spark, str(tmp_path / "published"))
    published_store.write(
        make_df(spark, "shipments", [make_shipment(202102, rate=1.0)])
    )
    new_rows = [make_shipment(202101, commodity=None, return_km=-1.0)] * 2
    store.write(
        make_df(
            spark,
            "shipments",
            [*new_rows, make_shipment(202102), make_shipment(202103)],
        )
    )

    report_df = publishing.publish_folder(
        spark, store.path, published_store.path, listed=[202103]
    )
    assert [row[:2] for row in report_df.collect()] == [(202101, 2)]
    assert_same_rows(
        published_store.read(), [*new_rows, make_shipment(202102, rate=1.0)]
    )
    first_run_mtimes = get_file_mtimes(published_store.path)
    assert publishing.publish_folder(
        spark, store.path, published_store.path, listed=[202103]
    ).isEmpty()
    assert get_file_mtimes(published_store.path) == first_run_mtimes


def test_reload_overwrites_only_months_with_valid_file(spark, store):
    store.write(
        make_df(
            spark,
            "shipments",
            [make_shipment(month_key) for month_key in (202101, 202102, 202103)],
        )
    )
    other_mtimes = get_file_mtimes(f"{store.path}/month=202102") | get_file_mtimes(
        f"{store.path}/month=202103"
    )
    landing = make_landing(
        spark, drop(202101), drop(202102, mes="202101"), drop(202104)
    )
    for _ in range(2):
        report = sorted(repairs.reload_months(landing, store, RULES).collect())
        assert [row.action for row in report] == ["replaced", "refused", "untouched"]
        assert_same_rows(
            store.read(),
            [make_shipment()] * 10 + [make_shipment(202102), make_shipment(202103)],
        )
    assert other_mtimes.items() <= get_file_mtimes(store.path).items()


def test_load_with_quarantine_stores_or_quarantines_every_row(spark, store, tmp_path):
    invalid_file = drop(202101, size=3, kilogramos="3,5", galones="-1", mes=None)
    landing = make_landing(spark, invalid_file, drop(202102, size=1, galones="-0"))
    for _ in range(2):
        (quarantined_row,) = repairs.load_with_quarantine(
            landing, store, str(tmp_path / "aside")
        ).collect()
        assert_same_rows(
            store.read(), [make_shipment(), make_shipment(), make_shipment(202102)]
        )
    assert invalid_file["rows"][0].items() <= quarantined_row.asDict().items()
    assert quarantined_row.problems == [
        ("KILOGRAMOS", "not_numeric", "3,5"),
        ("GALONES", "negative", "-1"),
        ("MES", "wrong_month", None),
    ]


@pytest.mark.usefixtures("either_limits")
def test_repair_fills_only_null_labels_of_known_codes(spark, store):
    def make_rows(*commodities):
        return [
            make_shipment(commodity_code=code, commodity=label)
            for code, label in commodities
        ]

    unchanged_rows = make_rows(
        (1, "sal"), (1, "SAL"), (2, None), (None, "CAL"), (None, None)
    )
    repairs.repair_labels(
        make_df(spark, "shipments", unchanged_rows + make_rows((1, None)) * 30), store
    )
    assert_same_rows(store.read(), unchanged_rows + make_rows((1, "SAL")) * 30)


def test_merge_rates_inserts_updates_and_deletes(spark, tmp_path):
    table_dir = str(tmp_path / "rates")
    existing_rows = [
        make_shipment(202101),
        make_shipment(202102),
        make_shipment(202102, "A → C"),
        make_shipment(202103),
    ]
    rate_table.write_rate_table(
        aggregate_lane_months(make_df(spark, "shipments", existing_rows)), table_dir
    )
    january_mtimes = get_file_mtimes(f"{table_dir}/month_key=202101")
    landing = make_landing(
        spark,
        drop(202101, size=1),
        make_landing_file_from_shipments(
            [make_shipment(202102, rate=200.0), make_shipment(202102, "A → D")] * 5
        ),
        make_landing_file_from_shipments(
            [make_shipment(202103, vehicle_config="Camioneta")] * 10
        ),
    )
    actions = sorted(rate_table.merge_rates(landing, table_dir, RULES).collect())
    assert [row.action for row in actions] == [
        "kept",
        "updated",
        "deleted",
        "inserted",
        "deleted",
    ]

    rate_table.merge_rates(landing, table_dir, RULES)
    stored_df = rate_table.read_rate_table(spark, table_dir).select(
        "month_key", "lane", "rate"
    )
    expected = [(202101, "A → B", 100), (202102, "A → B", 200), (202102, "A → D", 100)]
    assert sorted(stored_df.collect()) == expected
    assert get_file_mtimes(f"{table_dir}/month_key=202101") == january_mtimes
