"""Tests that jobs persist full reports with the metrics behind each status. Data is synthetic."""

import logging

from lanegauge import IngestRules
from lanegauge.jobs import bulletin, ingest, profiling, regions
from lanegauge.jobs.ledger import LEDGER_COLUMNS
from lanegauge.jobs.reports import read_reports, get_report_dir
from lanegauge.operators.file_checks import FILE_METRICS
from tests.builders import (
    download_file_name,
    drop,
    make_landing_file_from_shipments,
    list_output_files,
    make_shipment,
    get_file_mtimes,
    write_workbooks,
)

RULES = IngestRules(min_rows=10)


def test_report_includes_all_rejected_warned_and_skipped_files(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "lanegauge")
    raw_dir = tmp_path / "raw"
    out_dir = str(tmp_path / "out")
    unlabelled_file = make_landing_file_from_shipments(
        [make_shipment(commodity=None)] * 3 + [make_shipment()] * 9
    )
    for i in range(25):
        files = unlabelled_file, drop(202102, size=i % 10), drop(202101, name=".lock")
        write_workbooks(raw_dir / f"_región {i}", *files)
    ingest.ingest_folders(spark, str(raw_dir), out_dir, RULES)

    report = read_reports(spark, out_dir, LEDGER_COLUMNS).collect()
    assert [row.unlabelled_share for row in report if row.warned] == [0.25] * 25
    rejected_row_counts = {
        row.folder: row.row_count for row in report if row.reason == "too_few_rows"
    }
    assert rejected_row_counts == {f"_región {i}": i % 10 for i in range(25)}
    assert [row.file_name for row in report if row.status == "skipped"] == [
        ".lock"
    ] * 25
    for message in (
        "Rejected 25 file",
        "Skipped 25 file",
        "Loaded 25 file",
        get_report_dir(out_dir),
    ):
        assert message in caplog.text


def test_unread_files_have_null_metrics_and_unchanged_rerun_writes_no_report(
    spark, tmp_path
):
    raw_dir = tmp_path / "raw"
    out_dir = str(tmp_path / "out")
    mixed_months_file = drop(202101, mes=" 202012")
    mixed_months_file["rows"][1] |= {"mes": None, "mercancia": None}
    write_workbooks(raw_dir / "a", mixed_months_file, drop(202102))
    write_workbooks(raw_dir / "b", drop(202101))
    (raw_dir / "b" / download_file_name(202102)).touch()
    ledger = ingest.ingest_folders(spark, str(raw_dir), out_dir, RULES).orderBy(
        "file_id"
    )
    assert ledger.select(FILE_METRICS).collect() == [
        (10, [], [" 202012", "202101"], 1, 0.1),
        (None,) * 5,
        (10, [], ["202101"], 0, 0.0),
        (None,) * 5,
    ]
    mtimes_before = get_file_mtimes(get_report_dir(out_dir))
    ingest.ingest_folders(spark, str(raw_dir), out_dir, RULES)
    assert get_file_mtimes(get_report_dir(out_dir)) == mtimes_before


def test_report_includes_all_failed_editions(spark, tmp_path):
    for i in range(25):
        (tmp_path / f"index/{i}").mkdir(parents=True)
        (tmp_path / f"index/{i}/indice_202101.json").write_text(
            '{}, {"end": true}] junk'
        )
    bulletin.publish_bulletins(spark, f"{tmp_path}/index", f"{tmp_path}/pages")
    report = read_reports(spark, f"{tmp_path}/pages", "edition string, status string")
    assert set(report.collect()) == {(str(i), "failed", 1) for i in range(25)}


def test_profile_reports_row_count_range_per_folder(spark, tmp_path):
    duplicate_file = drop(202101, size=7, name=download_file_name(202101, " (1)"))
    write_workbooks(
        tmp_path / "a",
        drop(202101, 7),
        duplicate_file,
        drop(202102, 0),
        drop(202103, 2),
    )
    (tmp_path / "a" / download_file_name(202104)).touch()
    write_workbooks(tmp_path / "b", drop(202101, name="notas.xlsx"))
    assert sorted(profiling.profile_folder(spark, str(tmp_path)).folders.collect()) == [
        ("a", 4, 1, 0, download_file_name(202102), 7, duplicate_file["file_name"], 4),
        ("b", 0, 0, None, None, None, None, None),
    ]


def test_failed_region_does_not_block_other_regions(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    work_dir = tmp_path / "work"
    rising_rate_files = [
        make_landing_file_from_shipments(
            [
                make_shipment(key, rate=rate),
                make_shipment(key, "A → C"),
                make_shipment(key, "A → D"),
            ]
            * 4
        )
        for key, rate in [(202101, 100.0), (202102, 125.0)]
    ]
    write_workbooks(
        raw_dir / "norte", *rising_rate_files, drop(202103, size=1), drop(202104)
    )
    write_workbooks(raw_dir / "este", drop(202101), drop(202113))
    write_workbooks(
        raw_dir / "oeste",
        make_landing_file_from_shipments([make_shipment(trips=9 * 10**18)] * 10),
    )
    write_workbooks(
        raw_dir / "sur", make_landing_file_from_shipments([make_shipment(km=5.0)] * 10)
    )
    write_workbooks(raw_dir / "valle", drop(202101, name="notas.xlsx"))

    def run() -> tuple[list, dict]:
        report = regions.run_regional_cycle(spark, str(raw_dir), str(work_dir), RULES)
        return sorted(report.collect()), {
            path: path.read_bytes() for path in list_output_files(work_dir)
        }

    report, outputs = run()
    assert [row[:7] for row in report] == [
        ("este", "failed", [202101, 202113], None, None, None, None),
        (
            "norte",
            "published",
            [202101, 202102],
            download_file_name(202103),
            "2021-02",
            2,
            0.0,
        ),
        ("oeste", "failed", [202101], None, None, None, None),
        ("sur", "empty", [202101], None, None, None, None),
        ("valle", "empty", [], None, None, None, None),
    ]
    assert report[1].headline == "A–B subió 22% mientras el mercado se movió estable"
    assert {
        path.parent.name for path in outputs if path.suffix in (".md", ".json")
    } == {"norte"}
    assert run() == (report, outputs)
