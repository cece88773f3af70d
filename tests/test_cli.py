"""End-to-end CLI tests, from a directory of synthetic workbooks to the bulletin."""

import shutil

import pyarrow.parquet as pq
import pytest

from lanegauge import cli
from lanegauge.schema import REQUIRED_HEADERS
from lanegauge.sources.extracts import read_extracts
from tests.builders import (
    drop,
    make_landing_file_from_shipments,
    list_output_files,
    make_shipment,
    get_file_mtimes,
    write_workbooks,
)
from tests.comparing import to_sorted_records

MIN_ROWS_ARGS = ["--min-rows", "10"]


@pytest.fixture(scope="module")
def work(spark, tmp_path_factory):
    """Return a working directory after one ``cycle`` run that stopped at an invalid March file."""
    work_dir = tmp_path_factory.mktemp("cli")
    valid_files = [
        make_landing_file_from_shipments(
            [
                make_shipment(month_key, rate=rate),
                make_shipment(month_key, "A → C"),
                make_shipment(month_key, "A → D"),
            ]
            * 4
        )
        for month_key, rate in [(202101, 100.0), (202102, 125.0)]
    ]
    write_workbooks(work_dir / "raw", *valid_files, drop(202103, galones="x"))
    assert run("cycle", work_dir / "raw", work_dir, *MIN_ROWS_ARGS) == 1
    return work_dir


def run(*arguments) -> int:
    return cli.main([str(argument) for argument in arguments])


def test_cycle_writes_bulletin_for_months_before_invalid_file(work):
    bulletin = (work / "reports/boletin_202102.md").read_text("utf-8")
    assert bulletin.startswith("# A–B subió 22% mientras el mercado se movió estable")


def test_individual_commands_produce_same_bulletin_as_cycle(work, tmp_path):
    assert run("ingest", work / "raw", tmp_path / "store", *MIN_ROWS_ARGS) == 1
    assert run("publish", tmp_path / "store", tmp_path / "copy") == 0
    assert run("index", tmp_path / "copy", tmp_path / "index") == 0
    assert run("bulletin", tmp_path / "index", tmp_path) == 0
    assert (tmp_path / "index.html").read_bytes() == (
        work / "reports/index.html"
    ).read_bytes()


def test_thresholds_are_configurable(work, tmp_path):
    assert run("bulletin", work / "index", tmp_path, "--standout-pct", "30") == 0
    assert "se mantuvo estable" in (tmp_path / "boletin_ultimo.md").read_text("utf-8")


@pytest.mark.parametrize(
    ("command", "folder", "options", "exit_code", "shown"),
    [
        ("inventory", "raw", [], 0, "202103"),
        ("profile", "raw", [], 0, "|17 "),
        ("profile", "raw", [], 0, "median_rows"),
        ("check", "raw", MIN_ROWS_ARGS, 1, "|not_numeric|GALONES"),
        ("route", "extracts", ["a.*b"], 0, "125.0"),
    ],
)
def test_read_only_commands_print_expected_output(
    work, capsys, command, folder, options, exit_code, shown
):
    assert run(command, work / folder, *options) == exit_code
    assert shown in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "folder", "options", "written"),
    [
        ("convert", "raw", [], "file_id=*202103.xlsx"),
        ("watch", "raw", MIN_ROWS_ARGS, "extracts/*/month=202102"),
        ("follow", "extracts", [], "rates/month_key=202102"),
        ("adopt", "extracts", [], "month=202102"),
        ("history", "extracts", [], "indice_202101.json"),
        ("vintages", "extracts", [], "vintage=202101"),
        ("export", "extracts", [], "measure=kg"),
    ],
)
def test_write_commands_create_expected_paths(
    work, tmp_path, command, folder, options, written
):
    assert run(command, work / folder, tmp_path, *options) == 0
    assert list(tmp_path.glob(written))


def test_reload_does_not_overwrite_partition_recovered_by_quarantine(
    work, tmp_path, capsys
):
    assert run("quarantine", work / "raw", tmp_path / "store", tmp_path / "aside") == 0
    march_mtimes = get_file_mtimes(tmp_path / "store/month=202103")
    assert run("reload", work / "raw", tmp_path / "store", *MIN_ROWS_ARGS) == 1
    assert "refused" in capsys.readouterr().out
    assert (
        march_mtimes
        and get_file_mtimes(tmp_path / "store/month=202103") == march_mtimes
    )


def test_check_can_write_all_validation_errors_when_output_is_truncated(
    spark, tmp_path, caplog
):
    write_workbooks(
        tmp_path / "raw", *[drop(202101 + offset, header=["X"]) for offset in range(7)]
    )
    assert run("check", tmp_path / "raw") == 1
    assert "Store them all with --out" in caplog.text
    assert run("check", tmp_path / "raw", "--out", tmp_path / "faults") == 1
    assert spark.read.parquet(str(tmp_path / "faults")).count() == 7 * (17 + 1)


@pytest.fixture(scope="module")
def registry_named(work, tmp_path_factory):
    """Copy the extracts of ``work`` to an unpartitioned directory, using registry column names."""
    registry_dir = tmp_path_factory.mktemp("registry")
    for index, path in enumerate(get_file_mtimes(work / "extracts")):
        table = pq.ParquetFile(path).read().rename_columns(REQUIRED_HEADERS)
        pq.write_table(
            table.replace_schema_metadata(), registry_dir / f"extracto_{index}.parquet"
        )
    return registry_dir


@pytest.mark.parametrize(
    "command", [["history"], ["vintages"], ["export"], ["route", "a", "--out"]]
)
def test_internal_and_registry_column_names_produce_same_output(
    work, registry_named, tmp_path, command
):
    def run_and_read_output(extract_dir, out_dir) -> list[str]:
        assert run(command[0], extract_dir, *command[1:], out_dir) == 0
        return sorted(
            str(read_content(path)) for path in list_output_files(out_dir, "[!._]*")
        )

    def read_content(path) -> object:
        return (
            to_sorted_records(pq.read_table(path))
            if path.suffix == ".parquet"
            else path.read_bytes()
        )

    expected = run_and_read_output(work / "extracts", tmp_path / "own")
    assert (
        expected
        and run_and_read_output(registry_named, tmp_path / "registry") == expected
    )


def test_ingest_resumes_from_extracts_with_registry_column_names(
    spark, registry_named, tmp_path
):
    store_dir = shutil.copytree(registry_named, tmp_path / "store")
    write_workbooks(tmp_path / "raw", drop(202102), drop(202103))
    assert run("ingest", tmp_path / "raw", store_dir, *MIN_ROWS_ARGS) == 0
    month_counts_df = read_extracts(spark, str(store_dir)).groupBy("month_key").count()
    assert sorted(month_counts_df.collect()) == [
        (202101, 12),
        (202102, 12),
        (202103, 10),
    ]


@pytest.mark.usefixtures("spark")
def test_invalid_month_is_logged_and_not_published(tmp_path, caplog):
    write_workbooks(tmp_path / "raw", drop(202113))
    assert run("cycle", tmp_path / "raw", tmp_path, *MIN_ROWS_ARGS) == 2
    assert f"Remove {tmp_path}/extracts/month=202113" in caplog.text
    assert not (tmp_path / "published").exists()


@pytest.mark.usefixtures("spark")
def test_invalid_input_logs_descriptive_error(tmp_path, caplog):
    assert run("index", tmp_path, tmp_path / "index") == 2
    assert run("query", "mistyped", tmp_path) == 2
    assert "No extracts in" in caplog.text and "lane_month_rates" in caplog.text
