"""Command-line interface: one subcommand per job, with paths as arguments and thresholds as options.

Commands exit with 0 on success, 1 if a file was rejected and needs manual review, and 2 if the
input could not be processed at all.
"""

import dataclasses
import inspect
import logging
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull

from lanegauge.cluster import materialize, scratch_tables
from lanegauge.jobs.bulletin import FAILED, publish_bulletins
from lanegauge.jobs.convert import convert_folder
from lanegauge.jobs.cycle import run_cycle
from lanegauge.jobs.index import index_folder, publish_history, publish_vintages
from lanegauge.jobs.ingest import ingest_folder, ingest_folders
from lanegauge.jobs.matrices import export_wide_panel
from lanegauge.jobs.profiling import profile_folder
from lanegauge.jobs.publishing import publish_folder, sync_extracts
from lanegauge.jobs.regions import run_regional_cycle
from lanegauge.jobs.repairs import reload_months, load_with_quarantine
from lanegauge.operators.file_checks import REJECTED, build_check_report
from lanegauge.operators.file_profiles import summarise_folders
from lanegauge.operators.lanes import aggregate_lane_months
from lanegauge.operators.routes import aggregate_route
from lanegauge.plans.catalog import get_all_queries, with_thresholds
from lanegauge.rules import BulletinRules, IndexRules, IngestRules
from lanegauge.session import build_session
from lanegauge.sources.extracts import ExtractStore, open_extracts, read_extracts
from lanegauge.sources.files import list_files
from lanegauge.sources.landing import Landing
from lanegauge.streaming.arrivals import start_landing_stream
from lanegauge.streaming.rates import follow_index, follow_lane_rates

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 100
_NEEDS_ATTENTION, _CANNOT_RUN = 1, 2


def ingest(
    spark: SparkSession,
    raw_dir: str,
    store_dir: str,
    rules: IngestRules,
    regional: bool = False,
) -> int:
    """Load new months up to the first rejected file. With --regional, use a store per subfolder."""
    ledger = (ingest_folders if regional else ingest_folder)(
        spark, raw_dir, store_dir, rules
    )
    return _exit_code(ledger, col("status") == REJECTED)


def watch(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    rules: IngestRules,
    every: str | None = None,
) -> None:
    """Load workbooks as they arrive. With --every "5 minutes", keep polling for new files."""
    start_landing_stream(spark, raw_dir, out_dir, rules, every).awaitTermination()


def follow(
    spark: SparkSession,
    extract_dir: str,
    out_dir: str,
    rules: IndexRules,
    basket: bool = False,
    every: str | None = None,
) -> None:
    """Update all lane rates as extracts change. With --basket, update the latest index instead."""
    start_stream = follow_index if basket else follow_lane_rates
    start_stream(spark, extract_dir, out_dir, rules, every).awaitTermination()


def inventory(spark: SparkSession, raw_dir: str, out: str | None = None) -> None:
    """Show each folder's months, gaps, late arrivals and unexpected files, using metadata only."""
    with scratch_tables(spark) as materializer:
        files = list_files(spark, raw_dir, materializer, hidden=True)
        _write_or_show(summarise_folders(files).orderBy("folder"), out)


def profile(spark: SparkSession, raw_dir: str, out: str | None = None) -> None:
    """Show each workbook's size and schema drift, and each folder's size range."""
    files, folders = profile_folder(spark, raw_dir)
    columns = [
        "readable",
        "row_count",
        "column_count",
        "missing_columns",
        "extra_columns",
    ]
    _write_or_show(
        files.select("file_id", *columns).orderBy("file_id"), out and f"{out}/files"
    )
    _write_or_show(folders.orderBy("folder"), out and f"{out}/folders")


def check(
    spark: SparkSession, raw_dir: str, rules: IngestRules, out: str | None = None
) -> int:
    """Validate a folder's workbooks without loading them, and show the checks that do not pass."""
    with scratch_tables(spark) as materializer:
        report = materializer(
            build_check_report(Landing.from_folder(spark, raw_dir, materializer), rules)
        )
        _write_or_show(report.filter(col("outcome") != "pass").orderBy("file_id"), out)
        return _exit_code(report, col("outcome") == "fail")


def convert(spark: SparkSession, raw_dir: str, out_dir: str) -> int:
    """Convert workbooks to typed Parquet without validation."""
    return _exit_code(convert_folder(spark, raw_dir, out_dir), isnotnull("reason"))


def reload(
    spark: SparkSession, raw_dir: str, store_dir: str, rules: IngestRules
) -> int:
    """Replace stored months with their corrected downloads."""
    with scratch_tables(spark) as materializer:
        landing = Landing.from_folder(spark, raw_dir, materializer)
        report = reload_months(landing, ExtractStore(spark, store_dir), rules)
    _show_monthly_table(
        report.filter(col("action") != "untouched").orderBy("month_key")
    )
    return _exit_code(report, col("action").isin("refused", "lost"))


def quarantine(
    spark: SparkSession,
    raw_dir: str,
    store_dir: str,
    quarantine_dir: str,
    replace: bool = False,
) -> None:
    """Load each workbook's valid rows and quarantine the rest; --replace overwrites whole months."""
    with scratch_tables(spark) as materializer:
        landing = Landing.from_folder(spark, raw_dir, materializer).only(
            col("readable")
        )
        quarantined = load_with_quarantine(
            landing, ExtractStore(spark, store_dir), quarantine_dir, replace
        )
    _show_monthly_table(quarantined.groupBy("file_id").count().orderBy("file_id"))


def publish(spark: SparkSession, store_dir: str, published_dir: str) -> None:
    """Copy extracts that are missing from the published store."""
    _show_monthly_table(
        publish_folder(spark, store_dir, published_dir).orderBy("month_key")
    )


def adopt(spark: SparkSession, extract_dir: str, store_dir: str) -> None:
    """Import extracts written by another tool into a store, so months can be read individually."""
    sync_extracts(open_extracts(spark, extract_dir), ExtractStore(spark, store_dir))


def index(
    spark: SparkSession,
    extract_dir: str,
    index_dir: str,
    rules: IndexRules,
    as_of: int | None = None,
) -> None:
    """Write the index for the latest month, or for the month given by --as-of yyyyMM."""
    index_folder(spark, extract_dir, index_dir, rules, as_of)


def history(
    spark: SparkSession, extract_dir: str, index_dir: str, rules: IndexRules
) -> None:
    """Write an index document for every month, restated using the current lanes."""
    publish_history(read_extracts(spark, extract_dir), index_dir, rules)


def vintages(
    spark: SparkSession, extract_dir: str, out_dir: str, rules: IndexRules
) -> None:
    """Write the point-in-time index as it would have been published in each past month."""
    publish_vintages(read_extracts(spark, extract_dir), out_dir, rules)


def export(
    spark: SparkSession, extract_dir: str, out_dir: str, rules: IndexRules
) -> None:
    """Write month-by-lane CSV matrices of rate, trips and weight."""
    export_wide_panel(read_extracts(spark, extract_dir), out_dir, rules)


def route(
    spark: SparkSession,
    extract_dir: str,
    pattern: str,
    rules: IndexRules,
    out: str | None = None,
) -> None:
    """Show the monthly rate of all lanes that match a regular expression, latest month first."""
    lane_months = aggregate_lane_months(read_extracts(spark, extract_dir), rules)
    _write_or_show(
        aggregate_route(lane_months, pattern).orderBy(desc("month_key")), out
    )


def bulletin(
    spark: SparkSession, index_dir: str, report_dir: str, rules: BulletinRules
) -> int:
    """Render each edition's latest index document as Markdown and HTML pages."""
    bulletins_df = publish_bulletins(spark, index_dir, report_dir, rules)
    return _exit_code(bulletins_df, col("status") == FAILED)


def cycle(
    spark: SparkSession,
    raw_dir: str,
    work_dir: str,
    ingest_rules: IngestRules,
    index_rules: IndexRules,
    bulletin_rules: BulletinRules,
    regional: bool = False,
) -> int:
    """Run the ingest, publish, index and bulletin jobs. With --regional, run them per subfolder."""
    rules = ingest_rules, index_rules, bulletin_rules
    if regional:
        regions = run_regional_cycle(spark, raw_dir, work_dir, *rules)
        return _exit_code(
            regions, isnotnull("rejected_file") | (col("status") == FAILED)
        )
    working, published = (
        ExtractStore(spark, f"{work_dir}/{n}") for n in ("extracts", "published")
    )
    with scratch_tables(spark) as materializer:
        landing = Landing.from_folder(spark, raw_dir, materializer, working.months())
        output_dirs = f"{work_dir}/index", f"{work_dir}/reports"
        result = run_cycle(landing, working, published, *output_dirs, *rules)
    _show_monthly_table(result.bulletin.select("month", "months_loaded", "headline"))
    return _exit_code(result.ledger, col("status") == REJECTED)


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    out: str | None = None,
    min_rows: int | None = None,
    max_unlabelled_share: float | None = None,
    max_score: float | None = None,
    mad_floor: float | None = None,
) -> None:
    """Run a named query on a data folder. File and row validation queries accept thresholds."""
    queries = get_all_queries()
    if name not in queries:
        raise ValueError(
            f"No query is called {name}. There are: {', '.join(sorted(queries))}"
        )
    thresholds = {
        "min_rows": min_rows,
        "max_unlabelled_share": max_unlabelled_share,
        "max_score": max_score,
        "mad_floor": mad_floor,
    }
    overrides = {key: value for key, value in thresholds.items() if value is not None}
    _write_or_show(with_thresholds(queries[name], overrides)(spark, data_dir), out)


_PIPELINE_COMMANDS = [cycle, ingest, publish, index, bulletin]
_MAINTENANCE_COMMANDS = [
    watch,
    follow,
    inventory,
    profile,
    check,
    convert,
    adopt,
    reload,
    quarantine,
]
_ANALYSIS_COMMANDS = [history, vintages, export, route, query]


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected command and return its exit code."""
    parser = ArgumentParser(
        prog="lanegauge", description="A road-freight price index on Spark."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for command in _PIPELINE_COMMANDS + _MAINTENANCE_COMMANDS + _ANALYSIS_COMMANDS:
        summary = command.__doc__
        _add_command_arguments(
            command,
            subparsers.add_parser(command.__name__, help=summary, description=summary),
        )
    options = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lanegauge").setLevel(logging.INFO)
    try:
        return _run_command(options["command"], options) or 0
    except (FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return _CANNOT_RUN


def _get_command_parameters(command: Callable) -> list[inspect.Parameter]:
    """Return a command's parameters, excluding the Spark session."""
    return list(inspect.signature(command).parameters.values())[1:]


def _add_command_arguments(command: Callable, parser: ArgumentParser) -> None:
    """Add CLI arguments derived from a command's signature.

    Rule dataclass fields and parameters with defaults become options; the rest are positional.
    """
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.set_defaults(command=command)
    for parameter in _get_command_parameters(command):
        param_type = parameter.annotation
        if dataclasses.is_dataclass(param_type):
            group = parser.add_argument_group("thresholds", inspect.getdoc(param_type))
            for field in dataclasses.fields(param_type):
                kwargs = {"default": field.default, "help": "default: %(default)s"}
                group.add_argument(_to_cli_flag(field.name), type=field.type, **kwargs)
        elif parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
        elif param_type is bool:
            parser.add_argument(_to_cli_flag(parameter.name), action="store_true")
        else:
            parser.add_argument(
                _to_cli_flag(parameter.name), type=get_args(param_type)[0]
            )


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _run_command(command: Callable, options: dict[str, object]) -> int | None:
    def resolve_argument(parameter: inspect.Parameter) -> object:
        param_type = parameter.annotation
        if dataclasses.is_dataclass(param_type):
            return param_type(
                **{
                    field.name: options[field.name]
                    for field in dataclasses.fields(param_type)
                }
            )
        return options[parameter.name]

    return command(
        build_session(), *map(resolve_argument, _get_command_parameters(command))
    )


def _write_or_show(df: DataFrame, out: str | None) -> None:
    """Write the full result as Parquet to the new directory ``out``, or show a preview if unset."""
    if out:
        df.write.parquet(out)
        return
    preview = materialize(df.limit(_MAX_DISPLAY_ROWS + 1))
    preview.show(_MAX_DISPLAY_ROWS, truncate=False)
    if preview.count() > _MAX_DISPLAY_ROWS:
        log.warning(
            "There are more than %d rows. Store them all with --out", _MAX_DISPLAY_ROWS
        )


def _show_monthly_table(df: DataFrame) -> None:
    """Show every row of a DataFrame that has at most one row per month."""
    df.show(df.count(), truncate=False)


def _exit_code(report: DataFrame, needs_attention: Column) -> int:
    return 0 if report.filter(needs_attention).isEmpty() else _NEEDS_ATTENTION
