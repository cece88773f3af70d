"""The end-to-end monthly pipeline, from landed files to the bulletin."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lanegauge.functions.months import month_array
from lanegauge.jobs.bulletin import BULLETIN_COLUMNS, publish_bulletins
from lanegauge.jobs.index import publish_index
from lanegauge.jobs.ingest import ingest
from lanegauge.jobs.publishing import sync_extracts
from lanegauge.operators.file_checks import LOADED
from lanegauge.operators.lanes import collect_distinct_months
from lanegauge.rules import BulletinRules, IndexRules, IngestRules
from lanegauge.sources.extracts import ExtractStore
from lanegauge.sources.landing import Landing


class CycleResult(NamedTuple):
    """The result of one monthly pipeline run.

    Attributes:
        ledger: The ingestion status of each landed file.
        bulletin: The bulletin with ``months_loaded``; empty if there is nothing to index.
    """

    ledger: DataFrame
    bulletin: DataFrame


def run_cycle(
    landing: Landing,
    working: ExtractStore,
    published: ExtractStore,
    index_dir: str,
    report_dir: str,
    ingest_rules: IngestRules = IngestRules(),
    index_rules: IndexRules = IndexRules(),
    bulletin_rules: BulletinRules = BulletinRules(),
) -> CycleResult:
    """Ingest files, publish the extracts, rebuild the index and publish the bulletin.

    Each stage reads the previous stage's persisted output, not just the changes from this run, so
    rerunning after an interruption at any point produces the same stored outputs. A rejected file
    is logged and stops ingestion, but the months before it are still indexed.

    Raises:
        ValueError: If a stored month key is invalid. Raised before that month is published.
    """
    ledger = ingest(landing, working, ingest_rules)
    working.require_calendar_months()
    sync_extracts(working, published)
    publish_index(published, index_dir, index_rules)
    bulletin_df = publish_bulletins(
        working.spark, index_dir, report_dir, bulletin_rules
    )

    months_loaded = month_array(
        collect_distinct_months(ledger.filter(col("status") == LOADED))
    )
    month_col, *content_cols = BULLETIN_COLUMNS
    return CycleResult(
        ledger,
        bulletin_df.select(
            month_col, months_loaded.alias("months_loaded"), *content_cols
        ),
    )
