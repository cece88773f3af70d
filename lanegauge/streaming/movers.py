"""Maintain each edition's top movers from a stream of possibly out-of-order index documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, posexplode
from pyspark.sql.streaming import StreamingQuery

from lanegauge.cluster import ensure_min_partitions
from lanegauge.jobs.archive import quarantine_unreadable_documents
from lanegauge.operators.bulletin import top_movers
from lanegauge.operators.publications import WRITE_ORDER
from lanegauge.sources.documents import LANES_TYPE
from lanegauge.sources.keyed_table import KeyedTable
from lanegauge.streaming.runner import start

_NUM_BUCKETS = 16
_SCHEMA = (
    "edition_id bigint, month_key bigint, written_at timestamp_ntz, doc_id bigint, "
    f"movers {LANES_TYPE}, bucket int"
)


def start_movers_stream(
    files_df: DataFrame, out_dir: str, k: int = 5, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the top ``k`` movers of each edition's latest document.

    Each row is versioned by its document's month and write time, and only a higher version
    replaces it. A late or replayed document therefore never overwrites a newer one, and no
    streaming state is needed.
    """

    def upsert_movers(batch_df: DataFrame, _: int) -> None:
        documents_df = quarantine_unreadable_documents(
            ensure_min_partitions(batch_df, "doc_id"), out_dir
        )
        bucket = pmod(F.hash("edition_id"), _NUM_BUCKETS)
        movers = top_movers(col("lanes"), k)
        _movers_table(out_dir).upsert(
            documents_df.withColumns({"movers": movers, "bucket": bucket})
        )

    return start(files_df, upsert_movers, out_dir, every)


def read_movers(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the stored movers, one row per edition and ``position``."""
    editions_df = _movers_table(out_dir).read(spark)
    return editions_df.select(
        "*", posexplode("movers").alias("offset", "mover")
    ).select(
        "edition_id",
        (col("offset") + 1).alias("position"),
        "doc_id",
        "month_key",
        "mover.lane",
        "mover.rate",
        "mover.change_pct",
        "mover.residual_pct",
    )


def _movers_table(out_dir: str) -> KeyedTable:
    version_columns = ["month_key", *WRITE_ORDER]
    return KeyedTable(
        f"{out_dir}/movers", _SCHEMA, ["edition_id"], version_columns, "bucket"
    )
