"""Data quality audits of stored shipments, covering issues that ingest validation does not catch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from lanegauge.cluster import materialize
from lanegauge.functions.months import missing_months, month_label
from lanegauge.functions.numbers import total, sum_columns, unit_rate
from lanegauge.operators.file_checks import validate_files
from lanegauge.operators.lanes import (
    collect_distinct_months,
    eligibility_conditions,
    has_lane,
    lane_rows,
)
from lanegauge.operators.row_checks import cast_to_shipment_schema
from lanegauge.rules import IndexRules, IngestRules
from lanegauge.scale.skew import count_duplicates
from lanegauge.schema import FIELDS, SHIPMENT_COLUMNS, Field
from lanegauge.sources.extracts import ExtractStore
from lanegauge.sources.landing import Landing, has_valid_file_name

_CODE_LABEL_COLUMNS = [
    ("origin_code", "origin_name"),
    ("dest_code", "dest_name"),
    ("commodity_code", "commodity"),
]


def compute_monthly_totals(shipments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each month's ``row_count`` and its sums of trips, kg and paid."""
    return shipments.groupBy("month_key").agg(
        count("*").alias("row_count"), *sum_columns("trips", "kg", "paid"), *extra_aggs
    )


def coverage(shipments: DataFrame) -> DataFrame:
    """Return a one-row summary of the row count, month range and missing calendar months."""
    month = col("month_key")
    return compute_monthly_totals(shipments).agg(
        total("row_count").alias("row_count"),
        count("*").alias("months"),
        month_label(F.min(month)).alias("first_month"),
        month_label(F.max(month)).alias("last_month"),
        transform(missing_months(collect_list(month)), month_label).alias(
            "missing_months"
        ),
    )


def profile_columns(shipments: DataFrame) -> DataFrame:
    """Compute null, zero and exact distinct counts and the value range per column and month.

    Pre-aggregating by value distributes each month across all tasks. Values keep their original
    type, because casting to double could merge distinct large codes.
    """

    def to_value_struct(field: Field) -> Column:
        typed_columns = [
            (col(field.name) if field.type == dtype else lit(None).cast(dtype)).alias(
                alias
            )
            for alias, dtype in (
                ("whole", "bigint"),
                ("real", "double"),
                ("text", "string"),
            )
        ]
        return struct(lit(field.name).alias("column_name"), *typed_columns)

    values = array(
        *[to_value_struct(field) for field in FIELDS if field.name != "month_key"]
    )
    unpivoted = shipments.select("month_key", inline(values))
    value_counts = unpivoted.groupBy(*unpivoted.columns).agg(count("*").alias("rows"))

    frequency = col("rows")
    numeric_value = coalesce("real", col("whole").cast("double"))
    is_null = numeric_value.isNull() & isnull("text")
    return value_counts.groupBy("month_key", "column_name").agg(
        F.sum(frequency).alias("row_count"),
        total(when(is_null, frequency)).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        when(
            col("column_name").isin(
                [field.name for field in FIELDS if field.type != "string"]
            ),
            total(when(numeric_value == 0, frequency)),
        ).alias("zero_count"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )


def summarise_duplicates(shipments: DataFrame) -> DataFrame:
    """Summarise exact duplicates (rows identical in all 17 columns) by month."""
    copies = col("copies")
    grouped_by_month = _count_shipment_duplicates(
        shipments, _CODE_LABEL_COLUMNS
    ).groupBy("month_key")
    return grouped_by_month.agg(
        F.sum(copies).alias("row_count"),
        count("*").alias("distinct_rows"),
        count_if(copies > 1).alias("repeated_groups"),
        F.max(copies).alias("max_copies"),
        total((copies - 1) * col("trips")).alias("surplus_trips"),
        total((copies - 1) * col("paid")).alias("surplus_paid"),
    )


def measure_duplicate_impact(
    shipments: DataFrame, rules: IndexRules = IndexRules()
) -> DataFrame:
    """Return the rate before and after deduplication for each lane-month with duplicate rows."""
    copies, paid, kg, km = map(col, ("copies", "paid", "kg", "km"))
    mean_km = F.sum(copies * km) / F.sum(copies)
    lane_months = (
        lane_rows(_count_shipment_duplicates(shipments), rules)
        .groupBy("month_key", "lane")
        .agg(
            F.sum(copies).alias("row_count"),
            count("*").alias("distinct_rows"),
            unit_rate(F.sum(copies * paid), F.sum(copies * kg), mean_km).alias("rate"),
            unit_rate(F.sum(paid), F.sum(kg), avg(km)).alias("distinct_rate"),
        )
    )
    return lane_months.filter(col("row_count") > col("distinct_rows"))


def build_eligibility_funnel(
    shipments: DataFrame, rules: IndexRules = IndexRules()
) -> DataFrame:
    """Attribute each row to the first eligibility check it fails, and aggregate by month."""
    conditions = {**eligibility_conditions(rules), "no_lane": has_lane()}
    failures = [
        when(~condition.eqNullSafe(True), name)
        for name, condition in conditions.items()
    ]
    outcome = coalesce(*failures, lit("eligible")).alias("outcome")
    counts = shipments.groupBy("month_key", outcome).agg(
        count("*").alias("row_count"), *sum_columns("trips", "paid")
    )
    month_row_count = F.sum("row_count").over(Window.partitionBy("month_key"))
    return counts.withColumn("row_share", col("row_count") / month_row_count)


def diff_landing_against_store(landing: Landing, store: ExtractStore) -> DataFrame:
    """Return rows whose counts differ between a re-downloaded month and its stored extract."""
    redownloaded = landing.only(col("month_key").isin(store.months()))
    file_months = broadcast(redownloaded.files.select("file_id", "month_key"))
    stored_df = store.read(collect_distinct_months(redownloaded.files)).join(
        file_months, "month_key"
    )
    combined_df = stored_df.withColumn("stored", lit(True)).unionByName(
        cast_to_shipment_schema(redownloaded.rows, "file_id").withColumn(
            "stored", lit(False)
        )
    )
    counts = combined_df.groupBy("file_id", *SHIPMENT_COLUMNS).agg(
        count_if("stored").alias("stored_copies"),
        count_if(~col("stored")).alias("file_copies"),
    )
    return counts.filter(col("stored_copies") != col("file_copies"))


def reconcile_months(
    landing: Landing,
    shipments: DataFrame,
    published: DataFrame,
    rules: IngestRules = IngestRules(),
) -> DataFrame:
    """Reconcile each month across landing, store and published data, and derive its ``next_step``.

    For a month that has landed but is not stored, the step is 'download_again' if its file fails
    validation, 'blocked' if an earlier pending file fails, and 'ingest' otherwise. For other months
    it is 'restore' if only the published copy exists, 'publish' if it is stored but unpublished,
    and 'compare' if it landed again after publication.
    """
    stored_totals = materialize(compute_monthly_totals(shipments))
    pending = landing.only(
        ~col("month_key").isin(collect_distinct_months(stored_totals))
    )
    invalid_months = collect_distinct_months(
        validate_files(pending, rules).filter(~col("valid"))
    )
    combined_df = (
        landing.files.filter(has_valid_file_name())
        .select("month_key", "landed_at")
        .unionByName(stored_totals, allowMissingColumns=True)
        .unionByName(published, allowMissingColumns=True)
    )
    month_status = combined_df.groupBy("month_key").agg(
        F.max("landed_at").alias("landed_at"),
        total("row_count").alias("stored_rows"),
        F.max("published_at").alias("published_at"),
    )
    is_missing_from_store = col("stored_rows") == 0
    is_pending = is_missing_from_store & isnotnull("landed_at")
    month = col("month_key")
    next_step = (
        when(month.isin(invalid_months), "download_again")
        .when(is_pending & (month > lit(min(invalid_months, default=None))), "blocked")
        .when(is_pending, "ingest")
        .when(is_missing_from_store, "restore")
        .when(isnull("published_at"), "publish")
        .when(col("landed_at") > col("published_at"), "compare")
    )
    return month_status.withColumn("next_step", next_step)


def _count_shipment_duplicates(
    shipments: DataFrame, code_label_pairs: Sequence[tuple[str, str]] = ()
) -> DataFrame:
    return count_duplicates(shipments.select(SHIPMENT_COLUMNS), coded=code_label_pairs)
