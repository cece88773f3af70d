"""Export the busiest lanes as month-by-lane matrices for use in spreadsheets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lanegauge.cluster import materialize
from lanegauge.operators import basket
from lanegauge.operators.lanes import aggregate_lane_months
from lanegauge.rules import IndexRules
from lanegauge.sources.partitions import overwrite_partitions

_MEASURES = ["rate", "trips", "kg"]
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_wide_panel(
    shipments: DataFrame, out_dir: str, rules: IndexRules = IndexRules()
) -> DataFrame:
    """Write month-by-lane CSV matrices of rate, trips and kg for the top lanes, except light ones.

    The CSV headers are lane names. The returned DataFrame uses fixed column names (``lane_01``,
    ``lane_02``, ...) instead, in the same order.
    """
    top_lanes = basket.select_top_lanes(
        basket.build_lane_histories(aggregate_lane_months(shipments, rules)),
        rules.top_n,
    )
    grid = materialize(
        basket.build_lane_month_grid(top_lanes, rules.min_density).filter(~col("light"))
    )
    lanes = sorted(
        row.lane for row in basket.filter_latest_period(grid).select("lane").collect()
    )
    lane_columns = [f"lane_{number:02d}" for number in range(1, rules.top_n + 1)]
    column_by_lane = {
        lane: lane_columns[position] for position, lane in enumerate(lanes)
    }
    wide_df = pivot_panel(grid, column_by_lane, lane_columns)
    _write_matrices(wide_df, {"month_key": "month_key", **column_by_lane}, out_dir)
    return wide_df


def pivot_panel(
    grid: DataFrame, column_by_lane: dict[str, str], columns: list[str]
) -> DataFrame:
    """Pivot a small set of lanes into ``columns``, with one row per measure and month."""
    measures = [col(name).cast("double").alias(name) for name in _MEASURES]
    long_df = grid.select("month_key", "lane", *measures).unpivot(
        ["month_key", "lane"], _MEASURES, "measure", "value"
    )
    renamed_df = (
        long_df.replace(column_by_lane, subset=["lane"]) if column_by_lane else long_df
    )
    return (
        renamed_df.groupBy("measure", "month_key").pivot("lane", columns).max("value")
    )


def _write_matrices(
    wide_df: DataFrame, column_by_header: dict[str, str], out_dir: str
) -> None:
    # Write the header as a data row: lane names may differ only in case, but column names cannot.
    header_cols = [
        lit(header).alias(column) for header, column in column_by_header.items()
    ]
    header_rows = (
        wide_df.sparkSession.tvf.explode(lit(_MEASURES))
        .toDF("measure")
        .select("*", *header_cols)
    )
    data_rows = wide_df.select(
        "measure", *[col(name).cast("string") for name in column_by_header.values()]
    )
    csv_rows = header_rows.unionByName(data_rows).repartition("measure")
    sorted_rows = csv_rows.sortWithinPartitions(
        "measure", col("month_key").try_cast("bigint")
    )
    overwrite_partitions(sorted_rows, out_dir, ["measure"], "csv", **_CSV_OPTIONS)
