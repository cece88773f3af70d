"""Shared helpers for the brute-force reference queries, which process whole tables in pandas."""

import pandas as pd

from lanegauge.plans.inputs_sql import CHANGES_CTE
from tests.comparing import run_sql


def table(data_dir: str, name: str, condition: str = "true") -> pd.DataFrame:
    """Load an input table, or the ``lane_rows``, ``cells`` or ``changes`` CTE, using DuckDB."""
    return run_sql(
        f"WITH {CHANGES_CTE} SELECT * FROM {name} WHERE {condition}", data_dir
    ).to_pandas()


def month_number(month_key):
    return month_key // 100 * 12 + month_key % 100


def pooled_rate(rows: pd.DataFrame) -> float:
    return rows.paid.sum() / (rows.kg.sum() / 1000 * rows.km.mean())
