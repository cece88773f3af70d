"""Tests that reruns on changed input or after an interruption cause no stale or lost data."""

import pytest

from lanegauge import IndexRules, IngestRules
from lanegauge.jobs import index, ingest, publishing, repairs
from lanegauge.sources.extracts import ExtractStore
from tests.builders import drop, make_df, make_landing, make_lane_series, make_shipment

RULES = IngestRules(min_rows=10)


@pytest.fixture
def store(spark, tmp_path) -> ExtractStore:
    return ExtractStore(spark, str(tmp_path / "store"))


@pytest.fixture
def salvage(spark, store, tmp_path):
    def load_and_count(file: dict, replace: bool = False) -> tuple[int, int]:
        quarantined_df = repairs.load_with_quarantine(
            make_landing(spark, file), store, f"{tmp_path}/aside", replace
        )
        return store.read().count(), quarantined_df.count()

    return load_and_count


def test_quarantine_rerun_can_clear_stored_or_quarantined_rows(salvage):
    assert salvage(drop(202101, galones="-1")) == (9, 1)
    assert salvage(drop(202101)) == (10, 0)
    assert salvage(drop(202101, size=1, galones="x")) == (0, 1)


def test_truncated_file_overwrites_complete_month_only_with_replace(
    spark, store, salvage, caplog
):
    ingest.ingest(make_landing(spark, drop(202101)), store, RULES)
    assert salvage(drop(202101, size=2)) == (10, 0)
    assert "already stored whole: [202101]" in caplog.text
    assert salvage(drop(202101, size=2), replace=True) == (2, 0)
    repairs.reload_months(make_landing(spark, drop(202101, size=12)), store, RULES)
    assert salvage(drop(202101, size=2)) == (12, 0)


def test_reload_interrupted_during_partition_swap_recovers_on_rerun(
    spark, store, tmp_path
):
    def interrupt_partition_swap(*_, **__):
        (tmp_path / "store/month=202101").rename(tmp_path / "swapped out")
        raise InterruptedError

    def reload(*files: dict) -> list[tuple]:
        report = repairs.reload_months(make_landing(spark, *files), store, RULES)
        return [row[1:4] for row in sorted(report.collect())]

    store.write(make_df(spark, "shipments", make_lane_series("A → B", [1, 1])))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "write", interrupt_partition_swap)
        reload(drop(202101))
    assert reload(drop(202102)) == [("lost", 1, 0), ("replaced", 1, 10)]
    assert reload(drop(202101)) == [("replaced", 1, 10), ("untouched", 10, 10)]
    assert store.read().count() == 20


def test_empty_basket_clears_stale_scores(spark, tmp_path):
    shipments = make_df(spark, "shipments", make_lane_series("A → B", [100, 101, 102]))
    assert index.publish_scores(shipments, str(tmp_path)).count() == 2
    assert index.publish_scores(
        shipments, str(tmp_path), IndexRules(min_density=99)
    ).isEmpty()


def test_month_without_eligible_rows_is_removed_from_curated_table(spark, tmp_path):
    shipments = make_df(
        spark, "shipments", [make_shipment(202101, km=300.0), make_shipment(202102)]
    )
    assert publishing.publish_eligible(shipments, str(tmp_path)).count() == 2
    (row,) = publishing.publish_eligible(
        shipments, str(tmp_path), IndexRules(min_km=400)
    ).collect()
    assert row.period.month == 2


@pytest.mark.parametrize("top_n", [None, 0])
def test_index_rules_require_positive_top_n(top_n):
    with pytest.raises(ValueError, match="top_n must be a positive number"):
        IndexRules(top_n=top_n)
