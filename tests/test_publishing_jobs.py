"""Tests for the outputs, validation and rerun behaviour of the index and bulletin jobs."""

import csv
import json
import logging

import pytest

from lanegauge import IndexRules, IngestRules
from lanegauge.jobs import bulletin, cycle, index, matrices
from lanegauge.sources.extracts import ExtractStore
from tests.builders import (
    drop,
    make_df,
    make_landing,
    list_output_files,
    make_lane_series,
    make_shipment,
    get_file_mtimes,
)

HISTORY = [
    *make_lane_series("CAÑAS SUR → ALTO NORTE", [100, 100, 125], trips=600),
    *make_lane_series("MINA SUR → ALTO NORTE", [200, 200, 200], trips=600),
    *make_lane_series("PAUSA SUR → ALTO NORTE", [200, 200, None]),
    *make_lane_series("VAIVÉN SUR → ALTO NORTE", [100, 300, 100]),
    *make_lane_series("VACÍO SUR → ALTO NORTE", [100, 100, 100], kg=2000.0),
]


def texts(folder) -> dict[str, str]:
    return {
        str(path.relative_to(folder)): path.read_text("utf-8")
        for path in list_output_files(folder)
    }


def make_extract_store(spark, base_dir, rows: list[dict]) -> ExtractStore:
    return ExtractStore(
        spark, str(base_dir / "extracts"), make_df(spark, "shipments", rows)
    )


def test_rerun_overwrites_only_target_month(spark, tmp_path):
    extract_dir = str(tmp_path / "extracts")
    index_dir = tmp_path / "index"
    ExtractStore(spark, extract_dir).write(make_df(spark, "shipments", HISTORY))
    index.publish_history(make_df(spark, "shipments", HISTORY), str(index_dir))
    before = texts(index_dir)
    index.index_folder(
        spark, extract_dir, str(index_dir), IndexRules(top_n=1), as_of=202102
    )
    after = texts(index_dir)
    assert len(before) == len(after) == 3
    assert [name for name in after if after[name] != before[name]] == [
        "indice_202102.json"
    ]


@pytest.mark.parametrize("month_key", [202113, None])
def test_publish_index_rejects_invalid_month_even_on_ineligible_row(
    spark, tmp_path, month_key
):
    store = make_extract_store(
        spark, tmp_path, [make_shipment(), make_shipment(month_key, paid=0.0)]
    )
    with pytest.raises(ValueError, match="no yyyyMM month"):
        index.publish_index(store, str(tmp_path))
    assert not texts(tmp_path)


def test_empty_basket_overwrites_existing_vintages(spark, tmp_path):
    shipments = make_df(spark, "shipments", HISTORY)
    assert index.publish_vintages(shipments, str(tmp_path)).count() == 4 + 4 + 3
    assert index.publish_vintages(
        shipments, str(tmp_path), IndexRules(min_density=99)
    ).isEmpty()


def test_matrix_headers_preserve_exact_lane_names(spark, tmp_path):
    lanes = [' A, "D. C." → B', "A → B", "a → b"]
    rows = (
        make_lane_series(lanes[0], [1, 2])
        + make_lane_series(lanes[1], [None, 3])
        + make_lane_series(lanes[2], [4, 5])
    )
    matrices.export_wide_panel(make_df(spark, "shipments", rows), str(tmp_path))
    assert len(get_file_mtimes(tmp_path)) == 3
    (rates_path,) = get_file_mtimes(tmp_path / "measure=rate")
    assert list(csv.reader(rates_path.read_text("utf-8").splitlines())) == [
        ["month_key", *lanes],
        ["202101", "1.0", "", "4.0"],
        ["202102", "2.0", "3.0", "5.0"],
    ]


def test_cycle_interrupted_at_each_stage_matches_uninterrupted_run(spark, tmp_path):
    landing = make_landing(spark, drop(202104), drop(202105, size=1), drop(202106))

    def run(base_dir):
        working_store = ExtractStore(
            spark, f"{base_dir}/working", make_df(spark, "shipments", HISTORY)
        )
        published_store = ExtractStore(spark, f"{base_dir}/published")
        cycle.run_cycle(
            landing,
            working_store,
            published_store,
            *[f"{base_dir}/out"] * 2,
            IngestRules(10),
        )
        return published_store.months(), texts(base_dir / "out")

    def interrupt(*_):
        raise InterruptedError

    for stage in ("sync_extracts", "publish_index", "publish_bulletins"):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(cycle, stage, interrupt)
            run(tmp_path / "stopped")
    months, outputs = run(tmp_path / "stopped")
    assert months == [202101, 202102, 202103, 202104]
    assert {"indice_202104.json", "boletin_202104.md"} < outputs.keys()
    assert (months, outputs) == run(tmp_path / "straight")
