"""Test breadth-first file listing on directory trees of any depth."""

import pytest
from pyspark.sql.functions import col, input_file_name

from lanegauge.sources.files import list_files


def make_files(root, names: list[str]) -> None:
    for name in names:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(name)


@pytest.mark.parametrize("hidden", [False, True])
def test_lists_each_file_once_at_any_depth(spark, tmp_path, hidden):
    visible_paths = ["top", "a/one", "a/b/two", "a/b/c/d/four"]
    hidden_paths = ["_top", "a/b/.c/three"]
    make_files(tmp_path, [*visible_paths, *hidden_paths, "closed/b/two"])
    (tmp_path / "a" / "empty").mkdir()
    files_df = list_files(
        spark, str(tmp_path), hidden=hidden, descend=col("file_id") != "closed"
    )
    expected = [(name, len(name)) for name in visible_paths + hidden_paths * hidden]
    assert sorted(files_df.select("file_id", "size").collect()) == sorted(expected)


def test_large_subtree_is_listed_by_multiple_tasks(spark, tmp_path):
    make_files(tmp_path, [f"2024/region-{i}/file" for i in range(40)])
    files_df = list_files(spark, str(tmp_path))
    counts_per_task = files_df.groupBy(input_file_name()).count().collect()
    assert sum(row["count"] for row in counts_per_task) == 40
    assert len(counts_per_task) >= min(2, spark.sparkContext.defaultParallelism)
