"""Test per-cell, per-file and per-folder overhead when loading many synthetic workbooks."""

from xml.etree import ElementTree

import pytest

from lanegauge.sources import files, workbooks
from lanegauge.sources.files import (
    compute_folder_sizes,
    read_files,
    repartition_by_size,
)
from tests.builders import make_xlsx_from_xml


@pytest.fixture
def batches_sent(spark, monkeypatch):
    """Return an accumulator that counts the non-empty batches yielded by mapInArrow tasks."""
    batch_count = spark.sparkContext.accumulator(0)
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def counting_map_in_arrow(df, func, schema):
        def count_batches(batches):
            for batch in func(batches):
                batch_count.add(min(len(batch), 1))
                yield batch

        return original_map_in_arrow(df, count_batches, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", counting_map_in_arrow)
    return batch_count


def test_simple_cells_and_strings_do_not_allocate_xml_elements(monkeypatch):
    created_tags = []
    original_tree_builder = ElementTree.TreeBuilder

    def element_factory(tag, attributes):
        created_tags.append(tag)
        return ElementTree.Element(tag, attributes)

    def make_row_xml(index: int) -> str:
        numeric_cells = "".join(
            f'<c r="{letter}{index + 1}"><v>7</v></c>' for letter in "BCDEFGHIJ"
        )
        return f'<row r="{index + 1}"><c r="A{index + 1}" s="1" t="s"><v>{index}</v></c>{numeric_cells}</row>'

    texts = ["MES", *(f"ñ{i}" for i in range(499))]
    shared_strings = "".join(f"<si><t>{text}</t></si>" for text in texts)
    monkeypatch.setattr(
        ElementTree, "TreeBuilder", lambda: original_tree_builder(element_factory)
    )
    *rows, summary = workbooks._decode_workbook(
        make_xlsx_from_xml("".join(map(make_row_xml, range(500))), shared_strings), True
    )
    assert summary[1:4] == (True, ["MES", *"7" * 9], 499)
    assert [(record[0], record[4]) for record in rows] == list(enumerate(texts[1:], 2))
    assert len(created_tags) < 3 * len(texts)


@pytest.mark.parametrize(
    ("cells", "texts"),
    [
        ('<c r="C1" s="2"/><c><v>d</v></c><c r="C1"><v>c</v></c>', ["c", "d"]),
        ('<c r="B1" t="s"><v></v></c><c r="C1" t="n"><v>0</v></c>', ["0"]),
        ('<c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>3</v></c>', ["z"]),
        ('<c r="B1" t="inlineStr"><is><t> ñ\r\n"t="s"</t></is></c>', [' ñ\n"t="s"']),
        ('<c r="B1"><v>&lt;&#241;</v></c><c r="C1" t="s"><v>2</v></c>', ["<ñ", "&"]),
        ('<!-- <row><c r="B1"><v>1</v></c> -->', []),
        ('<c r="B1"><v><![CDATA[<row><c r="A1"/>]]></v></c>', ['<row><c r="A1"/>']),
        # Deliberately corrupted for the test.
        ('<c r="B1" t="s"><v>4</v></c>', None),
        ('<c r="B1"><v>\x01</v></c>', None),
        ('<c r="B1"><v>]]></v></c>', None),
    ],
)
def test_mixed_cells_decode_consistently_across_chunk_boundaries(
    monkeypatch, cells, texts
):
    shared_strings = "".join(
        f"<si><t>{text}</t></si>" for text in ("a", "", "&amp;", "z")
    )
    content = make_xlsx_from_xml(
        f'<row r="1"><c r="A1" t="s"><v>0</v></c>{cells}</row>', shared_strings
    )
    for chunk_size in range(1, 300):
        monkeypatch.setattr(workbooks, "_CHUNK_BYTES", chunk_size)
        (summary,) = workbooks._decode_workbook(content, True)
        assert summary[1:3] == (
            (False, None) if texts is None else (True, ["a", *texts])
        )


def test_small_files_are_batched_up_to_byte_limit(
    spark, tmp_path, batches_sent, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    contents = {str(i): b"%08d" % i for i in range(10 * num_cores)}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    listing_df = spark.range(len(contents)).selectExpr(
        "string(id) AS file_id", "8 AS size"
    )
    assert (
        dict(read_files(listing_df, str(tmp_path)).drop("size").collect()) == contents
    )
    assert batches_sent.value <= num_cores

    batches_sent.value = 0
    monkeypatch.setattr(files, "_BYTES_PER_BATCH", 8)
    assert (
        dict(read_files(listing_df, str(tmp_path)).drop("size").collect()) == contents
    )
    assert batches_sent.value == len(contents)


def test_small_folders_are_batched(spark, tmp_path, batches_sent):
    num_cores = spark.sparkContext.defaultParallelism
    sizes = {str(size): size for size in range(10 * num_cores)}
    for name, size in sizes.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "part").write_bytes(bytes(size))
    folders_df = spark.range(len(sizes)).selectExpr("string(id)")
    assert dict(compute_folder_sizes(folders_df, str(tmp_path)).collect()) == sizes
    assert batches_sent.value <= num_cores


def test_partition_count_rounds_up_to_multiple_of_cores(spark):
    num_cores = spark.sparkContext.defaultParallelism
    listing_df = spark.range(4 * (num_cores + 1)).selectExpr(
        f"{files._BYTES_PER_TASK // 4} AS size"
    )
    assert repartition_by_size(listing_df).rdd.getNumPartitions() == 2 * num_cores
