"""Distributed listing, reading and writing of whole files, such as workbooks and pages.

Spark's ``binaryFile`` source holds the full listing on the driver, skips the empty files left by
failed downloads, and cannot prune files through a join. Here a listing is an ordinary DataFrame,
so jobs select files with joins and only the selected files are read.
"""

import math
import posixpath
import re
import string
import uuid
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    nullif,
    regexp_extract,
    substring_index,
)
from pyspark.sql.types import StructType

from lanegauge.cluster import Materializer, materialize_table, register_pickle_by_value
from lanegauge.sources.paths import exists, qualify_path, make_directory

register_pickle_by_value(__name__)

TOP_FOLDER = "."

_BYTES_PER_TASK = 32 << 20
# Passing a batch to Spark costs more than reading a small file or directory, so batch many at once.
_BYTES_PER_BATCH = 1 << 20
_ENTRIES_PER_BATCH = 10_000
_ENTRY = "file_id string, is_folder boolean, size bigint, landed_at timestamp"


def list_files(
    spark: SparkSession,
    root: str,
    scratch: Materializer = materialize_table,
    hidden: bool = False,
    descend: Column | None = None,
) -> DataFrame:
    """Recursively list the files under ``root``, with their ``size`` and ``landed_at``.

    The listing is a snapshot materialized by ``scratch``. ``file_id`` is the path relative to
    ``root``, and is also split into ``folder`` and ``file_name``. Names that start with a dot or an
    underscore are store metadata and are listed only if ``hidden`` is set, as it should be for a
    landing directory. ``descend`` is a predicate on ``file_id`` that selects which immediate
    subdirectories of ``root`` to traverse.

    The traversal is breadth-first and repartitions the directories at each level, so a task holds
    only one directory's entries at a time, even if a single subtree has nearly all the files.

    Raises:
        FileNotFoundError: If ``root`` does not exist.
    """
    if not exists(spark, root):
        raise FileNotFoundError(f"No such folder: {root}")
    url = qualify_path(spark, root)
    is_included = lit(hidden) | ~is_hidden()
    entries_df = _expand_directories(
        _to_folder_entries(spark.sql("SELECT ''")), url
    ).filter(is_included)
    if descend is not None:
        entries_df = entries_df.filter(~col("is_folder") | descend)
    level_dfs = []
    while not level_dfs or not entries_df.isEmpty():
        repartitioned_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, "file_id"
        )
        level_dfs.append(
            scratch(_expand_directories(repartitioned_df, url).filter(is_included))
        )
        entries_df = level_dfs[-1].filter("is_folder")
    files_df = reduce(DataFrame.union, level_dfs).filter(~col("is_folder"))
    return with_path_parts(files_df.drop("is_folder"))


def compute_folder_sizes(folders: DataFrame, root: str) -> DataFrame:
    """Return the total ``size`` of the data files in each directory, omitting those with none.

    ``folders`` must be a single column of distinct paths relative to ``root``.
    """
    spark = folders.sparkSession
    repartitioned_df = _to_folder_entries(folders).repartition(
        spark.sparkContext.defaultParallelism, "file_id"
    )
    entries_df = with_path_parts(
        _expand_directories(repartitioned_df, qualify_path(spark, root))
    )
    return (
        entries_df.filter(~is_hidden())
        .groupBy("folder")
        .agg(F.sum("size").alias("size"))
    )


def is_hidden() -> Column:
    """Return a predicate for ``file_id`` paths that Spark's built-in readers skip as hidden."""
    return col("file_id").rlike(r"(\A|/)[._]")


def repartition_by_size(files: DataFrame) -> DataFrame:
    """Repartition rows round-robin, choosing the partition count from their total ``size``.

    Every core gets the same number of tasks, so no core is idle during the last wave.
    """
    row_count, total_bytes = files.agg(count("*"), F.sum("size")).collect()[0]
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    num_tasks = num_cores * math.ceil((total_bytes or 1) / _BYTES_PER_TASK / num_cores)
    return files.repartition(max(1, min(row_count, num_tasks)))


def with_path_parts(files: DataFrame) -> DataFrame:
    """Split each relative path ``file_id`` into ``folder`` and ``file_name``."""
    folder = nullif(regexp_extract("file_id", r"(?s)\A(.*)/", 1), lit(""))
    return files.withColumns(
        {
            "folder": coalesce(folder, lit(TOP_FOLDER)),
            "file_name": substring_index("file_id", "/", -1),
        }
    )


def read_files(files: DataFrame, root: str) -> DataFrame:
    """Add the binary ``content`` to rows from :func:`list_files`, using tasks of similar size."""
    url = qualify_path(files.sparkSession, root)

    def read_contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_filesystem(url)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, file_id in enumerate(batch["file_id"].to_pylist(), 1):
                with file_system.open_input_file(f"{base_path}/{file_id}") as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                    file_rows = batch[end - len(contents) : end]
                    yield file_rows.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return repartition_by_size(files).mapInArrow(
        read_contents, f"{files.schema.toDDL()}, content binary"
    )


def write_files(files: DataFrame, root: str) -> None:
    """Write each row's ``content``, text or bytes, to its relative path ``file_id``.

    Each file is written to a temporary path and then renamed, so readers and retried tasks never
    see a partial file. Files not listed in ``files`` are left unchanged.
    """
    make_directory(files.sparkSession, root)
    url = qualify_path(files.sparkSession, root)

    def write_contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_filesystem(url)
        for batch in batches:
            temp_paths = {}
            for file_id, content in zip(
                batch["file_id"].to_pylist(), batch["content"], strict=True
            ):
                folder = posixpath.dirname(f"{base_path}/{file_id}")
                if folder not in temp_paths:
                    file_system.create_dir(folder)
                    temp_paths[folder] = f"{folder}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(
                    temp_paths[folder], compression=None
                ) as file:
                    file.write(content.as_buffer())
                file_system.move(temp_paths[folder], f"{base_path}/{file_id}")
            yield batch.select(["file_id"])

    contents_df = files.select("file_id", col("content").cast("binary"))
    contents_df.mapInArrow(write_contents, "file_id string").write.format("noop").mode(
        "append"
    ).save()


def resolve_filesystem(url: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URL to an Arrow file system and a path within it, for use inside a task."""
    ascii_url = quote(url, safe=string.punctuation)
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", ascii_url))


def _to_folder_entries(paths: DataFrame) -> DataFrame:
    return (
        paths.toDF("file_id")
        .withColumn("is_folder", lit(True))
        .to(StructType.fromDDL(_ENTRY))
    )


def _expand_directories(entries: DataFrame, url: str) -> DataFrame:
    """Replace each directory entry with its immediate children."""

    def expand_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_filesystem(url)
        for batch in batches:
            yield batch.filter(pc.invert(batch["is_folder"]))
            children = (
                (posixpath.join(folder, entry.base_name), entry)
                for folder in batch["file_id"].filter(batch["is_folder"]).to_pylist()
                for entry in file_system.get_file_info(
                    FileSelector(f"{base_path}/{folder}", allow_not_found=True)
                )
            )
            for chunk in batched(children, _ENTRIES_PER_BATCH):
                columns = [
                    [file_id for file_id, _ in chunk],
                    [entry.type == FileType.Directory for _, entry in chunk],
                    [entry.size for _, entry in chunk],
                    [entry.mtime for _, entry in chunk],
                ]
                yield pa.record_batch(columns, schema=batch.schema)

    return entries.mapInArrow(expand_batches, _ENTRY)
