"""Partitioned Parquet tables with a large number of small partitions, such as one per workbook.

Spark's built-in writer commits every partition from the driver, its reader lists them all there,
and for small files the per-file overhead of both far exceeds the I/O. Here the tasks write, list
and read the files with Arrow. The layout matches Spark's, so its built-in reader still works.
"""

import posixpath
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    replace,
    struct,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from lanegauge.cluster import materialize, scratch_tables, register_pickle_by_value
from lanegauge.sources.files import list_files, resolve_filesystem, repartition_by_size
from lanegauge.sources.partitions import (
    partition_folder,
    read_if_exists,
    overwrite_partitions,
)
from lanegauge.sources.paths import exists, qualify_path

register_pickle_by_value(__name__)

_FILE_NAME = "part-00000.parquet"
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
_ROWS_PER_BATCH = 10_000
# File systems that can rename directories. On others, such as object stores, a directory appears
# implicitly with its first file.
_WITH_REAL_FOLDERS = ("local", "hdfs")


def overwrite_small_partitions(rows: DataFrame, path: str, by: Sequence[str]) -> None:
    """Overwrite each partition present in ``rows`` from a single task, leaving others unchanged.

    Each partition is written atomically, but a failed job may commit only some of them. Rerunning
    the job or retrying a task overwrites those already written.
    """
    url = qualify_path(rows.sparkSession, path)
    data_columns = rows.drop(*by).columns
    string_cols = [F.col(key).cast("string") for key in by]
    partition_values = [
        when(col != "", col).otherwise(_NO_VALUE) for col in string_cols
    ]
    with_folder_df = rows.withColumn(
        "_folder", concat_ws("/", *map(partition_folder, by, partition_values))
    )

    def write_partitions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_filesystem(url)
        for relative_path, runs in groupby(_runs(batches, "_folder"), itemgetter(0)):
            folder, chunks = f"{base_path}/{relative_path}", map(itemgetter(1), runs)
            is_new = file_system.get_file_info(folder).type == FileType.NotFound
            existing_files = (
                [] if is_new else file_system.get_file_info(FileSelector(folder))
            )
            if all(entry.base_name == _FILE_NAME for entry in existing_files):
                _write_partition_atomically(
                    file_system,
                    folder,
                    is_new,
                    (chunk.select(data_columns) for chunk in chunks),
                )
            else:
                yield from chunks

    # Only partitions that contain another writer's files are yielded back for Spark to overwrite.
    sorted_df = with_folder_df.repartition("_folder").sortWithinPartitions("_folder")
    overwrite_partitions(
        sorted_df.mapInArrow(write_partitions, with_folder_df.schema).drop("_folder"),
        path,
        by,
    )


def read_small_partitions(
    spark: SparkSession, path: str, schema: str, by: str
) -> DataFrame:
    """Read a table's ``schema`` columns followed by its ``by`` partition columns.

    Returns an empty DataFrame if the table does not exist yet. Every scan opens every file, so
    materialize the result if it is used more than once.
    """
    if not exists(spark, path):
        return read_if_exists(spark, path, f"{schema}, {by}")
    url = qualify_path(spark, path)
    file_schema = to_arrow_schema(StructType.fromDDL(schema))
    partition_schema = StructType.fromDDL(by)
    path_pattern = (
        r"\A"
        + "/".join(rf"\Q{name}\E=([^/]*)" for name in partition_schema.names)
        + r"\z"
    )

    def parse_partition_value(level: int, key: StructField) -> Column:
        escaped = nullif(regexp_extract("folder", path_pattern, level), lit(_NO_VALUE))
        decoded = url_decode(replace(escaped, lit("+"), lit("%2B")))
        return decoded.cast(key.dataType).alias(key.name)

    with scratch_tables(spark) as scratch:
        listing_df = list_files(spark, path, scratch).where(
            F.col("folder").rlike(path_pattern)
        )
        partition = struct(
            *[parse_partition_value(*key) for key in enumerate(partition_schema, 1)]
        ).alias("partition")
        files_df = materialize(
            listing_df.where("size > 0").select("file_id", "size", partition)
        )

    def read_partitions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_filesystem(url)
        for batch in batches:
            paths = [
                f"{base_path}/{file_id}" for file_id in batch["file_id"].to_pylist()
            ]
            for data_batch, file_indices in _read_file_batches(
                file_system, paths, file_schema
            ):
                partition_values = batch["partition"].take(file_indices).flatten()
                yield pa.record_batch(
                    data_batch.columns + partition_values,
                    file_schema.names + partition_schema.names,
                )

    return repartition_by_size(files_df).mapInArrow(read_partitions, f"{schema}, {by}")


def _runs(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split batches into runs of equal ``key`` values, yielding ``(value, slice)`` pairs."""
    for batch in batches:
        runs = pc.run_end_encode(batch[key])
        bounds = pairwise([0, *runs.run_ends.to_pylist()])
        for value, (start, end) in zip(runs.values.to_pylist(), bounds, strict=True):
            yield value, batch[start:end]


def _write_partition_atomically(
    file_system: FileSystem,
    folder: str,
    is_new: bool,
    batches: Iterator[pa.RecordBatch],
) -> None:
    """Write a partition to a hidden staging path, then commit it with a single rename."""
    staging_path = f"{posixpath.dirname(folder)}/.{uuid.uuid4().hex}"
    file_path = staging_path
    target_path = f"{folder}/{_FILE_NAME}"
    if is_new and file_system.type_name in _WITH_REAL_FOLDERS:
        file_path = f"{staging_path}/{_FILE_NAME}"
        target_path = folder
        file_system.create_dir(staging_path)
    first_batch = next(batches)
    with (
        file_system.open_output_stream(
            file_path, compression=None, buffer_size=1 << 16
        ) as stream,
        pq.ParquetWriter(stream, first_batch.schema, store_schema=False) as writer,
    ):
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
    file_system.move(staging_path, target_path)


def _read_file_batches(
    file_system: FileSystem, paths: Sequence[str], schema: pa.Schema
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the files' rows in coalesced batches, with each row's file index into ``paths``."""
    chunks, file_indices, row_count = [], [], 0
    for file_index, path in enumerate(paths):
        with file_system.open_input_file(path) as file:
            for chunk in pq.ParquetFile(file).iter_batches(
                _ROWS_PER_BATCH, use_threads=False
            ):
                schema_matches = chunk.schema == schema
                chunks.append(
                    chunk if schema_matches else chunk.select(schema.names).cast(schema)
                )
                file_indices.append(np.full(len(chunk), file_index))
                row_count += len(chunk)
                if row_count >= _ROWS_PER_BATCH:
                    yield pa.concat_batches(chunks), np.concatenate(file_indices)
                    chunks, file_indices, row_count = [], [], 0
    if chunks:
        yield pa.concat_batches(chunks), np.concatenate(file_indices)
