"""Read extracts written by external tools, whose column names, order and types may differ."""

import json
from collections.abc import Collection, Iterable, Iterator
from functools import reduce
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, isnotnull, lit, posexplode_outer, when
from pyspark.sql.pandas.types import to_arrow_schema

from lanegauge.cluster import materialize, scratch_tables, register_pickle_by_value
from lanegauge.schema import RAW_COLUMNS, FIELDS, MONTH, SHIPMENT_COLUMNS, Field
from lanegauge.sources.files import list_files, resolve_filesystem, repartition_by_size
from lanegauge.sources.paths import escape_glob, qualify_path, is_file

register_pickle_by_value(__name__)

_SUFFIX = ".parquet"
_KNOWN_COLUMN_NAMES = frozenset(SHIPMENT_COLUMNS + RAW_COLUMNS)


def read_external_extracts(
    spark: SparkSession, path: str, own_prefix: str
) -> DataFrame | None:
    """Read shipments from a Parquet file or directory, skipping ``own_prefix`` subdirectories.

    Columns may have our names or the registry's. Executors read the footers, and only the distinct
    schemas are collected. If all files share a schema, they are read with a regular scan. However,
    tools that infer types per month may store a weight as an integer in one file and a float in the
    next, which a single scan cannot read. In that case the executors read each row group with its
    own schema. Returns None if there are no Parquet files.

    Raises:
        ValueError: If a file follows neither naming convention.
    """
    if is_file(spark, path):
        return union_extracts([_read_known_columns(spark, path)])
    url = qualify_path(spark, path)
    with scratch_tables(spark) as scratch:
        files_df = list_files(
            spark, path, scratch, descend=~col("file_id").startswith(own_prefix)
        )
        row_groups_df = _list_row_groups(
            files_df.where(col("file_name").endswith(_SUFFIX)), url
        )
    sample_files = sorted(
        row_groups_df.groupBy("layout").agg(F.min("file_id")).collect()
    )
    if not sample_files:
        return None
    samples = {
        schema_json: _read_known_columns(spark, f"{path}/{file_id}")
        for schema_json, file_id in sample_files
    }
    if len(samples) > 1:
        return union_extracts(
            [_read_parts(row_groups_df, url, *sample) for sample in samples.items()]
        )
    reader = spark.read.schema(samples.popitem()[1].schema)
    scan_df = reader.parquet(
        escape_glob(path), pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True
    )
    is_store_file = col("_metadata.file_path").contains(
        f"{urlsplit(url).path}/{own_prefix}"
    )
    return union_extracts([scan_df.where(~is_store_file)])


def union_extracts(extracts: Collection[DataFrame]) -> DataFrame:
    """Union extracts by name, cast to the declared types. Missing columns and NaN become null."""

    def conform_column(field: Field, dtypes: dict[str, str]) -> Column:
        source_name = _find_matching_column(field, dtypes)
        value = col(source_name) if source_name else lit(None)
        if dtypes.get(source_name) in ("float", "double"):
            value = when(~isnan(value), value)
        return value.try_cast(field.type).alias(field.name)

    def conform_schema(extract_df: DataFrame) -> DataFrame:
        dtypes = dict(extract_df.dtypes)
        # Assume a single extract already in our schema has no NaN, to preserve predicate pushdown.
        if len(extracts) == 1 and dtypes == {
            field.name: field.type for field in FIELDS
        }:
            return extract_df.select(SHIPMENT_COLUMNS)
        return extract_df.select([conform_column(field, dtypes) for field in FIELDS])

    return reduce(DataFrame.unionByName, map(conform_schema, extracts))


def _find_matching_column(field: Field, column_names: Iterable[str]) -> str | None:
    return next(
        (name for name in column_names if name.lower() in (field.name, field.cell)),
        None,
    )


def _read_known_columns(spark: SparkSession, file_path: str) -> DataFrame:
    """Read a file's known columns, requiring the month and at least half of all fields."""
    extract_df = spark.read.parquet(escape_glob(file_path))
    known_columns = [
        name
        for field in FIELDS
        if (name := _find_matching_column(field, extract_df.columns))
    ]
    if not _find_matching_column(MONTH, known_columns) or 2 * len(known_columns) < len(
        FIELDS
    ):
        raise ValueError(
            f"{file_path} is no extract: it has the columns {', '.join(extract_df.columns)}"
        )
    return extract_df.select(known_columns)


def _list_row_groups(files: DataFrame, url: str) -> DataFrame:
    """List each row group's schema (``layout``) and ``size``. A file with none still gets a row."""

    def read_footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_filesystem(url)
        for file_id in (
            file_id for batch in batches for file_id in batch["file_id"].to_pylist()
        ):
            footer = pq.read_metadata(f"{base_path}/{file_id}", filesystem=file_system)
            known_fields = [
                f
                for f in footer.schema.to_arrow_schema()
                if f.name.lower() in _KNOWN_COLUMN_NAMES
            ]
            schema_json = json.dumps(
                {field.name: str(field.type) for field in known_fields}, sort_keys=True
            )
            sizes = [
                footer.row_group(i).total_byte_size
                for i in range(footer.num_row_groups)
            ]
            columns = [
                [file_id],
                [schema_json],
                pa.array([sizes], pa.list_(pa.int64())),
            ]
            yield pa.record_batch(columns, ["file_id", "layout", "sizes"])

    schema = "file_id string, layout string, sizes array<bigint>"
    footers_df = repartition_by_size(files).mapInArrow(read_footers, schema)
    row_group_cols = posexplode_outer("sizes").alias("row_group", "size")
    return materialize(footers_df.select("file_id", "layout", row_group_cols))


def _read_parts(
    row_groups_df: DataFrame, url: str, schema_json: str, sample_df: DataFrame
) -> DataFrame:
    schema = to_arrow_schema(sample_df.schema)

    def read_row_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_filesystem(url)
        for group in (group for batch in batches for group in batch.to_pylist()):
            with pq.ParquetFile(
                f"{base_path}/{group['file_id']}", filesystem=file_system
            ) as file:
                for data_batch in file.iter_batches(
                    row_groups=[group["row_group"]], columns=schema.names
                ):
                    yield data_batch.select(schema.names).cast(schema)

    matching_df = row_groups_df.where(
        (col("layout") == schema_json) & isnotnull("row_group")
    )
    return repartition_by_size(matching_df).mapInArrow(
        read_row_groups, sample_df.schema
    )
