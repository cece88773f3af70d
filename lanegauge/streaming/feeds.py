"""Streaming file sources for input tables, extracts and binary workbooks."""

import re
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, regexp_replace
from pyspark.sql.streaming import DataStreamReader

from lanegauge.schema import FIELDS, SHIPMENT_SCHEMA
from lanegauge.sources.files import with_path_parts
from lanegauge.sources.paths import escape_glob, qualify_path
from lanegauge.sources.tables import SCHEMAS, table_path

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table in ``data_dir`` as a stream, oldest files first."""
    path = _to_glob_pattern(table_path(str(data_dir), name))
    return _build_stream_reader(spark, SCHEMAS[name], files_per_batch).parquet(path)


def stream_extracts(
    spark: SparkSession, path: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream shipments from extract files that use either our column names or the registry's.

    An overwritten month is delivered again in full. Files that the overwrite deleted before they
    were read are skipped.
    """
    registry_schema = ", ".join(f"{field.cell} {field.type}" for field in FIELDS)
    reader = _build_stream_reader(
        spark, f"{SHIPMENT_SCHEMA}, {registry_schema}", files_per_batch
    )
    extracts_df = reader.option("ignoreMissingFiles", True).parquet(
        _to_glob_pattern(path), pathGlobFilter="*.parquet", recursiveFileLookup=True
    )
    return extracts_df.select(
        [coalesce(field.name, field.cell).alias(field.name) for field in FIELDS]
    )


def stream_files(
    spark: SparkSession, root: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the ``file_id``, ``folder``, ``file_name`` and ``content`` of files as they land.

    Spark processes each path only once, so a file must be fully written before it gets its final
    name. Empty and hidden files are ignored.
    """
    reader = _build_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch).format(
        "binaryFile"
    )
    files_df = reader.option("recursiveFileLookup", True).load(escape_glob(root))
    prefix = unquote(urlsplit(qualify_path(spark, root)).path).rstrip("/")
    relative_path = regexp_replace("path", rf"\A[\w+.-]+:(//[^/]*)?\Q{prefix}/\E", "")
    return with_path_parts(files_df.select(relative_path.alias("file_id"), "content"))


def _to_glob_pattern(path: str) -> str:
    # A file stream requires a non-glob path to be a directory, but a glob can match a single file.
    return re.sub(r"\.(?=parquet\Z)", "[.]", escape_glob(path))


def _build_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    # By default Spark ignores files over a week older than the newest, which can drop late copies.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options)
