"""The input tables in a data directory, each stored as a ``<name>.parquet`` file or directory.

* ``shipments``: the stored monthly extracts. Each row aggregates trips; there is no primary key.
* ``drop_files`` and ``drop_rows``: the national landing directory's files and their raw text rows.
* ``workbooks``: the files in the regional landing directories, as bytes.
* ``index_files``: every written version of each index document, by edition.
* ``published_months``: the months present in the published copy of the store.
* ``towns``: the registry's list of town codes.
* ``route_watch``: the routes that analysts monitor, as regular expressions over lanes.
"""

from pyspark.sql import DataFrame, SparkSession

from lanegauge.schema import RAW_SCHEMA, SHIPMENT_SCHEMA
from lanegauge.sources.paths import escape_glob

SCHEMAS = {
    "shipments": SHIPMENT_SCHEMA,
    "drop_files": "file_id bigint, file_name string, landed_at timestamp_ntz, header array<string>",
    "drop_rows": f"row_id bigint, file_id bigint, {RAW_SCHEMA}",
    "workbooks": (
        "workbook_id bigint, folder_id bigint, file_name string, landed_at timestamp_ntz, "
        "content binary"
    ),
    "index_files": (
        "doc_id bigint, edition_id bigint, file_name string, written_at timestamp_ntz, body string"
    ),
    "published_months": "month_key bigint, published_at timestamp_ntz",
    "towns": "town_code bigint, town string, department string",
    "route_watch": "route_id bigint, pattern string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(table_path(data_dir, name))
    )
