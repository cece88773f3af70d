"""Run NumPy code over Arrow batches in size-bounded slices.

Spark sizes batches for data transfer, but intermediate arrays are many times larger than the input
text, so tasks split each batch further. A single text is never split: one that exceeds the limit
gets its own slice.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanegauge.cluster import changed_setting
from lanegauge.llm.corpus import sanitize_text

SLICE_BYTES = 2 << 20

_ROW_OVERHEAD_BYTES = 512


def map_text(
    text: Column | str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in slices of complete, non-null texts."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
        )

    return arrow_udf(apply_to_slices, result_type)(sanitize_text(text))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices sized by ``text``; it returns a dict of columns with any row count."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_to_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], slice_bytes):
                result = pa.record_batch(func(batch[row_slice]))
                yield result.select(arrow_schema.names).cast(arrow_schema)

    return df.mapInArrow(apply_to_slices, schema)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at a few slices each to reduce off-heap memory usage."""
    return changed_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices containing about ``slice_bytes`` of text each."""
    row_bytes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    boundaries = np.flatnonzero(np.diff(np.cumsum(row_bytes) // slice_bytes)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    ]
