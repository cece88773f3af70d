"""Process many small groups per Arrow batch, avoiding a Python call per group."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanegauge.cluster import register_pickle_by_value

register_pickle_by_value(__name__)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Realign batches sorted by non-null ``keys`` so that no group spans two batches.

    Each batch is yielded with a list of its groups' start offsets, followed by the batch length.
    """
    remainder = None
    for batch in filter(len, batches):
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        key_changes = [
            np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1])) for key in keys
        ]
        offsets = [0, *(np.flatnonzero(np.any(key_changes, axis=0)) + 1).tolist()]
        if offsets[-1]:
            yield batch[: offsets[-1]], offsets
        remainder = batch[offsets[-1] :]
    if remainder is not None:
        yield remainder, [0, len(remainder)]
