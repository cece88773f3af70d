"""Tests that an Arrow slice with a nonzero offset gives the same results as a standalone array."""

import numpy as np
import pyarrow as pa
import pytest

from lanegauge.llm.batches import slice_by_bytes
from lanegauge.llm.near_duplicates import compute_shingle_sets
from lanegauge.llm.quality_classifier import featurize
from lanegauge.llm.templates import read_both_ways
from lanegauge.llm.toxic_grammar import build_attack_grammar
from lanegauge.llm.toxicity import find_attacks
from lanegauge.llm.words import split_words
from tests.llm.corpora import generate_text

# The abusive text is synthetic test data.
TEXTS = [
    f"{generate_text(n, n)} “Ana” has {n} kg, you idiot" if n % 5 else ""
    for n in range(40)
]
BATCH_FUNCTIONS = {
    "words": lambda texts: split_words(texts).hashes(),
    "shingles": lambda texts: compute_shingle_sets(texts, 5),
    "features": featurize,
    "templates": read_both_ways,
    "attacks": lambda texts: find_attacks(
        texts, pa.array(["idiot"]), build_attack_grammar()
    ),
}


@pytest.mark.parametrize("reader", BATCH_FUNCTIONS)
def test_sliced_array_matches_standalone_array(reader):
    batch_fn = BATCH_FUNCTIONS[reader]
    np.testing.assert_equal(
        batch_fn(pa.array(TEXTS)[13:31]), batch_fn(pa.array(TEXTS[13:31]))
    )


def test_slice_by_bytes_covers_each_text_exactly_once():
    slices = slice_by_bytes(pa.array(TEXTS), slice_bytes=3000)
    assert (
        len(slices) > 1
        and [text for batch_slice in slices for text in TEXTS[batch_slice]] == TEXTS
    )
