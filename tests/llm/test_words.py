"""Property-based tests comparing the vectorized helpers with plain Python."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tollbook.llm.tasks import slice_by_weight, rebatch_by_key
from tollbook.llm.words import SPACE, character_classes, split_words, as_utf8_buffer


@settings(deadline=None)
@given(st.lists(st.text(), min_size=1))
def test_whitespace_splitting_matches_str_split(texts):
    encoded = as_utf8_buffer(pa.array(["skipped", *texts])[1:])
    words = split_words(encoded, character_classes(encoded.data) != SPACE)
    flat_words = words.vocabulary.take(words.codes).to_pylist()
    assert [flat_words[start:stop] for start, stop in pairwise(words.bounds)] == [
        text.split() for text in texts
    ]


@given(st.lists(st.integers(0, 30)))
def test_slices_cover_input_and_respect_weight_limit(weights):
    parts = [weights[part] for part in slice_by_weight(np.array(weights, int), 20)]
    assert sum(parts, []) == weights
    assert all(sum(part) <= 20 or len(part) == 1 for part in parts)


@settings(deadline=None)
@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_no_group_is_split_between_batches(keys, batch_size):
    keys.sort()
    batches = [
        pa.record_batch({"key": keys[start : start + batch_size]})
        for start in range(0, len(keys), batch_size)
    ]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(rebatched, []) == keys
    assert all(previous[-1] < current[0] for previous, current in pairwise(rebatched))
