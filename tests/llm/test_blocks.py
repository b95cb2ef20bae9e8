"""Tests for text chunking and the corpus-wide counts returned to each block."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from starforge.llm.arrays import binary_values
from starforge.llm.blocks import MAX_COUNT, count_in_corpus
from starforge.llm.tasks import iter_text_chunks
from starforge.llm.words import Words
from tests.llm.corpora import split_words


@given(st.lists(st.lists(st.text("ab é\n", max_size=400), max_size=6)))
def test_chunking_preserves_text_boundaries_and_order(batches):
    chunks = list(
        iter_text_chunks(
            (
                pa.record_batch({"text": pa.array(texts, pa.string())})
                for texts in batches
            ),
            500,
        )
    )
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == sum(
        batches, []
    )
    assert all(len(chunk) == 1 or 0 < chunk["text"].nbytes <= 500 for chunk in chunks)


@given(st.lists(st.lists(st.sampled_from([*"a\0é \n ", "abcdefgh"])).map("".join)))
def test_fingerprints_match_iff_words_are_equal(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [split_words(text) for text in texts]
    decoded = [word.decode() for word in words.spelled().to_pylist()]
    assert (decoded, words.counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )
    assert (
        len(set(decoded))
        == len(set(words.fingerprints()))
        == len(set(zip(decoded, words.fingerprints())))
    )


def test_hot_key_count_is_emitted_before_bucket_is_fully_read():
    def build_counts_batch(block: int) -> pa.RecordBatch:
        counts = np.array(
            [(7, 255), (1_000 + block, 1), (5_000 + block // 2, 2)], "<u4, u1"
        )
        return pa.record_batch({"block": [block], "counts": [counts.tobytes()]})

    output_batches = list(
        count_in_corpus(0, map(build_counts_batch, range(600)), capacity=50)
    )
    actual = Counter()
    for batch in output_batches:
        values, offsets = binary_values(batch["message"], "<u8, <u2")
        actual.update(
            zip(np.repeat(batch["block"], np.diff(offsets)).tolist(), values.tolist())
        )
    expected = [
        (block, key_count)
        for block in range(600)
        for key_count in [(7, MAX_COUNT), (5_000 + block // 2, 4)]
    ]
    assert actual == Counter(expected)
    assert any(len(batch["block"]) for batch in output_batches[:-1])
