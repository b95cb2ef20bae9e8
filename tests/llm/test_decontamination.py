"""Test benchmark decontamination against a brute-force sliding-window search."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starforge.llm import queries
from starforge.llm.decontamination import BenchmarkIndex, find_contamination
from starforge.llm.words import Words
from tests.llm.corpora import (
    create_corpus_df,
    lower_ascii,
    build_edge_case_rows,
    generate_words,
    read_stored_rows,
)

SMALL_VOCAB_TEXT_STRATEGY = st.lists(
    st.sampled_from(["a", "B", "b", "é", "abcdefghij", "abcdefghik", "-"]), max_size=250
).map(" ".join)


def reference_overlaps(rows, items, window=10) -> list[tuple]:
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for i in range(max(len(tokenize(text)) - window + 1, bool(tokenize(text)))):
            item_ids_by_ngram[tokenize(text)[i : i + window]].add(item_id)
    widths = {len(ngram) for ngram in item_ids_by_ngram}
    expected = []
    for doc_id, text in rows:
        words, positions, item_ids = tokenize(text), set(), set()
        for width in widths:
            for i in range(len(words) - width + 1):
                if words[i : i + width] in item_ids_by_ngram:
                    positions.update(range(i, i + width))
                    item_ids.update(item_ids_by_ngram[words[i : i + width]])
        expected.append(
            (
                doc_id,
                len(words),
                sorted(positions),
                sorted(str(matched_id) for matched_id in item_ids - {None}),
            )
        )
    return expected


def run_overlap_search(texts, items, window) -> list[tuple]:
    index = BenchmarkIndex(
        pa.table({"item_id": [str(i) for i in range(len(items))], "text": items}),
        window,
    )
    columns = pa.table(index.overlaps(pa.array(texts))).to_pydict().values()
    return list(zip(range(len(texts)), *columns))


@given(
    st.lists(SMALL_VOCAB_TEXT_STRATEGY, min_size=1, max_size=5),
    st.lists(SMALL_VOCAB_TEXT_STRATEGY, min_size=1, max_size=4),
    st.integers(1, 6),
)
def test_search_shifts_do_not_skip_matches(texts, items, window):
    assert run_overlap_search(texts, items, window) == reference_overlaps(
        enumerate(texts), enumerate(items), window
    )


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        Words, "fingerprints", lambda words: np.ones(len(words), np.uint64)
    )
    texts = ["a b c d e", "a b x d e"]
    items = ["b c d", "x y z"]
    assert run_overlap_search(texts, items, 3) == reference_overlaps(
        enumerate(texts), enumerate(items), 3
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_edge_cases_match_reference_across_block_sizes(spark, block_bytes):
    passage = generate_words(1, 30)
    other_passage = generate_words(2, 25)
    items = [
        (10, " ".join(passage)),
        (9, " ".join(passage[5:20])),
        (9, " ".join(other_passage)),
        (None, "Two, words!"),
    ]
    items += [(3, None), (4, "?!"), (5, "CAFé"), (10, " ".join(passage))]
    rows = [
        *build_edge_case_rows(),
        (1, ", ".join(passage).upper()),
        (2, " ".join(passage[:9])),
        (3, " ".join(passage[9:18])),
        (4, " ".join(generate_words(3, 300_000) + other_passage[-10:])),
        *[(5, " ".join(other_passage + passage))] * 2,
        (5, "another text under the same id"),
    ]
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    result_df = find_contamination(
        create_corpus_df(spark, rows), benchmark_df, block_bytes=block_bytes
    )
    assert sorted(result_df.collect()) == sorted(reference_overlaps(rows, items))


def test_empty_tables(spark):
    benchmark_df = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert find_contamination(create_corpus_df(spark, []), benchmark_df).count() == 0
    assert find_contamination(
        create_corpus_df(spark, [(1, "one")]), benchmark_df.limit(0)
    ).collect() == [(1, 1, [], [])]


def test_corpus_overlaps_match_reference(spark, corpus_dir):
    reference_rows = reference_overlaps(
        read_stored_rows(corpus_dir),
        read_stored_rows(corpus_dir, "benchmark", ["item_id", "text"]),
    )
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(positions),
        )
        for doc_id, n_words, positions, item_ids in reference_rows
    ]
    assert sorted(queries.benchmark_overlaps(spark, corpus_dir).collect()) == expected
    assert any(row[-1] for row in expected)
