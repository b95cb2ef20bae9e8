"""Test substring deduplication against a reference that tracks previously seen windows in a set."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starforge.llm import queries
from starforge.llm.arrays import lengths_to_offsets
from starforge.llm.blocks import Blocks
from starforge.llm.corpus import select_texts
from starforge.llm.substring_dedup import PrefixGroups, remove_repeated_passages
from starforge.llm.suffix_tree import find_nodes_at_depth
from starforge.llm.words import Words
from tests.llm.corpora import (
    replace_random_words,
    create_corpus_df,
    build_edge_case_rows,
    generate_words,
    split_words,
    read_stored_rows,
)


def reference_substring_dedup(rows, window=20) -> list[tuple]:
    seen, expected = set(), []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed = tuple(split_words(text)), set()
        for i in range(len(words) - window + 1):
            if words[i : i + window] in seen:
                removed.update(range(i, i + window))
            seen.add(words[i : i + window])
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        starts, ends = (
            sorted(i for i in removed if i + step not in removed) for step in (-1, 1)
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(removed),
                deduplicated_text,
                [(start, end - start + 1) for start, end in zip(starts, ends)],
            )
        )
    return sorted(expected)


@given(
    st.lists(
        st.lists(
            st.sampled_from([b"a", b"\0", b"abcdefg"]), min_size=1, max_size=4
        ).map(b"".join)
    )
)
def test_nodes_at_depth_group_identical_suffixes(texts):
    offsets = lengths_to_offsets(np.array([len(text) for text in texts], np.int64))
    nodes = find_nodes_at_depth(
        np.frombuffer(b"".join(texts) + bytes(8), np.uint8),
        offsets[:-1],
        np.diff(offsets),
    ).tolist()
    for text, node in zip(texts, nodes):
        assert (
            node == -1
            if texts.count(text) == 1
            else (texts[node], nodes.count(node)) == (text, texts.count(text))
        )


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 2_000, "group_bytes": 4_000}])
def test_repeated_passages_duplicates_and_edge_cases_match_reference(spark, sizes):
    passage = generate_words(1, 60)
    original = generate_words(2, 300)
    rows = [
        *build_edge_case_rows(),
        *[(-3, "\n".join(original))] * 2,
        (2, "\t ".join(replace_random_words(original, 1, 6))),
        (3, " ".join(original).upper()),
        (4, " ".join(passage[:19])),
        (5, " ".join(passage[19:38])),
        *(
            (
                100 + i,
                " ".join(
                    generate_words(i, i % 9) + passage[i % 7 :] + generate_words(-i, 5)
                ),
            )
            for i in range(3, 90)
        ),
    ]
    random.Random(0).shuffle(rows)
    assert sorted(
        remove_repeated_passages(create_corpus_df(spark, rows), **sizes).collect()
    ) == reference_substring_dedup(rows)


@pytest.mark.parametrize("window", [1, 7])
def test_small_vocabulary_texts_match_reference(spark, window):
    rows = [
        (seed, " ".join(generate_words(seed, 3 * seed, vocabulary=4)))
        for seed in range(40)
    ]
    result_df = remove_repeated_passages(
        create_corpus_df(spark, rows),
        window=window,
        block_bytes=900,
        group_bytes=5_000,
        waves=1,
    )
    assert sorted(result_df.collect()) == reference_substring_dedup(rows, window)


def test_handles_text_exceeding_block_size(spark):
    words = generate_words(5, 400_000)
    rows = [(2, " ".join(words + words[:25])), (1, " ".join(words[-30:]))]
    assert sorted(
        remove_repeated_passages(
            create_corpus_df(spark, rows), block_bytes=1 << 20
        ).collect()
    ) == reference_substring_dedup(rows)


def test_extends_prefixes_until_groups_fit_size_limit(spark):
    texts_df = select_texts(
        create_corpus_df(
            spark,
            [(seed, " of the ".join(generate_words(seed, 200))) for seed in range(20)],
        )
    )
    blocks_df = Blocks.of(texts_df, 1 << 20).stored
    groups = PrefixGroups.fit(
        Blocks(blocks_df.selectExpr("block", "size * 50 AS size", "payload")),
        20,
        40_000,
    )
    words = Words.of(texts_df.toArrow()["text"].combine_chunks())
    group_ids = groups.of(words, words.window_starts(20))
    assert len(set(group_ids // groups.per_length)) >= 3
    assert np.bincount(group_ids).max() * 160 <= 40_000


def test_empty_table(spark):
    assert remove_repeated_passages(create_corpus_df(spark, [])).count() == 0


def test_corpus_removals_match_reference(spark, corpus_dir):
    reference_rows = reference_substring_dedup(read_stored_rows(corpus_dir))
    expected = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in reference_rows
    ]
    assert sorted(queries.passage_removals(spark, corpus_dir).collect()) == expected
