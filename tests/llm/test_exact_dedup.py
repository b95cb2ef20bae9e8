"""Test exact deduplication against a dictionary-based reference, and test its perfect hash function."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import exact_dedup, queries
from starforge.llm.exact_dedup import (
    build_index,
    deduplicate,
    deduplicate_arrivals,
    compute_text_digests,
)
from starforge.llm.perfect_hash import PerfectHash
from tests.llm.corpora import create_corpus_df, build_edge_case_rows, read_stored_rows


def reference_duplicate_groups(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[
            hashlib.sha256(
                re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
            ).digest()
        ].append(doc_id)
    return sorted(
        (member_id, min(ids), len(ids), member_id == min(ids), digest)
        for digest, ids in groups.items()
        for member_id in ids
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 50_000])
def test_hash_is_minimal_and_perfect(size):
    keys = (
        np.random.default_rng(size)
        .integers(0, 1 << 63, (size + 100, 4))
        .astype(np.uint64)
    )
    perfect_hash = PerfectHash.build(keys[:size])
    assert sorted(perfect_hash.slots(keys[:size])) == list(range(size))
    assert all(-1 <= slot < size for slot in perfect_hash.slots(keys[size:]))
    assert len(perfect_hash.bits) * 8 <= 3.5 * size + 64


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="not distinct"):
        PerfectHash.build(np.ones((2, 4), np.uint64))


@pytest.mark.parametrize("history_share", [0.0, 0.5, 1.0])
def test_duplicate_groups_are_independent_of_history_share(spark, history_share):
    rows = [
        *build_edge_case_rows(),
        *build_edge_case_rows(2_000),
        (-1, "a \n b"),
        (5, "a b"),
        (5, "a b"),
        (6, "a b "),
        (7, "A b"),
        (7, "x"),
    ]
    rows += [(100 + i, "hot" if i % 3 else f"text {i % 50}") for i in range(300)]
    result_df = deduplicate(
        create_corpus_df(spark, rows), history_share=history_share, shard_digests=8
    )
    assert sorted(result_df.collect()) == reference_duplicate_groups(rows)


def test_deduplicates_incoming_documents_against_stored_index(spark, tmp_path):
    history_df = create_corpus_df(spark, [(10, "old"), (11, "old"), (12, "other")])
    build_index(compute_text_digests(history_df)).write.parquet(f"{tmp_path}/index")
    incoming_df = create_corpus_df(
        spark, [(3, "old"), (20, "new"), (21, "new"), (22, None)]
    )
    index_df = spark.read.parquet(f"{tmp_path}/index")
    result_df = deduplicate_arrivals(incoming_df, index_df, history_df).drop("digest")
    assert sorted(result_df.collect()) == [
        (3, 10, 3, False),
        (20, 20, 2, True),
        (21, 20, 2, False),
        (22, 22, 1, True),
    ]
    with pytest.raises(ValueError, match="Document 10 "):
        deduplicate_arrivals(
            incoming_df, index_df, create_corpus_df(spark, [(10, "rewritten since")])
        )


def test_digest_collision_raises_unless_text_comparison_is_disabled(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup,
        "_digest",
        lambda: F.unhex(F.sha2(F.length("text").cast("string"), 256)),
    )
    docs_df = create_corpus_df(spark, [(1, "one"), (2, "two")])
    assert deduplicate(docs_df, compare_texts=False).filter("kept").count() == 1
    with pytest.raises(ValueError, match="Document 1 "):
        deduplicate(docs_df)


def test_empty_table(spark):
    assert deduplicate(create_corpus_df(spark, [])).count() == 0


def test_corpus_duplicates_match_reference(spark, corpus_dir):
    expected = [
        (*row[:4], row[4].hex())
        for row in reference_duplicate_groups(read_stored_rows(corpus_dir))
    ]
    assert sorted(queries.exact_duplicates(spark, corpus_dir).collect()) == expected
