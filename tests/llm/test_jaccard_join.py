"""Test the metric-space similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starforge.llm import queries
from starforge.llm.arrays import lengths_to_offsets
from starforge.llm.jaccard_join import (
    JoinSettings,
    near_duplicate_components,
    similarity_join,
)
from starforge.llm.voronoi import MetricJoin, Points
from tests.llm.corpora import (
    replace_random_words,
    create_corpus_df,
    lower_ascii,
    build_edge_case_rows,
    generate_words,
    split_words,
    read_stored_rows,
)

SMALL_TASK_SETTINGS = JoinSettings(region_points=24, leaf_pairs=6, block_bytes=3_000)


def build_shingles(text) -> frozenset:
    words = tuple(split_words(lower_ascii(text)))
    return frozenset(words[i : i + 5] for i in range(max(len(words) - 4, bool(words))))


def reference_similar_pairs(sets: dict, threshold_percent=75) -> list[tuple]:
    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        )

    return [
        (a, b) for a, b in combinations(sorted(sets), 2) if is_similar(sets[a], sets[b])
    ]


def reference_connected_components(ids, edges) -> dict:
    component_ids = {node: node for node in ids}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def reference_clusters(rows) -> list[tuple]:
    shingle_sets = {doc_id: build_shingles(text) for doc_id, text in rows}
    component_ids = reference_connected_components(
        shingle_sets, reference_similar_pairs(shingle_sets)
    )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id]) for doc_id, _ in rows
    )


def build_points(sets: list) -> Points:
    ids = np.arange(len(sets))
    sizes = np.array([len(element_set) for element_set in sets])
    elements = np.array(
        [element for element_set in sets for element in element_set], np.uint64
    )
    return Points(
        ids,
        ids.astype(np.uint64),
        np.zeros(len(sets), np.int8),
        sizes,
        elements,
        lengths_to_offsets(sizes),
    )


def build_mixed_rows() -> list[tuple]:
    """Build pairs above, below and at the similarity threshold, a transitive chain, duplicates and edge cases."""
    original = generate_words(1, 120)
    chain_words = generate_words(2, 400)
    boundary_words = [f"t{i}" for i in range(40)]
    texts = [replace_random_words(original, seed, seed % 5) for seed in range(60)]
    texts += [chain_words[i : i + 80] for i in range(0, 320, 8)]
    texts += [
        boundary_words[:12],
        boundary_words[:10],
        boundary_words[20:32],
        boundary_words[20:29],
        ["Four SHORT words É"],
        ["four short words É"],
    ]
    ids = random.Random(0).sample(range(-50, 500), len(texts))
    rows = [(doc_id, " ".join(words)) for doc_id, words in zip(ids, texts)]
    return [*rows, rows[3], *build_edge_case_rows(), *build_edge_case_rows(2_000)]


@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=2, max_size=40),
    st.sampled_from([40, 75, 100]),
)
def test_window_partitions_do_not_drop_or_duplicate_edges(sets, threshold_percent):
    expected = reference_similar_pairs(dict(enumerate(sets)), threshold_percent)
    assert (
        sorted(
            zip(
                *MetricJoin(threshold_percent, spanning=False, leaf_pairs=3).links(
                    build_points(sets), 0
                )
            )
        )
        == expected
    )
    component_ids = reference_connected_components(range(len(sets)), expected)
    spanning_edges = MetricJoin(threshold_percent, spanning=True, leaf_pairs=3).links(
        build_points(sets), 0
    )
    assert sorted(zip(*spanning_edges)) == sorted(
        (root, node) for node, root in component_ids.items() if root != node
    )


def test_pivots_separate_distant_clusters_and_spanning_mode_skips_dense_cluster_pairs():
    points = build_points(
        [{*range(i % 3 * 100, i % 3 * 100 + 40), 1_000 + i} for i in range(300)]
    )
    partitions = MetricJoin(75, spanning=False).split(
        points, points.take(np.arange(30)), 0
    )
    assert (
        sum(
            points.take(partition.members, partition.sides).pair_count
            for partition in partitions
        )
        == 3 * 100 * 99 // 2
    )
    cluster = points.take(np.arange(0, 300, 3))
    partitions = MetricJoin(75, spanning=True).split(
        cluster, cluster.take(np.arange(30)), 0
    )
    assert (
        sum(
            cluster.take(partition.members, partition.sides).pair_count
            for partition in partitions
        )
        == 0
    )


@pytest.mark.parametrize("join_settings", [JoinSettings(), SMALL_TASK_SETTINGS])
def test_single_task_and_multi_pass_components_match_reference(spark, join_settings):
    rows = build_mixed_rows()
    result_df = near_duplicate_components(create_corpus_df(spark, rows), join_settings)
    assert sorted(result_df.drop("class_id").collect()) == reference_clusters(rows)


def test_emits_each_edge_between_equivalence_classes_once(spark):
    shingle_sets = {
        doc_id: build_shingles(text) for doc_id, text in sorted(set(build_mixed_rows()))
    }
    class_by_shingles = {}
    class_by_doc = {
        doc_id: class_by_shingles.setdefault(shingles, doc_id) if shingles else doc_id
        for doc_id, shingles in shingle_sets.items()
    }
    members_df, edges_df = similarity_join(
        create_corpus_df(spark, build_mixed_rows()), SMALL_TASK_SETTINGS
    )
    assert {row.doc_id: row.class_id for row in members_df.collect()} == class_by_doc
    assert sorted(edges_df.collect()) == reference_similar_pairs(
        {doc_id: shingles for shingles, doc_id in class_by_shingles.items()}
    )


def test_handles_texts_exceeding_region_size(spark):
    words = generate_words(7, 150_000)
    rows = [
        (seed, " ".join(replace_random_words(words, seed, 2_000 * seed)))
        for seed in range(5)
    ]
    result_df = near_duplicate_components(
        create_corpus_df(spark, rows),
        JoinSettings(region_bytes=1 << 20, block_bytes=1 << 19),
    )
    assert sorted(result_df.drop("class_id").collect()) == reference_clusters(rows)


def test_empty_table(spark):
    assert near_duplicate_components(create_corpus_df(spark, [])).count() == 0


def test_corpus_components_match_reference(spark, corpus_dir):
    assert sorted(
        queries.near_duplicates(spark, corpus_dir).collect()
    ) == reference_clusters(read_stored_rows(corpus_dir))
