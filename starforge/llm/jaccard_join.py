"""Exact Jaccard similarity self-join on word shingles, implemented as a metric-space join.

Each region is partitioned into Voronoi cells around pivots, and points near a boundary are replicated into window
partitions derived from the triangle inequality. Partitioning is recursive: it runs as Spark passes until a region
fits in one task, then continues within that task (Silva and Reed, 2012).

Unrelated texts are all at distance 1 from each other and from any pivot, so pivots can't separate them. The initial
regions therefore come from prefix filtering: with shingles ordered rarest first, any two matching sets share a prefix
shingle (Chaudhuri et al., 2006). Documents connected by prefix shingles form a region, so no match spans two regions.

Texts are split on ASCII whitespace and ASCII-lowercased. A text shorter than the shingle width yields one shingle;
a text with no words yields none and matches nothing. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    row_sums,
    run_offsets,
)
from starforge.llm.blocks import BLOCK_BYTES, Blocks, KeyCounts
from starforge.llm.corpus import select_texts
from starforge.llm.tasks import Columns, map_cogroups, map_groups, materialize_step
from starforge.llm.voronoi import BOTH, LEFT, SAMPLE_POINTS, MetricJoin, Points
from starforge.llm.words import Words, phrase_fingerprints
from starforge.operators.components import connected_components, connected_groups
from starforge.operators.lookups import balanced_join, lookup_join
from starforge.operators.ordering import top_per_group
from starforge.operators.rows import union_all

_SHINGLE_SET_SCHEMA = (
    "doc_id bigint, n_shingles bigint, shared binary, prefix array<bigint>"
)
_POINT_COLUMNS = ["doc_id", "token", "n_shingles", "shared"]
_PARTITIONED_POINT_SCHEMA = "doc_id bigint, token bigint, n_shingles bigint, shared binary, region string, side tinyint, centre bigint"


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join configuration.

    `shingle_words` is the shingle width and `percent` is the minimum Jaccard similarity for a match. The other
    settings only limit task size.
    """

    shingle_words: int = 5
    percent: int = 75
    region_points: int = 1_024
    region_bytes: int = 32 << 20
    leaf_pairs: int = 2_048
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1 or self.leaf_pairs < 1:
            raise ValueError(
                "percent must lie between 1 and 100, and shingle_words and leaf_pairs must be positive"
            )


def similarity_join(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Group identical shingle sets into classes, and return the members and all edges between similar classes.

    Members have one row per input row, with `doc_id`, `n_shingles` and `class_id` (the minimum id with the same set).
    Edges are pairs of class ids with `left` < `right`. The edge count can be quadratic in the size of a
    near-duplicate cluster, so use `near_duplicate_components` if only the clusters are needed.
    """
    return _run_similarity_join(docs, settings, spanning=False)


def near_duplicate_components(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster near-duplicates, returning each row's `n_shingles`, `component_id` and `class_id`.

    `component_id` is the minimum `doc_id` in the connected component, or the row's own id if it has no matches.
    `class_id` is the minimum id with an identical shingle set. Duplicate input rows are preserved, and different
    texts with the same id have their components merged.
    """
    members, edges = _run_similarity_join(docs, settings, spanning=True)
    duplicate_edges = members.filter(F.col("doc_id") != F.col("class_id")).select(
        "class_id", "doc_id"
    )
    components = connected_components(edges.union(duplicate_edges)).toDF(
        "doc_id", "component_id", "size"
    )
    return lookup_join(members, components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        "class_id",
    )


def _run_similarity_join(
    docs: DataFrame, settings: JoinSettings, spanning: bool
) -> tuple[DataFrame, DataFrame]:
    sets = materialize_step(_build_shared_shingle_sets(docs, settings), "sets")
    fully_shared = sets.filter(F.col("digest").isNotNull()).select(
        "doc_id", "n_shingles", "digest"
    )
    classes = fully_shared.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    singletons = sets.filter(F.col("digest").isNull())
    members = balanced_join(fully_shared, classes, "digest").select(
        "doc_id", "n_shingles", "class_id"
    )
    members = materialize_step(
        members.union(singletons.select("doc_id", "n_shingles", "doc_id")), "members"
    )

    representatives = top_per_group(
        sets.filter(F.col("digest").isNotNull()), ["digest"], ["doc_id"], 1
    )
    candidates = materialize_step(
        representatives.union(singletons.filter(F.size("prefix") > 0)), "linkable"
    )
    prefixes = candidates.select("doc_id", F.explode("prefix").alias("shingle"))
    prefix_components = connected_groups(prefixes, "doc_id", ["shingle"])
    points = candidates.join(prefix_components, "doc_id").select(
        "doc_id",
        F.monotonically_increasing_id().alias("token"),
        "n_shingles",
        "shared",
        F.col("group_id").cast("string").alias("region"),
        F.lit(BOTH).cast("tinyint").alias("side"),
    )
    return members, _join_regions(
        points, MetricJoin(settings.percent, spanning, settings.leaf_pairs), settings
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = Words.of(texts, lower=True)
    # Zero-pad each text so that shingles don't cross text boundaries.
    padded = np.insert(words.fingerprints(), np.repeat(words.offsets[1:], width - 1), 0)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    hashes = phrase_fingerprints(padded, width)[ranges(starts, counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_idx = run_offsets(hashes, offsets_to_row_indices(offsets))[:-1]
    return hashes[distinct_idx], np.searchsorted(distinct_idx, offsets)


def _build_shared_shingle_sets(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the shingles each row shares with other rows, or an empty set if too few to reach the threshold.

    `prefix` holds the rarest shared shingles, just enough that the remainder is below the minimum overlap for a
    match. Only fully shared sets can be identical to another set, so only those get a `digest`.
    """

    def hash_shingles(rows: pa.RecordBatch) -> np.ndarray:
        return shingle_sets(rows["text"], settings.shingle_words)[0]

    def prune_sets(_: int, rows: pa.RecordBatch, counts: KeyCounts) -> Columns:
        hashes, offsets = shingle_sets(rows["text"], settings.shingle_words)
        doc_freq = counts.of(hashes)
        sizes = np.diff(offsets)
        text_idx = offsets_to_row_indices(offsets)
        min_overlap = np.maximum(-(-settings.percent * sizes // 100), 1)
        n_shared = row_sums((doc_freq > 1).astype(np.int64), offsets)
        n_shared[n_shared < min_overlap] = 0
        shared_idx = np.flatnonzero((doc_freq > 1) & (n_shared > 0)[text_idx])
        by_freq = hashes[
            shared_idx[
                np.argsort(
                    text_idx[shared_idx] << 32 | doc_freq[shared_idx], kind="stable"
                )
            ]
        ]
        prefix_lens = np.maximum(n_shared - min_overlap + 1, 0)
        offsets = lengths_to_offsets(n_shared)
        return {
            "doc_id": rows["doc_id"],
            "n_shingles": sizes,
            "shared": binary_array(by_freq, offsets),
            "prefix": list_array(
                by_freq[ranges(offsets[:-1], prefix_lens)].view(np.int64),
                lengths_to_offsets(prefix_lens),
            ),
        }

    blocks = Blocks.of(select_texts(docs), settings.block_bytes)
    sets = blocks.map_with_counts(
        hash_shingles, prune_sets, _SHINGLE_SET_SCHEMA, 2 * settings.block_bytes
    )
    is_fully_shared = (F.col("n_shingles") > 0) & (
        F.length("shared") == 8 * F.col("n_shingles")
    )
    return sets.withColumn(
        "digest", F.when(is_fully_shared, F.unhex(F.sha2("shared", 256)))
    )


def _join_regions(
    points: DataFrame, join: MetricJoin, settings: JoinSettings
) -> DataFrame:
    """Join regions that fit in one task, and repeatedly split the larger ones until all have been joined."""
    edges = []
    points = materialize_step(points, "points")
    for depth in count():
        regions = materialize_step(_estimate_region_tasks(points, settings), "regions")
        small_regions = regions.filter(F.col("tasks") == 1)
        large_regions = regions.filter(F.col("tasks") > 1)
        edges.append(
            _join_small_regions(
                lookup_join(points, small_regions, "region"), join, depth
            )
        )
        if large_regions.isEmpty():
            return materialize_step(
                union_all(edges).filter(F.col("left") != F.col("right")), "links"
            )
        points = materialize_step(
            _split_regions(lookup_join(points, large_regions, "region"), join, depth),
            "points",
        )
        edges.append(
            points.filter(F.col("centre").isNotNull()).selectExpr(
                "centre AS left", "doc_id AS right"
            )
        )


def _estimate_region_tasks(points: DataFrame, settings: JoinSettings) -> DataFrame:
    """Estimate the number of `tasks` for each region with candidate pairs. A single pair can't be split."""
    size = F.count("*")
    load = F.ceil(
        F.greatest(
            size / settings.region_points,
            F.sum(F.length("shared")) / settings.region_bytes,
        )
    )
    has_pairs = F.when(F.max("side") == BOTH, size > 1).otherwise(
        F.min("side") < F.max("side")
    )
    n_tasks = F.when(size > 2, load).otherwise(1)
    region_stats = points.groupBy("region").agg(
        n_tasks.alias("tasks"), has_pairs.alias("has_pairs")
    )
    return region_stats.filter("has_pairs").select("region", "tasks")


def _join_small_regions(points: DataFrame, join: MetricJoin, depth: int) -> DataFrame:
    def join_region(_: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        left, right = join.links(Points.of(pa.Table.from_batches(batches)), depth)
        yield {"left": left, "right": right}

    return map_groups(points, "region", join_region, "left bigint, right bigint")


def _split_regions(points: DataFrame, join: MetricJoin, depth: int) -> DataFrame:
    """Partition large regions. Each of a region's tasks gets a hash bucket of its points and the same pivot sample."""
    row_hash = F.xxhash64(F.lit(depth), "token")
    buckets = points.select(
        *_POINT_COLUMNS, "region", "side", F.pmod(row_hash, "tasks").alias("task")
    )
    samples = top_per_group(
        points, ["region"], [row_hash, "token"], SAMPLE_POINTS, "rank"
    )
    samples = samples.select(
        *_POINT_COLUMNS,
        "region",
        "side",
        "rank",
        F.expr("explode(sequence(0L, tasks - 1)) AS task"),
    )

    def split_region(bucket: pa.Table, sample: pa.Table) -> Iterator[Columns]:
        if not len(bucket):
            return
        for partition in join.split(
            Points.of(bucket), Points.of(sample.sort_by("rank")), depth
        ):
            null_mask = (partition.sides != LEFT) | (partition.centre is None)
            yield {
                **{
                    name: bucket[name].take(partition.members).combine_chunks()
                    for name in _POINT_COLUMNS
                },
                "region": [f"{bucket['region'][0]}/{partition.number}"]
                * len(partition.members),
                "side": partition.sides,
                "centre": pa.array(
                    np.full(len(partition.members), partition.centre or 0),
                    mask=null_mask,
                ),
            }

    return map_cogroups(
        buckets, samples, ["region", "task"], split_region, _PARTITIONED_POINT_SCHEMA
    )
