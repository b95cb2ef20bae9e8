"""Exact deduplication against a minimal perfect hash index of previously seen texts.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to a single space. Lookups and
grouping use the SHA-256 digest of the normalised text. Before a duplicate is reported, it is compared byte for byte
with the canonical document recorded in its index slot.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.arrays import binary_values
from starforge.llm.corpus import select_texts
from starforge.llm.perfect_hash import PerfectHash
from starforge.llm.tasks import Columns, map_cogroups, map_groups, materialize_step
from starforge.operators.lookups import balanced_join
from starforge.operators.rows import with_computed

SHARD_DIGESTS = 50_000
INDEX = "shard bigint, shards bigint, bits binary, slots binary"

_SLOT = np.dtype([("digest", "<u8", 4), ("winner", "<i8"), ("copies", "<i8")])
_MATCHES = (
    "digest binary, first_id bigint, arrivals bigint, winner bigint, copies bigint"
)
# Match only whitespace that needs normalising. Skipping single spaces saves one replacement per word.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def _normalize_whitespace(texts: DataFrame) -> DataFrame:
    return with_computed(
        texts, {"normalised": F.regexp_replace("text", _IRREGULAR_SPACE, " ")}
    )


def _digest() -> Column:
    return F.unhex(F.sha2("normalised", 256))


def compute_text_digests(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and the binary `digest` of its normalised text."""
    return _normalize_whitespace(select_texts(docs)).select(
        "doc_id", _digest().alias("digest")
    )


def _digest_partition_id(n_partitions: int, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "digest"), F.lit(n_partitions))


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    return binary_values(digests, "<u8")[0].reshape(-1, 4)


def build_index(history: DataFrame, *, shard_digests: int = SHARD_DIGESTS) -> DataFrame:
    """Build an index of historical documents from the output of `compute_text_digests`.

    Each row is a shard of up to about `shard_digests` distinct digests. It holds a minimal perfect hash and one slot
    per digest with the full 32-byte digest, its minimum `doc_id` and its row count. The index can be saved as
    Parquet and reused.
    """
    n_shards = max(1, math.ceil(history.count() / shard_digests))

    def build_shard(
        shard_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        rows = pa.Table.from_batches(batches)
        keys = _keys(rows["digest"])
        perfect_hash = PerfectHash.build(keys)
        slots = np.empty(len(keys), _SLOT)
        idx = perfect_hash.slots(keys)
        slots["digest"][idx], slots["winner"][idx], slots["copies"][idx] = (
            keys,
            rows["winner"],
            rows["copies"],
        )
        yield {
            "shard": [shard_id],
            "shards": [n_shards],
            "bits": [perfect_hash.bits],
            "slots": [slots.tobytes()],
        }

    digest_stats = history.groupBy("digest").agg(
        F.min("doc_id").alias("winner"), F.count("*").alias("copies")
    )
    return map_groups(
        digest_stats.withColumn("shard", _digest_partition_id(n_shards)),
        "shard",
        build_shard,
        INDEX,
    )


def _look_up(probes: pa.Table, shard: pa.Table) -> Iterator[Columns]:
    """Look up digests in a shard, comparing them in full because a perfect hash also maps unknown keys to slots."""
    slots = binary_values(shard["slots"], _SLOT)[0]
    keys = _keys(probes["digest"])
    idx = PerfectHash(len(slots), b"".join(shard["bits"].to_pylist())).slots(keys)
    is_match = idx >= 0
    is_match[is_match] = (slots["digest"][idx[is_match]] == keys[is_match]).all(axis=1)
    idx = pa.array(idx, mask=~is_match)
    matches = {
        name: pa.array(np.ascontiguousarray(slots[name])).take(idx)
        for name in ("winner", "copies")
    }
    yield {
        **{
            name: probes[name].combine_chunks()
            for name in ("digest", "first_id", "arrivals")
        },
        **matches,
    }


def _resolve_duplicate_groups(
    digests: DataFrame, index: DataFrame, is_new: Column, shard_digests: int
) -> DataFrame:
    """Assign each row its canonical id from the index, falling back to the minimum `doc_id` for its digest.

    Each distinct digest is looked up once. If lookups far outnumber index entries, they are salted and each shard
    is replicated across several tasks.
    """
    n_shards = index.agg(F.max("shards")).first()[0] or 1
    n_salts = max(1, math.ceil(digests.count() / (4 * n_shards * shard_digests)))
    probes = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count_if(is_new).alias("arrivals")
    )
    probes = probes.withColumns(
        {
            "shard": _digest_partition_id(n_shards),
            "way": _digest_partition_id(n_salts, seed=1),
        }
    )
    replicas = index.withColumn(
        "way", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_salts - 1)))
    )
    groups = map_cogroups(
        probes, replicas, ["shard", "way"], _look_up, _MATCHES
    ).select(
        "digest",
        F.coalesce("winner", "first_id").alias("keep_id"),
        (F.coalesce("copies", F.lit(0)) + F.col("arrivals")).alias("group_size"),
    )
    is_canonical = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    return balanced_join(digests, groups, "digest").select(
        "doc_id", "keep_id", "group_size", is_canonical, "digest"
    )


def _verify_duplicate_texts(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Verify that each duplicate matches its canonical text and return `groups`. Identical texts are checked once."""
    groups = materialize_step(groups, "groups")
    duplicates = groups.filter(~F.col("kept"))
    ids = duplicates.select(
        "keep_id", "digest", F.explode(F.array("doc_id", "keep_id")).alias("doc_id")
    ).distinct()
    docs = _normalize_whitespace(texts.join(ids, "doc_id")).filter(
        _digest() == F.col("digest")
    )
    variants = docs.groupBy("keep_id", "normalised").agg(
        F.bool_or(F.col("doc_id") == F.col("keep_id")).alias("wins")
    )
    if mismatch := materialize_step(
        variants.filter(~F.col("wins")).select("keep_id"), "differing"
    ).first():
        raise ValueError(
            f"Document {mismatch.keep_id} is missing, or differs from a text with the digest it had"
        )
    return groups


def deduplicate_arrivals(
    docs: DataFrame,
    index: DataFrame,
    history: DataFrame | None = None,
    *,
    shard_digests: int = SHARD_DIGESTS,
) -> DataFrame:
    """Incrementally deduplicate new documents against a stored index, returning the same columns as `deduplicate`.

    Indexed documents take precedence and count towards `group_size`. Texts are compared only if the indexed
    documents are passed as `history`, which also detects a stale index.
    """
    groups = _resolve_duplicate_groups(
        materialize_step(compute_text_digests(docs), "digests"),
        index,
        F.lit(True),
        shard_digests,
    )
    return (
        groups
        if history is None
        else _verify_duplicate_texts(
            groups, select_texts(docs).union(select_texts(history))
        )
    )


def deduplicate(
    docs: DataFrame,
    *,
    compare_texts: bool = True,
    history_share: float = 0.5,
    shard_digests: int = SHARD_DIGESTS,
) -> DataFrame:
    """Return each row's `keep_id` (the minimum `doc_id` with the same text), `group_size`, `kept` flag and `digest`.

    A fraction of about `history_share` of the documents, those with the lowest ids, is indexed, and all rows are
    looked up in that index. The fraction does not affect the result. A hash collision fails the job; if
    `compare_texts` is false, digests are not verified and no text is shuffled.

    Empty texts match each other but not whitespace-only texts. Duplicate input rows each count towards
    `group_size` and get the same result.
    """
    digests = materialize_step(compute_text_digests(docs), "digests")
    max_indexed_id = digests.agg(F.percentile_approx("doc_id", history_share)).first()[
        0
    ]
    is_new = F.col("doc_id") > F.lit(max_indexed_id)
    index = materialize_step(
        build_index(digests.filter(~is_new), shard_digests=shard_digests),
        "digest-index",
    )
    groups = _resolve_duplicate_groups(digests, index, is_new, shard_digests)
    return (
        _verify_duplicate_texts(groups, select_texts(docs)) if compare_texts else groups
    )
