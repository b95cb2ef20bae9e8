"""Benchmark decontamination: find the words in each document that overlap with benchmark n-grams."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.arrays import (
    span_coverage_mask,
    distinct,
    list_array,
    ranges,
    run_offsets,
)
from starforge.llm.corpus import text_or_empty, select_texts
from starforge.llm.tasks import Columns, map_texts
from starforge.llm.words import NOT_PUNCTUATION, Words
from starforge.llm.wu_manber import WuManber

_OVERLAP_SCHEMA = "doc_id bigint, variant bigint, n_words bigint, hit_words array<int>, items array<string>"


def _words(texts: pa.Array) -> Words:
    return Words.of(texts, NOT_PUNCTUATION, lower=True)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(distinct(left << 32 | right), 1 << 32)


class _WindowIndex:
    """Index of the distinct benchmark n-grams of one width, mapped to the items that contain them."""

    def __init__(self, words: Words, starts: np.ndarray, width: int):
        word_ids = words.spelled().dictionary_encode().indices.to_numpy()
        starts = starts[
            np.lexsort([word_ids[starts + offset] for offset in range(width)])
        ]
        self._runs = run_offsets(
            *(word_ids[starts + offset] for offset in range(width))
        )
        self._items = words.text_of(starts)
        self.matcher = WuManber(words, starts[self._runs[:-1]], width)

    def items_of(
        self, text_indices: np.ndarray, patterns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand (text, pattern) index pairs into (text, item) index pairs."""
        text_indices, patterns = _distinct_pairs(text_indices, patterns)
        counts = self._runs[patterns + 1] - self._runs[patterns]
        return (
            np.repeat(text_indices, counts),
            self._items[ranges(self._runs[patterns], counts)],
        )


class BenchmarkIndex:
    """Wu-Manber matchers for a block of benchmark items.

    Each n-gram width has its own matcher, so a short item doesn't limit the shift distance for all patterns.
    """

    def __init__(self, items: pa.Table, window: int):
        item_ids = items["item_id"].to_pylist()
        self._names = sorted(set(item_ids) - {None})
        id_to_code = {item_id: code for code, item_id in enumerate(self._names)}
        self._name_of_item = np.array(
            [id_to_code.get(item_id, -1) for item_id in item_ids], np.int64
        )
        words = _words(items["text"].combine_chunks())
        self._windows = []
        for width in np.unique(
            np.minimum(words.counts[words.counts > 0], window)
        ).tolist():
            starts = (
                words.window_starts(width)
                if width == window
                else words.offsets[:-1][words.counts == width]
            )
            self._windows.append(_WindowIndex(words, starts, width))

    def overlaps(self, texts: pa.Array) -> Columns:
        words = _words(texts)
        fingerprints = words.fingerprints()
        hit_mask, text_indices, id_codes = (
            np.zeros(len(words), bool),
            np.zeros(0, np.int64),
            np.zeros(0, np.int64),
        )
        for window_index in self._windows:
            starts, patterns = window_index.matcher.search(words, fingerprints)
            hit_mask |= span_coverage_mask(
                starts, starts + window_index.matcher.width, len(words)
            )
            hit_texts, items = window_index.items_of(words.text_of(starts), patterns)
            text_indices, id_codes = np.append(text_indices, hit_texts), np.append(
                id_codes, self._name_of_item[items]
            )
        text_indices, id_codes = _distinct_pairs(
            text_indices[id_codes >= 0], id_codes[id_codes >= 0]
        )
        item_ids = pa.array([self._names[code] for code in id_codes], pa.string())
        hits = np.flatnonzero(hit_mask)
        return {
            "n_words": words.counts,
            "hit_words": list_array(
                hits - words.offsets[words.text_of(hits)],
                np.searchsorted(hits, words.offsets),
            ),
            "items": list_array(
                item_ids, np.searchsorted(text_indices, np.arange(len(texts) + 1))
            ),
        }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return each row's `n_words`, the positions of words in benchmark n-grams (`hit_words`) and the matched `items`.

    Matching ignores ASCII punctuation and ASCII case. An n-gram is `window` consecutive words of an item's `text`,
    or the whole item if it is shorter; an item with no words matches nothing. `items` lists the distinct `item_id`
    values as strings in ascending order. Items with a null id contribute to `hit_words` but are not listed.

    Document text is never shuffled. The benchmark is measured and broadcast in blocks of about `block_bytes`, and
    the documents are scanned once per block. Duplicate input rows are preserved.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty()
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    # The text hash distinguishes different texts with the same doc_id when per-block results are merged.
    texts = select_texts(docs).withColumn("variant", F.xxhash64("text"))

    def search_block(block_id: int) -> DataFrame:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        index = docs.sparkSession.sparkContext.broadcast(
            BenchmarkIndex(block_items.toArrow(), window)
        )

        def search_chunk(chunk: pa.RecordBatch) -> Columns:
            return {
                "doc_id": chunk["doc_id"],
                "variant": chunk["variant"],
                **index.value.overlaps(chunk["text"]),
            }

        return map_texts(texts, search_chunk, _OVERLAP_SCHEMA)

    return reduce(_merge_overlaps, map(search_block, range(n_blocks))).drop("variant")


def _merge_overlaps(known: DataFrame, further: DataFrame) -> DataFrame:
    keys = ["doc_id", "variant"]
    cols = ["hit_words", "items"]
    further = (
        further.filter(F.size("hit_words") > 0)
        .dropDuplicates(keys)
        .select(*keys, F.struct(*cols).alias("more"))
    )
    merged_cols = {
        name: F.coalesce(F.array_sort(F.array_union(name, f"more.{name}")), name)
        for name in cols
    }
    return known.join(further, keys, "left").withColumns(merged_cols).drop("more")
