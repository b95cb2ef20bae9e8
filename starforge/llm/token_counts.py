"""Exact token counting using a two-tier pre-token cache, without shuffling texts or pre-tokens."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starforge.llm.arrays import row_sums
from starforge.llm.corpus import bounded_sample, select_texts
from starforge.llm.pretokens import PreTokenTable
from starforge.llm.tasks import Columns, map_texts
from starforge.llm.tokenizing import (
    JsonTokenizer,
    SentencePieceTokenizer,
    load_tokenizer,
)


def _count_tokens_per_pretoken(
    tokenizer: JsonTokenizer | SentencePieceTokenizer, pretokens: pa.Array
) -> np.ndarray:
    return np.fromiter(map(len, tokenizer.encode(pretokens)), np.int32, len(pretokens))


def build_token_count_table(
    tokenizer: JsonTokenizer | SentencePieceTokenizer, texts: pa.Array, slot_bits: int
) -> PreTokenTable:
    """Build a lookup table of token counts for the most frequent pre-tokens in `texts`."""
    table = PreTokenTable(slot_bits)
    pretokens = tokenizer.pretokens(texts)
    distinct, inverse_idx = pretokens.distinct(np.arange(len(pretokens)))
    frequent = distinct.take(
        np.argsort(-np.bincount(inverse_idx), kind="stable")[: table.capacity]
    )
    table.put(frequent, _count_tokens_per_pretoken(tokenizer, frequent))
    return table


class TokenCounter:
    """Counts tokens using a static pre-token table, then a per-worker cache, falling back to the tokenizer."""

    def __init__(
        self, tokenizer_file: str, lookup_table: PreTokenTable, cache_bits: int
    ):
        self._tokenizer = load_tokenizer(tokenizer_file)
        self._frequent = lookup_table
        self._cache_bits = cache_bits

    @cached_property
    def _cache(self) -> PreTokenTable:
        return PreTokenTable(self._cache_bits)

    def count(self, texts: pa.Array) -> np.ndarray:
        if self._cache.size == self._cache.capacity:
            self._cache.clear()
        pretokens = self._tokenizer.pretokens(texts)
        low, high = pretokens.keys()
        counts = self._frequent.get(low, high)
        table_misses = np.flatnonzero(counts == PreTokenTable.MISSING)
        counts[table_misses] = self._cache.get(low[table_misses], high[table_misses])
        cache_misses = table_misses[counts[table_misses] == PreTokenTable.MISSING]
        uncached, inverse_idx = pretokens.distinct(cache_misses)
        uncached_counts = _count_tokens_per_pretoken(self._tokenizer, uncached)
        self._cache.put(uncached, uncached_counts)
        counts[cache_misses] = uncached_counts[inverse_idx]
        return row_sums(counts.astype(np.int64), pretokens.offsets)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    table_bits: int = 17,
    cache_bits: int = 21,
    sample_rows: int = 2_000,
    sample_bytes: int = 8 << 20,
) -> DataFrame:
    """Return `n_bytes` and `n_tokens` for each text. Counts match the tokenizer library, excluding special tokens.

    The broadcast table has `2**table_bits` slots and each worker's cache has `2**cache_bits`, at 20 bytes per slot.
    The table is built from a sample capped by `sample_rows` and `sample_bytes`. These settings only affect the
    cache hit rate, never the counts.

    Empty texts have zero tokens. Input rows are not deduplicated.
    """
    texts = select_texts(docs)
    sample = bounded_sample(texts, texts.select("doc_id"), sample_rows, sample_bytes)[
        "text"
    ].combine_chunks()
    lookup_table = build_token_count_table(
        load_tokenizer(tokenizer_file), sample, table_bits
    )
    counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(tokenizer_file, lookup_table, cache_bits)
    )

    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        n_bytes = pc.binary_length(chunk["text"])
        n_tokens = counter.value.count(chunk["text"])
        return {"doc_id": chunk["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}

    return map_texts(
        texts, count_chunk, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
