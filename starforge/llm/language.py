"""Language identification using rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

An n-gram is one to three lowercase letters or word boundaries, packed into an integer at 16 bits per symbol.
"""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.arrays import lengths_to_offsets, ranges, row_sums, run_offsets
from starforge.llm.corpus import select_texts
from starforge.llm.tasks import Columns, map_texts
from starforge.operators.ordering import top_per_group

UNDETERMINED = "und"
_BOUNDARY = ord(" ")
_SYMBOL_BITS = 16
_GRAM_BITS = 3 * _SYMBOL_BITS


@cache
def _build_symbol_table() -> np.ndarray:
    """Map each code point to a 16-bit symbol. Letters above U+FFFF share the unused surrogate range."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    symbols = np.where(
        code_points < 1 << _SYMBOL_BITS, code_points, 0xD800 + code_points % 0x800
    )
    return np.where(
        np.char.isalpha(code_points.view("<U1")), symbols, _BOUNDARY
    ).astype(np.uint16)


def count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count n-grams per group of texts and return (group, n-gram, count) arrays. Group ids must be below 2**15.

    N-grams are in ascending order within each group. Only trigrams need sorting, since shorter n-grams are derived
    from their prefixes.
    """
    padded = [f" {text}  " for text in pc.utf8_lower(texts).to_pylist()]
    symbols = _build_symbol_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    keys = np.repeat(group_ids.astype(np.int64), [len(text) for text in padded])[:-2]
    is_word_end = symbols[1:-1] == _BOUNDARY
    for symbol in (
        symbols[:-2],
        symbols[1:-1],
        np.where(is_word_end, _BOUNDARY, symbols[2:]),
    ):
        keys <<= _SYMBOL_BITS
        keys |= symbol
    keys, counts = np.unique(
        keys[~is_word_end | (symbols[:-2] != _BOUNDARY)], return_counts=True
    )

    results = []
    for bits in range(_GRAM_BITS, 0, -_SYMBOL_BITS):
        results.append((keys >> bits, keys & (1 << bits) - 1, counts))
        runs = run_offsets(keys >> _SYMBOL_BITS)
        keys = keys[runs[:-1]] >> _SYMBOL_BITS
        counts = row_sums(counts, runs)
    group, ngram, count = (np.concatenate(column) for column in zip(*reversed(results)))
    is_padding = (ngram == _BOUNDARY) | (
        ngram & 0xFFFFFFFF == _BOUNDARY << _SYMBOL_BITS | _BOUNDARY
    )
    return group[~is_padding], ngram[~is_padding], count[~is_padding]


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram frequency ranks for each language.

    `ranks[l, g]` is the rank of `grams[g]` in language `l`, or -1 if absent. The last column is for
    out-of-vocabulary n-grams.
    """

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's nearest language by out-of-place distance, and the score `1 - distance / max_distance`."""
        text_idx, ngram, count = count_ngrams(texts, np.arange(len(texts)))
        frequency_order = np.argsort((text_idx << 40) - count, kind="stable")
        n_distinct = np.bincount(text_idx, minlength=len(texts))
        profile_sizes = np.minimum(n_distinct, self.size)
        ngram = ngram[
            frequency_order[ranges(lengths_to_offsets(n_distinct)[:-1], profile_sizes)]
        ]
        rank = ranges(np.zeros_like(profile_sizes), profile_sizes)
        offsets = lengths_to_offsets(profile_sizes)

        ngram_idx = (
            pc.index_in(ngram, pa.array(self.grams))
            .fill_null(len(self.grams))
            .to_numpy()
        )
        best_language = np.full(len(texts), len(self.languages))
        min_distance = profile_sizes * self.size + 1
        for language_idx, ranks in enumerate(self.ranks):
            expected_rank = ranks[ngram_idx]
            distance = row_sums(
                np.where(expected_rank < 0, self.size, np.abs(expected_rank - rank)),
                offsets,
            )
            is_closer = (distance < min_distance) & (profile_sizes > 0)
            best_language[is_closer], min_distance[is_closer] = (
                language_idx,
                distance[is_closer],
            )
        score = np.maximum(
            0.0, 1 - min_distance / np.maximum(profile_sizes * self.size, 1)
        )
        return pa.array([*self.languages, UNDETERMINED]).take(best_language), score


def train_language_profiles(
    labelled_docs: DataFrame, *, size: int = 400, max_languages: int = 256
) -> LanguageProfiles:
    """Rank the `size` most frequent n-grams for each non-null `lang`, breaking ties by ascending n-gram value.

    Counts are pre-aggregated before the shuffle, so a dominant language doesn't become a hot key. To bound the
    broadcast size, a ValueError is raised if there are more than `max_languages` distinct languages.
    """

    def count_by_language(chunk: pa.RecordBatch) -> Columns:
        languages = chunk["lang"].dictionary_encode()
        language_idx, ngram, count = count_ngrams(
            chunk["text"], languages.indices.to_numpy()
        )
        return {
            "lang": languages.dictionary.take(language_idx),
            "gram": ngram,
            "count": count,
        }

    texts = select_texts(labelled_docs, F.col("lang").cast("string")).filter(
        F.col("lang").isNotNull()
    )
    counts = map_texts(
        texts, count_by_language, "lang string, gram bigint, count bigint"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    top_ngrams = top_per_group(
        totals, ["lang"], [F.desc("count"), "gram"], size, "rank"
    )
    top_ngrams = (
        top_ngrams.orderBy("lang", "rank").limit(max_languages * size + 1).toArrow()
    )
    languages, language_idx = np.unique(
        top_ngrams["lang"].to_numpy(), return_inverse=True
    )
    if len(languages) > max_languages:
        raise ValueError(f"lang has more than {max_languages} different values")
    ngrams, ngram_idx = np.unique(top_ngrams["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(languages), len(ngrams) + 1), -1, np.int32)
    ranks[language_idx, ngram_idx] = top_ngrams["rank"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, size)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict each row's language (`lang_pred`) and a `score` from 0 to 1 using only its full text, with no shuffle.

    Texts with no letters get `und` and score 0, as do all texts if the profiles are empty. Ties between languages
    are broken alphabetically. Duplicate input rows are preserved.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)

    def classify_chunk(chunk: pa.RecordBatch) -> Columns:
        language, score = broadcast_profiles.value.nearest(chunk["text"])
        return {"doc_id": chunk["doc_id"], "lang_pred": language, "score": score}

    return map_texts(
        select_texts(docs),
        classify_chunk,
        "doc_id bigint, lang_pred string, score double",
    )
