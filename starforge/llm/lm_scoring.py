"""Text scoring with a class-factored log-bilinear language model trained on the corpus.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. A token's probability is
P(class | previous two classes) * P(token | class). The first factor comes from the neural model and the second from
smoothed exact counts over the full vocabulary. The most frequent words each have their own class. All others are
assigned a class by their first two bytes, which also covers out-of-vocabulary words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.arrays import binary_values, read_prefix_uint64, list_array, row_sums
from starforge.llm.corpus import select_texts
from starforge.llm.log_bilinear import LogBilinear
from starforge.llm.tasks import (
    Columns,
    map_groups,
    map_partitions,
    map_texts,
    materialize_step,
    iter_text_chunks,
)
from starforge.llm.words import Words
from starforge.operators.lookups import lookup_join

# Additive smoothing constant, applied to every word count including out-of-vocabulary words.
SMOOTHING = 0.1
CLASSES = 256
END, OTHER = 0, 1
_WORD_CLASSES = 112
_PREFIX_CLASSES = CLASSES - _WORD_CLASSES - 2
# Maximum length of a broadcast word, so that the row limit also bounds the table's size in bytes.
_BROADCAST_WORD_BYTES = 32
_CHUNK_BYTES = 4 << 20
_TRIGRAM_COUNT_DTYPE = np.dtype([("rest", "<u2"), ("count", "<f4")])
_PARTIAL_SCORE_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_classes double, rare array<binary>"


@dataclass(frozen=True)
class WordClasses:
    """Mapping from words to class ids.

    `words` take the class ids after `OTHER`, and `by_prefix` maps the first two bytes of any other word to a class.
    `sizes` holds the smoothed training token count per class, including one unknown word per prefix class.
    """

    words: pa.LargeBinaryArray
    by_prefix: np.ndarray
    sizes: np.ndarray

    @classmethod
    def choose(
        cls, top_words: pa.Table, prefixes: pa.Table, n_texts: int
    ) -> "WordClasses":
        """Build classes from the top words with their `count`, and all prefixes with `tokens` and `words` counts."""

        def encode_prefixes(words: pa.ChunkedArray) -> np.ndarray:
            return np.array(
                [int.from_bytes(word[:2], "little") for word in words.to_pylist()],
                np.int64,
            )

        class_words = top_words[:_WORD_CLASSES]
        prefix_counts = np.zeros(1 << 16)
        smoothed_counts = (
            prefixes["tokens"].to_numpy() + SMOOTHING * prefixes["words"].to_numpy()
        )
        np.add.at(prefix_counts, encode_prefixes(prefixes["prefix"]), smoothed_counts)
        np.subtract.at(
            prefix_counts,
            encode_prefixes(class_words["word"]),
            class_words["count"].to_numpy() + SMOOTHING,
        )
        by_prefix = np.full(len(prefix_counts), OTHER, np.uint8)
        top_prefixes = np.argsort(-prefix_counts, kind="stable")[:_PREFIX_CLASSES]
        by_prefix[top_prefixes] = np.arange(CLASSES - _PREFIX_CLASSES, CLASSES)
        sizes = np.bincount(by_prefix, prefix_counts, CLASSES) + SMOOTHING
        sizes[END] += n_texts
        sizes[OTHER + 1 :][: len(class_words)] += class_words["count"].to_numpy()
        return cls(
            pa.array(class_words["word"].to_pylist(), pa.large_binary()),
            by_prefix,
            sizes,
        )

    def trigrams(self, words: Words, ranks: np.ndarray) -> np.ndarray:
        """Encode each token's class and the previous two as one integer. Texts are left-padded with two `END`s.

        `ranks` holds the words' frequency ranks. Words not in `self.words` may have any rank >= `len(self.words)`.
        """
        prefixes = read_prefix_uint64(
            words.data, words.starts, np.minimum(words.ends - words.starts, 2)
        ).view(np.int64)
        classes = np.where(
            ranks < len(self.words), ranks + OTHER + 1, self.by_prefix.take(prefixes)
        ).astype(np.int32)
        classes = np.insert(classes, np.append([0, 0], words.offsets[1:]), END)
        first_classes = np.where(classes[1:-1] == END, END, classes[:-2])
        return (first_classes * CLASSES + classes[1:-1]) * CLASSES + classes[2:]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `vocabulary` stores the `count` of every `word`; only the `frequent` words are broadcast."""

    vocabulary: DataFrame
    frequent: pa.Table
    classes: WordClasses
    network: LogBilinear
    n_texts: int
    n_tokens: int
    n_distinct: int


def _lookup_word_ranks(words: Words, top_words: pa.Array) -> np.ndarray:
    return pc.index_in(words.spelled(), top_words).fill_null(len(top_words)).to_numpy()


def train_language_model(
    docs: DataFrame,
    *,
    dimensions: int = 24,
    steps: int = 1_500,
    broadcast_words: int = 200_000,
) -> LanguageModel:
    """Train a model on all tokens, including those of duplicate rows. Empty input gives uniform class probabilities.

    Words and class trigrams are counted over all texts with map-side pre-aggregation. The network is then fitted to
    the trigram counts, a fixed table of 256**3 entries regardless of corpus size.
    """

    def count_words(chunk: pa.RecordBatch) -> Columns:
        counts = Words.of(chunk["text"], lower=True).spelled().value_counts()
        return {"word": counts.field("values"), "count": counts.field("counts")}

    texts = select_texts(docs)
    counts = map_texts(
        texts, count_words, "word binary, count bigint", 2 * _CHUNK_BYTES
    )
    vocabulary = materialize_step(
        counts.groupBy("word").agg(F.sum("count").alias("count")), "vocabulary"
    )
    prefixes = vocabulary.groupBy(F.substring("word", 1, 2).alias("prefix"))
    prefixes = prefixes.agg(
        F.sum("count").alias("tokens"), F.count("*").alias("words")
    ).toArrow()
    n_words, n_distinct = (
        int(prefixes[name].to_numpy().sum()) for name in ("tokens", "words")
    )
    top_words = _collect_top_words(vocabulary, n_words, broadcast_words)
    n_texts = texts.count()
    classes = WordClasses.choose(top_words, prefixes, n_texts)
    network = LogBilinear.train(_count_trigrams(texts, classes), dimensions, steps)
    return LanguageModel(
        vocabulary,
        top_words,
        classes,
        network,
        n_texts,
        n_words + n_texts,
        n_distinct + (n_texts > 0),
    )


def _collect_top_words(vocab: DataFrame, n_words: int, limit: int) -> pa.Table:
    """Collect up to `limit` words by descending count. A minimum count leaves at most `20 * limit` words to sort."""
    candidates = vocab.filter(
        (F.length("word") <= _BROADCAST_WORD_BYTES)
        & (F.col("count") >= n_words / limit / 20)
    )
    top_words = materialize_step(
        candidates.orderBy(F.desc("count"), "word").limit(limit), "frequent-words"
    )
    return top_words.toArrow().sort_by([("count", "descending"), ("word", "ascending")])


def _count_trigrams(texts: DataFrame, classes: WordClasses) -> np.ndarray:
    """Count class trigrams into a (context, next class) matrix, shuffling them as one sparse row per first class."""

    def to_sparse_row(first_class: int, counts: np.ndarray) -> Columns:
        idx = np.flatnonzero(counts)
        return {
            "first": [first_class],
            "counts": [
                np.rec.fromarrays(
                    [idx, counts[idx]], dtype=_TRIGRAM_COUNT_DTYPE
                ).tobytes()
            ],
        }

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(CLASSES**3, np.uint32)
        first_class_mask = np.zeros(CLASSES, bool)
        for chunk in iter_text_chunks(batches):
            words = Words.of(chunk["text"], lower=True)
            trigrams = classes.trigrams(words, _lookup_word_ranks(words, classes.words))
            np.add.at(counts, trigrams, np.uint32(1))
            first_class_mask[trigrams // CLASSES**2] = True
        for first_class in np.flatnonzero(first_class_mask).tolist():
            yield to_sparse_row(first_class, counts.reshape(CLASSES, -1)[first_class])

    def merge_counts(
        first_class: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        parts = (
            binary_values(batch["counts"], _TRIGRAM_COUNT_DTYPE)[0] for batch in batches
        )
        yield to_sparse_row(
            first_class,
            sum(np.bincount(part["rest"], part["count"], CLASSES**2) for part in parts),
        )

    schema = "first int, counts binary"
    totals = map_groups(
        map_partitions(texts, count_trigrams, schema), "first", merge_counts, schema
    )
    counts = np.zeros((CLASSES, CLASSES**2), np.float32)
    for first_class, row in totals.collect():
        row = np.frombuffer(row, _TRIGRAM_COUNT_DTYPE)
        counts[first_class, row["rest"]] = row["count"]
    return counts.reshape(CLASSES**2, CLASSES)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `n_tokens`, `n_known` (tokens seen in training) and two base-10 log-probabilities.

    `score` comes from the model and `base_score` from a smoothed unigram baseline. Texts are not shuffled: frequent
    words use a broadcast lookup, and only the remaining words are joined with the vocabulary.

    An empty text is scored as a single end token. Duplicate input rows are preserved.
    """
    top_words = model.frequent["word"].combine_chunks().cast(pa.large_binary())
    n_texts = model.n_texts
    log_counts = np.log10(np.append(model.frequent["count"].to_numpy(), 0) + SMOOTHING)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (top_words, log_counts, model.classes, model.network)
    )

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        return {
            "doc_id": chunk["doc_id"],
            **_compute_partial_scores(chunk["text"], n_texts, *broadcast_model.value),
        }

    partials = map_texts(
        select_texts(docs), score_chunk, _PARTIAL_SCORE_SCHEMA, _CHUNK_BYTES
    )
    partials = materialize_step(
        partials.withColumn("row", F.monotonically_increasing_id()), "partial-scores"
    )
    rare_counts = lookup_join(
        partials.select("row", F.explode("rare").alias("word")),
        model.vocabulary,
        "word",
    )
    correction = F.log10(F.col("count") / SMOOTHING + 1)
    rare_counts = rare_counts.groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum(correction).alias("gain")
    )
    log_word_counts = F.col("log_counts") + F.coalesce("gain", F.lit(0.0))
    log_total = math.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    return partials.join(rare_counts, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (log_word_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_word_counts + F.col("log_classes")).alias("score"),
    )


def _compute_partial_scores(
    texts: pa.Array,
    n_texts: int,
    top_words: pa.Array,
    log_counts: np.ndarray,
    classes: WordClasses,
    network: LogBilinear,
) -> Columns:
    """Compute each text's score components, provisionally treating `rare` words (not in `top_words`) as unseen."""
    words = Words.of(texts, lower=True)
    ranks = _lookup_word_ranks(words, top_words)
    context, symbol = np.divmod(classes.trigrams(words, ranks), CLASSES)
    contexts = pa.array(context).dictionary_encode()
    log_probs = network.log_probabilities(contexts.dictionary.to_numpy())[
        contexts.indices.to_numpy(), symbol
    ]
    log_classes = log_probs * math.log10(math.e) - np.log10(classes.sizes)[symbol]
    rare_idx = np.flatnonzero(ranks == len(top_words))
    rare_offsets = np.searchsorted(rare_idx, words.offsets)
    return {
        "n_tokens": words.counts + 1,
        "n_known": words.counts - np.diff(rare_offsets) + (n_texts > 0),
        "log_counts": row_sums(log_counts[ranks], words.offsets)
        + math.log10(n_texts + SMOOTHING),
        "log_classes": row_sums(
            log_classes, words.offsets + np.arange(len(words.offsets))
        ),
        "rare": list_array(words.spelled(rare_idx).cast(pa.binary()), rare_offsets),
    }
