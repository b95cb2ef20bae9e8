"""Compression-based toxicity scoring: a window is suspect if it compresses better with a toxic-text dictionary."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.arrays import (
    read_prefix_uint64,
    lengths_to_offsets,
    ranges,
    row_sums,
)
from starforge.llm.corpus import bounded_sample, select_texts
from starforge.llm.tasks import Columns, map_texts
from starforge.llm.words import NOT_PUNCTUATION, Words, phrase_fingerprints

# Pad each word with its own spaces on both sides, so that matching one word doesn't consume the next one's padding.
_BLANKS = b"  "
# Dictionaries and windows use different separators, so that no match spans two words.
_DICTIONARY_GAP = _BLANKS + b"\n" + _BLANKS
_WINDOW_GAP = _BLANKS + b"\t" + _BLANKS
# Minimum match length for the compressor: the padding plus a four-byte stem.
_MATCH_BYTES = 6
# Windows get a prefix and a suffix because zstandard stores short inputs raw unless some part compresses, and
# never searches the last bytes for matches.
_LEAD_IN = bytes(20)
_RUN_OUT = bytes(range(16, 32))
_DICTIONARY_BYTES = 1 << 16
# Longer words are still scored, but are excluded from dictionaries to save space.
_MAX_WORD_BYTES = 128
# Criteria for toxic stems: the lengths to test, the minimum frequency ratio of toxic to non-toxic text, and the
# minimum log-likelihood ratio.
_STEM_BYTES = range(4, 9)
_MIN_ENRICHMENT = 20.0
_MIN_EVIDENCE = 10.0
# Candidate thresholds, in bytes saved, for flagging a window as suspect.
_THRESHOLDS = range(1, 7)
# Windows are deduplicated per chunk before compression, so larger chunks save more work.
_CHUNK_BYTES = 4 << 20


def _words(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts), NOT_PUNCTUATION)


def _format_for_compression(
    words: pa.Array, offsets: np.ndarray, sep: bytes, prefix: bytes, suffix: bytes
) -> pa.Array:
    """Join each group of words with `sep`, pad it with spaces, and wrap it in `prefix` and `suffix`."""
    sep, padding, prefix, suffix = (
        pa.scalar(part, pa.large_binary()) for part in (sep, _BLANKS, prefix, suffix)
    )
    joined = pc.binary_join(pa.LargeListArray.from_arrays(offsets, words), sep)
    return pc.binary_join_element_wise(prefix, joined, suffix, padding)


def _factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as zero-based integer codes in order of first appearance."""
    return pa.array(keys).dictionary_encode().indices.to_numpy()


def _first_occurrence_indices(keys: np.ndarray) -> np.ndarray:
    """Return the index of each distinct key's first occurrence, in ascending order."""
    return np.flatnonzero(np.diff(np.maximum.accumulate(_factorize(keys)), prepend=-1))


def _has_toxic_stem(
    words: Words, positions: np.ndarray, in_toxic_text: np.ndarray
) -> np.ndarray:
    """Return a mask of the words at `positions` that start with a stem significantly enriched in toxic texts."""
    starts = words.starts[positions]
    lengths = (words.ends - words.starts)[positions]
    prior = (in_toxic_text.sum() + 1) / (len(positions) + 2)
    has_toxic_stem = np.zeros(len(positions), bool)
    for stem_length in _STEM_BYTES:
        stem_ids = _factorize(
            read_prefix_uint64(words.data, starts, np.minimum(lengths, stem_length))
        )
        n_total = np.bincount(stem_ids)
        n_toxic = np.bincount(stem_ids, in_toxic_text)
        toxic_rate = np.clip(n_toxic / n_total, 1e-9, 1 - 1e-9)
        llr = n_toxic * np.log(toxic_rate / prior) + (n_total - n_toxic) * np.log(
            (1 - toxic_rate) / (1 - prior)
        )
        is_enriched = toxic_rate / prior >= _MIN_ENRICHMENT * (1 - toxic_rate) / (
            1 - prior
        )
        has_toxic_stem |= (is_enriched & (llr >= _MIN_EVIDENCE))[stem_ids]
    return has_toxic_stem


class CompressionDictionary:
    """A zstandard dictionary that holds all the given words if they fit, or else those the trainer finds most useful.

    It is loaded as raw content, so that dictionaries differ only in their matches, not in their entropy tables.
    """

    def __init__(self, words: pa.Array):
        self._content = _DICTIONARY_GAP.join(
            [b"", *words.unique().to_pylist(), b"", b""]
        )
        if len(self._content) > _DICTIONARY_BYTES:
            sample_offsets = np.append(np.arange(0, len(words), 8), len(words))
            samples = _format_for_compression(
                words, sample_offsets, _DICTIONARY_GAP, b"", b"\n"
            ).to_pylist()
            self._content = (
                _BLANKS
                + zstandard.train_dictionary(
                    _DICTIONARY_BYTES, samples, k=64, d=8
                ).as_bytes()
            )

    @cached_property
    def _compressor(self) -> zstandard.ZstdCompressor:
        parameters = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY,
            min_match=_MATCH_BYTES,
            hash_log=17,
            chain_log=17,
            search_log=5,
        )
        dictionary = zstandard.ZstdCompressionDict(
            self._content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        return zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )

    def __getstate__(self) -> dict:
        return {"_content": self._content}

    def lengths(self, windows: list[bytes]) -> np.ndarray:
        """Return the compressed size of each window."""
        return np.fromiter(
            map(len, map(self._compressor.compress, windows)), np.int64, len(windows)
        )


@dataclass(frozen=True)
class DictionaryPair:
    """Compression dictionaries for toxic and non-toxic text, and the window size in words used to compare them."""

    toxic: CompressionDictionary
    ordinary: CompressionDictionary
    window: int

    @classmethod
    def train(cls, sample: pa.Table, window: int) -> "DictionaryPair":
        """Train both dictionaries on a table with `text` and boolean `toxic` columns.

        Most words in toxic texts are harmless, so the toxic dictionary only includes words with a toxic stem.
        The ordinary dictionary includes words from non-toxic texts that partial matches would otherwise make
        look toxic. Words are deduplicated by surrounding trigram and per text, so repeats and copies add no weight.
        """
        words = _words(sample["text"].combine_chunks())
        fingerprints = words.fingerprints()
        positions = _first_occurrence_indices(
            np.roll(phrase_fingerprints(fingerprints, 3), 1)
        )
        positions = positions[
            _first_occurrence_indices(
                fingerprints[positions] + words.text_of(positions).view(np.uint64)
            )
        ]
        positions = positions[(words.ends - words.starts)[positions] <= _MAX_WORD_BYTES]
        in_toxic_text = sample["toxic"].to_numpy()[words.text_of(positions)]
        has_toxic_stem = _has_toxic_stem(words, positions, in_toxic_text)
        toxic_dict = CompressionDictionary(
            words.spelled(positions[in_toxic_text & has_toxic_stem])
        )
        benign = words.spelled(positions[~in_toxic_text & ~has_toxic_stem])
        savings = cls(toxic_dict, CompressionDictionary(benign[:0]), 1)._savings(
            benign, np.arange(len(benign) + 1)
        )
        return cls(
            toxic_dict, CompressionDictionary(benign.filter(savings > 0)), window
        )

    def savings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes saved per window by the toxic dictionary over the ordinary one, and per-text offsets."""
        words = _words(texts)
        counts = -(-words.counts // self.window)
        starts = np.repeat(words.offsets[:-1], counts) + self.window * ranges(
            np.zeros_like(counts), counts
        )
        return self._savings(
            words.spelled(), np.append(starts, len(words))
        ), lengths_to_offsets(counts)

    def _savings(self, words: pa.Array, offsets: np.ndarray) -> np.ndarray:
        windows = _format_for_compression(
            words, offsets, _WINDOW_GAP, _LEAD_IN, _RUN_OUT
        ).dictionary_encode()
        unique_windows = windows.dictionary.to_pylist()
        return (
            self.ordinary.lengths(unique_windows) - self.toxic.lengths(unique_windows)
        )[windows.indices.to_numpy()]


def _count_windows(
    savings: np.ndarray, offsets: np.ndarray, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suspect and total window counts for each text."""
    return row_sums((savings >= threshold).astype(np.int64), offsets), np.diff(offsets)


def _build_features(n_suspect: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(n_windows)), np.log(n_suspect + 0.5), np.log1p(n_windows / 100)]
    )


def _predict_probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -features @ weights))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, l2: float = 0.05
) -> tuple[float, np.ndarray]:
    """Fit an L2-regularized logistic regression with Newton's method and return the log loss and weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probabilities = _predict_probabilities(features, weights)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + l2 * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + l2 * weights
        )
    return (
        np.logaddexp(0, np.where(labels, -1, 1) * (features @ weights)).sum(),
        weights,
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier that counts windows saving at least `threshold` bytes and applies `weights` to get a probability."""

    dictionaries: DictionaryPair
    threshold: int
    weights: np.ndarray | None

    @classmethod
    def fit(cls, sample: pa.Table, window: int, n_folds: int = 3) -> "ToxicityModel":
        """Fit on a table with `text` and boolean `toxic` columns, calibrating on out-of-fold window counts."""
        dictionaries = DictionaryPair.train(sample, window)
        if not pc.any(sample["toxic"]).as_py():
            return cls(dictionaries, max(_THRESHOLDS), None)
        fold_ids = np.arange(len(sample)) % n_folds
        oof_counts = np.zeros((len(_THRESHOLDS), 2, len(sample)))
        for fold in range(n_folds):
            is_held_out = fold_ids == fold
            fold_dictionaries = DictionaryPair.train(
                sample.filter(~is_held_out), window
            )
            fold_savings = fold_dictionaries.savings(
                sample["text"].filter(is_held_out).combine_chunks()
            )
            oof_counts[:, :, is_held_out] = [
                _count_windows(*fold_savings, threshold) for threshold in _THRESHOLDS
            ]
        losses, weights = zip(
            *(
                _fit_logistic_regression(
                    _build_features(*counts), sample["toxic"].to_numpy()
                )
                for counts in oof_counts
            )
        )
        best = int(np.argmin(losses))
        return cls(dictionaries, _THRESHOLDS[best], weights[best])

    def score(self, texts: pa.Array) -> Columns:
        n_suspect, n_windows = _count_windows(
            *self.dictionaries.savings(texts), self.threshold
        )
        score = (
            0.0
            if self.weights is None
            else _predict_probabilities(
                _build_features(n_suspect, n_windows), self.weights
            )
        )
        return {
            "score": np.where(n_windows > 0, score, 0.0),
            "n_windows": n_windows,
            "n_suspect": n_suspect,
        }


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    window: int = 1,
    sample_rows: int = 3_000,
    sample_bytes: int = 8 << 20,
) -> ToxicityModel:
    """Fit a model on a random sample of labeled documents, capped at `sample_rows` rows and `sample_bytes` of text.

    `window` is the window size in words. A size of 1 separates the classes best, because chance matches
    accumulate as noise in larger windows.

    `labels` has `doc_id` and `toxic` columns. Null labels and unknown IDs are ignored, and a document with multiple
    labels is toxic if any of them is true. If the sample has no toxic examples, the model scores every text 0.
    """
    texts = select_texts(docs)
    doc_labels = labels.filter(F.col("toxic").isNotNull()).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")
    )
    doc_labels = doc_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    return ToxicityModel.fit(
        bounded_sample(texts, doc_labels, sample_rows, sample_bytes), window
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's toxicity probability (`score`) and its window counts (`n_windows` and `n_suspect`).

    Every window is compressed, and no shuffle is needed. Texts without words score 0, and duplicate rows are
    scored separately.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        return {"doc_id": chunk["doc_id"], **broadcast_model.value.score(chunk["text"])}

    schema = "doc_id bigint, score double, n_windows bigint, n_suspect bigint"
    return map_texts(select_texts(docs), score_chunk, schema, _CHUNK_BYTES)
