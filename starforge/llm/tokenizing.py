"""Broadcastable tokenizer wrappers that detect whether pre-tokens can be encoded independently."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starforge.llm.arrays import flat_values, lengths_to_offsets, ranges
from starforge.llm.pretokens import PreTokens, PreTokenTable

# `tokenizers` pipeline steps that never let a token cross a pre-token boundary: normalizers that need no
# context beyond the boundary, and pre-tokenizers that always split on it.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    [
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": True,
        }
    ],
    [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
]


def tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _are_single_pretokens(tokens: list[str]) -> bool:
    return len(PreTokens.of(pa.array(tokens, pa.string()))) == len(tokens)


def _get_component_steps(component: dict | None, sequence_key: str) -> list[dict]:
    return component.get(sequence_key, [component]) if component else []


class JsonTokenizer:
    """Wrapper for a `tokenizers` JSON file. Encodes whole texts unless it is known to respect pre-token boundaries."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        added = config["added_tokens"]
        self.vocabulary_size = (
            max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1
        )
        self.respects_pretokens = (
            all(
                step in _LOCAL_NORMALIZERS
                for step in _get_component_steps(config["normalizer"], "normalizers")
            )
            and _get_component_steps(config["pre_tokenizer"], "pretokenizers")
            in _WORD_SPLITTERS
            and not any(
                token[flag]
                for token in added
                for flag in ("lstrip", "rstrip", "single_word", "normalized")
            )
            and _are_single_pretokens([token["content"] for token in added])
        )

    @cached_property
    def _library(self) -> Tokenizer:
        # Avoid oversubscribing the CPU: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def pretokens(self, texts: pa.Array) -> PreTokens:
        return PreTokens.of(texts, cut=self.respects_pretokens)

    def encode(self, pretokens: pa.Array) -> list[list[int]]:
        return [
            enc.ids
            for enc in self._library.encode_batch_fast(
                pretokens.to_pylist(), add_special_tokens=False
            )
        ]


class SentencePieceTokenizer:
    """Wrapper for a SentencePiece model. Encodes whole texts unless it is known to respect pre-token boundaries."""

    def __init__(self, path: str):
        self._model = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=self._model)
        pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
        self.vocabulary_size = len(pieces)
        self.respects_pretokens = (
            processor.normalize("A  ½\t ") == "▁A▁▁½\t▁"
            and processor.encode("\n", out_type=str) == ["▁", "<0x0A>"]
            and not any("\n" in piece for piece in pieces)
            and _are_single_pretokens([piece.replace("▁", " ") for piece in pieces])
        )

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    def pretokens(self, texts: pa.Array) -> PreTokens:
        """Split texts into pre-tokens. Each text's first pre-token includes the model's dummy prefix space."""
        if not self.respects_pretokens:
            return PreTokens.of(texts, cut=False)
        return PreTokens.of(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        )

    def encode(self, pretokens: pa.Array) -> list[list[int]]:
        """Encode pre-tokens, prepending a newline to isolate each from the model's dummy prefix space.

        Neither the space nor the newline merges with other tokens, so their two IDs can be dropped.
        """
        if not self.respects_pretokens:
            return self._library.encode(pretokens.to_pylist(), num_threads=1)
        prefixed = pc.binary_replace_slice(pretokens, 0, 0, "\n")
        return [
            ids[2:] for ids in self._library.encode(prefixed.to_pylist(), num_threads=1)
        ]


def load_tokenizer(path: str) -> JsonTokenizer | SentencePieceTokenizer:
    """Load a SentencePiece `.model` file or a `tokenizers` JSON file. Executors don't need access to the file."""
    return (
        SentencePieceTokenizer(path) if path.endswith(".model") else JsonTokenizer(path)
    )


class DocumentEncoder:
    """Encoder that caches token IDs per pre-token and produces the same IDs as tokenizing whole texts.

    Broadcast it before use: each Python worker then keeps its own cache, of up to about 75 MB, which is
    reused across tasks and cleared when full.
    """

    _SLOT_BITS = 21
    _POOL_IDS = 1 << 23
    # A cache entry packs an offset into the token ID pool with a token count, stored in this many low bits.
    _COUNT_BITS = 7

    def __init__(self, tokenizer_file: str, end_id: int):
        self.tokenizer = load_tokenizer(tokenizer_file)
        self._end_id = end_id
        self._pool = np.zeros(0, "<u4")
        self._used = 0

    @cached_property
    def _cache(self) -> PreTokenTable:
        return PreTokenTable(self._SLOT_BITS)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with `end_id` appended to each text, and the per-text offsets."""
        if self._cache.size == self._cache.capacity or self._used >= self._POOL_IDS:
            self._cache.clear()
            self._used = 0
        pretokens = self.tokenizer.pretokens(texts)
        entries = self._cache.get(*pretokens.keys())
        starts = entries >> self._COUNT_BITS
        counts = entries & (1 << self._COUNT_BITS) - 1
        cache_misses = np.flatnonzero(entries == PreTokenTable.MISSING)
        uncached, inverse_indices = pretokens.distinct(cache_misses)
        new_starts, new_counts = self._learn(uncached)
        starts[cache_misses], counts[cache_misses] = (
            new_starts[inverse_indices],
            new_counts[inverse_indices],
        )
        offsets = lengths_to_offsets(counts)[pretokens.offsets]
        ids = np.insert(
            self._pool.take(ranges(starts, counts)), offsets[1:], self._end_id
        )
        return ids, offsets + np.arange(len(offsets))

    def _learn(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-tokens into the pool, cache those that fit, and return their pool offsets and token counts."""
        ids, offsets = flat_values(
            pa.array(self.tokenizer.encode(pretokens), pa.list_(pa.uint32()))
        )
        starts = self._used + offsets[:-1]
        counts = np.diff(offsets)
        end = self._used + len(ids)
        if end > len(self._pool):
            self._pool = np.resize(self._pool, max(end, self._POOL_IDS))
        self._pool[self._used : end] = ids
        self._used = end
        is_cacheable = (counts < 1 << self._COUNT_BITS) & (starts < self._POOL_IDS)
        self._cache.put(
            pretokens.filter(is_cacheable),
            (starts << self._COUNT_BITS | counts)[is_cacheable],
        )
        return starts, counts
