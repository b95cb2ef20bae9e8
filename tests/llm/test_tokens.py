"""Test token counts, token files and sequence packing against full-text encoding by the tokenizer libraries."""

import json
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starforge.llm import queries
from starforge.llm.packing import best_fit_decreasing, pack_documents
from starforge.llm.pretokens import PreTokenTable
from starforge.llm.token_counts import TokenCounter, count_tokens
from starforge.llm.token_files import TokenShard, read_token_files, write_token_files
from starforge.llm.tokenizing import DocumentEncoder, load_tokenizer, tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    compute_ids_crc32,
    create_corpus_df,
    build_edge_case_rows,
    generate_words,
    read_stored_rows,
)

TOKENIZERS = [
    queries.PACKING_TOKENIZER,
    queries.FILE_TOKENIZER,
    queries.COUNTING_TOKENIZER,
]
EDGE_CASE_FRAGMENTS_STRATEGY = st.lists(
    st.sampled_from([*"aZs9.,'!é́Σ漢😀▁ \n\r\t  　\x1c", "  ", "<|endoftext|>"])
)
ROWS = [
    *build_edge_case_rows(),
    (-5, "a negative id"),
    (7, "twice"),
    (7, "twice"),
    (8, " ".join(generate_words(1, 300_000))),
]


@cache
def library(name: str):
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=tokenizer_path(name))
        return lambda text: model.encode(text or "")
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return cache(
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    )


@cache
def encoder(name: str) -> DocumentEncoder:
    return DocumentEncoder(tokenizer_path(name), end_id=1)


def encode_texts(
    document_encoder: DocumentEncoder, texts: list[str]
) -> list[list[int]]:
    ids, offsets = document_encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=300)
@given(st.lists(EDGE_CASE_FRAGMENTS_STRATEGY.map("".join), max_size=4))
def test_cached_pretoken_encoding_matches_full_text_encoding(name, texts):
    assert encoder(name).tokenizer.respects_pretokens
    assert encode_texts(encoder(name), texts) == [
        [*library(name)(text), 1] for text in texts
    ]


def test_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(DocumentEncoder, "_SLOT_BITS", 6)
    monkeypatch.setattr(DocumentEncoder, "_POOL_IDS", 100)
    name = queries.PACKING_TOKENIZER
    small_cache_encoder = DocumentEncoder(tokenizer_path(name), 1)
    counter = TokenCounter(tokenizer_path(name), PreTokenTable(2), 5)
    for text in (" ".join(generate_words(seed, 10 + 7 * seed)) for seed in range(30)):
        assert encode_texts(small_cache_encoder, [text]) == [[*library(name)(text), 1]]
        assert counter.count(pa.array([text])).tolist() == [len(library(name)(text))]


def test_unknown_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(tokenizer_path(queries.PACKING_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    reference_tokenizer = Tokenizer.from_file(str(path))
    assert not load_tokenizer(str(path)).respects_pretokens
    assert encode_texts(DocumentEncoder(str(path), 1), texts) == [
        [*reference_tokenizer.encode(text).ids, 1] for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZERS[1:])
def test_token_counts_match_reference_tokenizer(spark, name):
    counts_df = count_tokens(
        create_corpus_df(spark, ROWS), tokenizer_path(name), table_bits=6
    )
    expected = [
        (doc_id, len((text or "").encode()), len(library(name)(text)))
        for doc_id, text in ROWS
    ]
    assert sorted(counts_df.collect()) == sorted(expected)


def test_corpus_token_counts_match_reference_without_shuffle(spark, corpus_dir):
    counts_df = queries.document_token_counts(spark, corpus_dir)
    encode = library(queries.COUNTING_TOKENIZER)
    expected = [
        (doc_id, len(text.encode()), len(encode(text)))
        for doc_id, text in read_stored_rows(corpus_dir)
    ]
    assert sorted(counts_df.collect()) == [(*row, row[2] > 4096) for row in expected]
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_token_files_round_trip_across_batches_and_shards(
    spark, tmp_path, many_partitions
):
    name = queries.FILE_TOKENIZER
    output_dir = str(tmp_path / "token files")
    sizes = {"sequence_length": 16, "batch_sequences": 50}
    manifest_df = write_token_files(
        create_corpus_df(spark, ROWS), tokenizer_path(name), output_dir, **sizes
    )
    rows = sorted(ROWS, key=lambda row: row[0])
    ids = [[*library(name)(text), 1] for _, text in rows]
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == ids
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, ids))
    )

    token_stream = [token for document in ids for token in document]
    manifest_entries = manifest_df.collect()
    assert len(manifest_entries) > 1
    for entry in manifest_entries:
        shard = TokenShard(f"{output_dir}/{entry.file}")
        expected_ids = token_stream[
            entry.first_token : entry.first_token + entry.n_tokens
        ]
        assert len(shard) == entry.n_sequences
        for index in {0, len(shard) // 2, len(shard) - 1}:
            allocated_bytes = pa.total_allocated_bytes()
            sequence, mask = shard[index]
            assert (
                pa.total_allocated_bytes() <= allocated_bytes
                and not sequence.flags.owndata
            )
            assert len(sequence) == len(mask) == 16
            assert (
                sequence[mask.to_pylist()].tolist()
                == expected_ids[16 * index : 16 * index + 16]
            )


def test_ignores_orphaned_shards_from_failed_attempts(spark, tmp_path):
    output_dir = tmp_path / "tokens"
    write_token_files(
        create_corpus_df(spark, [(1, "only one")]),
        tokenizer_path(queries.FILE_TOKENIZER),
        str(output_dir),
    )
    (shard_path,) = (output_dir / "shards").iterdir()
    (output_dir / "shards" / "000000-lost.arrow").write_bytes(shard_path.read_bytes())
    assert read_token_files(spark, str(output_dir)).count() == 1


def test_corpus_token_files_match_reference(spark, corpus_dir):
    expected, start = [], 0
    for doc_id, text in sorted(read_stored_rows(corpus_dir)):
        ids = [*library(queries.FILE_TOKENIZER)(text), 1]
        expected.append((doc_id, start, len(ids), compute_ids_crc32(ids)))
        start += len(ids)
    assert sorted(queries.token_file_contents(spark, corpus_dir).collect()) == expected


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(st.just(size), st.lists(st.integers(1, size)))
    )
)
def test_best_fit_assigns_each_piece_to_fullest_bin_with_capacity(case):
    capacity, lengths = case
    bin_ids, offsets = best_fit_decreasing(np.array(lengths, np.int64), capacity)
    bin_loads = defaultdict(int)
    for piece in sorted(range(len(lengths)), key=lambda piece: -lengths[piece]):
        best_fit_load = max(
            (load for load in bin_loads.values() if load + lengths[piece] <= capacity),
            default=0,
        )
        assert offsets[piece] == bin_loads[bin_ids[piece]] == best_fit_load
        bin_loads[bin_ids[piece]] += lengths[piece]


def test_packed_sequences_contain_each_token_exactly_once(spark):
    name, window = queries.PACKING_TOKENIZER, 48
    packed_df = pack_documents(
        create_corpus_df(spark, ROWS),
        tokenizer_path(name),
        window=window,
        pad_id=9,
        pool_tokens=999,
    )
    sequences = packed_df.collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    actual = []
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert [piece.offset for piece in row.pieces] + [row.n_tokens] == [
            0,
            *accumulate(p.length for p in row.pieces),
        ]
        assert ids[row.n_tokens :] == (
            [] if row.n_tokens.bit_count() == 1 else [9] * (window - row.n_tokens)
        )
        actual += [
            (p.doc_id, p.start, p.doc_tokens, ids[p.offset : p.offset + p.length])
            for p in row.pieces
        ]
    documents = [(doc_id, [*library(name)(text), 1]) for doc_id, text in ROWS]
    expected = [
        (doc_id, start, len(ids), ids[start : start + window])
        for doc_id, ids in documents
        for start in range(0, len(ids), window)
    ]
    assert sorted(actual) == sorted(expected)


def test_corpus_packing_has_low_padding_overhead(spark, corpus_dir):
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    ids = {
        doc_id: [*library(queries.PACKING_TOKENIZER)(text), 1]
        for doc_id, text in read_stored_rows(corpus_dir)
    }
    assert all(
        p.ids_crc32 == compute_ids_crc32(ids[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )
    total_tokens = sum(map(len, ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert total_tokens / (2048 * len({piece.sequence_id for piece in pieces})) > 0.99


def test_empty_tables(spark, tmp_path):
    empty_df = create_corpus_df(spark, [])
    tokenizer = tokenizer_path(queries.PACKING_TOKENIZER)
    output_dir = str(tmp_path / "none")
    assert (
        pack_documents(empty_df, tokenizer).count()
        == count_tokens(empty_df, tokenizer).count()
        == 0
    )
    assert (
        write_token_files(empty_df, tokenizer, output_dir).count()
        == read_token_files(spark, output_dir).count()
        == 0
    )
