"""Test language model scoring: token counts, probability normalisation and held-out gain over a unigram baseline."""

import math
from collections import Counter

import numpy as np
import pytest

from starforge.llm import queries
from starforge.llm.lm_scoring import CLASSES, END, score_texts, train_language_model
from starforge.llm.log_bilinear import LogBilinear
from tests.llm.corpora import (
    assign_fold,
    create_corpus_df,
    lower_ascii,
    build_edge_case_rows,
    generate_words,
    split_words,
    read_stored_rows,
)


def tokens(text) -> list[str | None]:
    return [*split_words(lower_ascii(text)), None]


def reference_unigram_scores(train_rows, rows) -> list[tuple]:
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    doc_counts = [
        (doc_id, [counts[token] for token in tokens(text)]) for doc_id, text in rows
    ]
    return [
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(
                sum(math.log10((count + 0.1) / total) for count in token_counts)
            ),
        )
        for doc_id, token_counts in sorted(doc_counts)
    ]


def test_network_learns_both_context_positions_and_normalises_probabilities():
    contexts = np.arange(64)
    counts = np.zeros((64, 8), np.float32)
    counts[contexts, contexts // 8] += 300
    counts[contexts, (contexts + 1) % 8] += 700
    probs = np.exp(
        LogBilinear.train(counts, dimensions=16, steps=400).log_probabilities(contexts)
    )
    assert probs.sum(axis=1) == pytest.approx(1, abs=1e-5)
    assert np.abs(probs - counts / 1_000).max() < 0.05


def test_edge_case_scores_match_unigram_and_class_based_references(spark):
    train_rows = [
        *build_edge_case_rows(),
        *[(seed % 20, " ".join(generate_words(seed % 20, 300))) for seed in range(25)],
    ]
    rows = [
        *train_rows,
        (50, "Never SEEN before w1 W1"),
        (51, " ".join(generate_words(99, 200_000))),
    ]
    model = train_language_model(
        create_corpus_df(spark, train_rows), steps=50, broadcast_words=150
    )
    actual = sorted(score_texts(create_corpus_df(spark, rows), model).collect())
    assert [row[:4] for row in actual] == reference_unigram_scores(train_rows, rows)

    counts = Counter(token for _, text in train_rows for token in tokens(text))
    singleton_classes = {
        None: END,
        **{
            word.decode(): i
            for i, word in enumerate(model.classes.words.to_pylist(), 2)
        },
    }

    def get_class_id(token):
        if token in singleton_classes:
            return singleton_classes[token]
        return int(
            model.classes.by_prefix[int.from_bytes(token.encode()[:2], "little")]
        )

    class_totals = np.where(
        np.isin(np.arange(CLASSES), list(singleton_classes.values())), 0, 0.1
    )
    np.add.at(
        class_totals,
        [get_class_id(token) for token in counts],
        [count + 0.1 for count in counts.values()],
    )
    log_probs = model.network.log_probabilities(np.arange(CLASSES**2)).astype(
        float
    ) / math.log(10)
    for row, (_, text) in zip(actual, sorted(rows, key=lambda row: row[0])):
        classes = [END, END, *map(get_class_id, tokens(text))]
        transitions = zip(classes, classes[1:], classes[2:], tokens(text))
        expected = sum(
            log_probs[a * CLASSES + b, c]
            + math.log10((counts[w] + 0.1) / class_totals[c])
            for a, b, c, w in transitions
        )
        assert row.score == pytest.approx(expected, rel=1e-5) and row.score < 0


def test_score_depends_on_word_order(spark):
    model = train_language_model(
        create_corpus_df(spark, [(i, "the cat sat on a mat " * 20) for i in range(5)]),
        steps=200,
    )
    texts_df = create_corpus_df(
        spark, [(1, "the cat sat on a mat"), (2, "mat sat the a on cat")]
    )
    fluent, shuffled = sorted(score_texts(texts_df, model).collect())
    assert fluent.base_score == pytest.approx(shuffled.base_score)
    assert fluent.score > fluent.base_score > shuffled.score


def test_handles_empty_training_and_scoring_inputs(spark):
    model = train_language_model(create_corpus_df(spark, []), steps=5)
    assert score_texts(create_corpus_df(spark, []), model).count() == 0
    (row,) = score_texts(create_corpus_df(spark, [(1, "two words")]), model).collect()
    assert [row[:4]] == reference_unigram_scores(
        [], [(1, "two words")]
    ) and -10 < row.score < 0


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, corpus_dir):
    rows = read_stored_rows(corpus_dir)
    train_rows = [row for row in rows if assign_fold(row[0], 10)]
    actual = sorted(queries.language_model_scores(spark, corpus_dir).collect())
    assert [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in actual
    ] == reference_unigram_scores(train_rows, rows)
    assert {row.train_tokens for row in actual} == {
        sum(len(tokens(text)) for _, text in train_rows)
    }
    held_out = [row for row in actual if row.held_out]
    assert len(held_out) == len(rows) - len(train_rows)
    assert sum(row.score - row.base_score for row in held_out) > 0.2 * sum(
        row.n_tokens for row in held_out
    )
