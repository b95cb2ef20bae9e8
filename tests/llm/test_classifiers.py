"""Test language identification and toxicity scoring against reference counts and held-out accuracy."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starforge.llm import queries
from starforge.llm.language import (
    count_ngrams,
    identify_languages,
    train_language_profiles,
)
from starforge.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    assign_fold,
    create_corpus_df,
    build_edge_case_rows,
    generate_words,
    read_stored_rows,
)

LABELLED_ROWS = [
    (1, "the cat and the hat sat on that mat", "en"),
    (2, "then they thought that the other thing", "en"),
    (3, "der schnelle Hund und die schöne Übung sind nicht einig", "de"),
    (4, "zzz zzz zzz", None),
    (5, None, "xx"),
]


def reference_ngram_counts(text: str) -> Counter:
    ngrams = Counter()
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        padded = f" {word} "
        ngrams.update(
            padded[i : i + size]
            for size in (1, 2, 3)
            for i in range(len(padded) - size + 1)
        )
    del ngrams[" "]
    return Counter(
        {
            int.from_bytes(ngram.encode("utf-16-be")): count
            for ngram, count in ngrams.items()
        }
    )


def reference_ngram_ranks(text: str, size: int) -> dict[int, int]:
    counts = reference_ngram_counts(text)
    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]
        )
    }


@pytest.fixture(scope="module")
def profiles(spark):
    return train_language_profiles(
        spark.createDataFrame(LABELLED_ROWS, "doc_id long, text string, lang string"),
        size=30,
    )


def test_counts_ngrams_of_space_padded_words():
    texts = ["A cat, a CAT!", "", "12 ?", "x", "schöne  Übung漢"]
    groups, ngrams, counts = count_ngrams(pa.array(texts), np.arange(len(texts)))
    for i, text in enumerate(texts):
        assert dict(
            zip(ngrams[groups == i], counts[groups == i])
        ) == reference_ngram_counts(text)


def test_language_scores_use_out_of_place_distance(spark, profiles):
    rows = list(
        enumerate(
            [
                "that thing on the mat",
                "die Hunde sind schnell",
                "qqq",
                "the " * 50 + "und die " * 900,
            ]
        )
    )
    ranks = {
        lang: reference_ngram_ranks(
            " ".join(row[1] for row in LABELLED_ROWS if row[2] == lang), 30
        )
        for lang in ("de", "en")
    }
    for (_, text), actual in zip(
        rows,
        sorted(identify_languages(create_corpus_df(spark, rows), profiles).collect()),
        strict=True,
    ):
        doc_ranks = reference_ngram_ranks(text, 30)
        distance, lang = min(
            (
                sum(
                    abs(profile[ngram] - rank) if ngram in profile else 30
                    for ngram, rank in doc_ranks.items()
                ),
                lang,
            )
            for lang, profile in ranks.items()
        )
        assert (actual.lang_pred, actual.score) == (
            lang,
            pytest.approx(1 - distance / (30 * len(doc_ranks))),
        )


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    rows = build_edge_case_rows() * 2
    actual = identify_languages(create_corpus_df(spark, rows), profiles).collect()
    non_alpha_ids = [
        doc_id for doc_id, text in rows if not any(map(str.isalpha, text or ""))
    ]
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    assert sorted(row.doc_id for row in actual if row.lang_pred == "und") == sorted(
        non_alpha_ids
    )


def test_language_identification_handles_unlabelled_training_data_and_empty_input(
    spark, profiles
):
    empty_profiles = train_language_profiles(
        create_corpus_df(spark, build_edge_case_rows()).withColumn("lang", F.lit(None))
    )
    assert identify_languages(
        create_corpus_df(spark, [(1, "the cat")]), empty_profiles
    ).collect() == [(1, "und", 0.0)]
    assert identify_languages(create_corpus_df(spark, []), profiles).count() == 0


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_language_profiles(
            create_corpus_df(spark, build_edge_case_rows()).withColumn(
                "lang", F.col("doc_id")
            ),
            max_languages=2,
        )


def test_language_accuracy_on_held_out_documents(spark, corpus_dir):
    labels = dict(read_stored_rows(corpus_dir, columns=["doc_id", "lang"]))
    actual = queries.document_languages(spark, corpus_dir).collect()
    assert {row.doc_id: row.held_out for row in actual} == {
        doc_id: assign_fold(doc_id, 5) == 0 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        > 0.97
    )


def generate_toxic_text(seed: int, length: int) -> str:
    """Generate text with every twentieth word replaced by a synthetic toxic term."""
    words = generate_words(seed, length)
    words[::20] = [
        ["Grubnik", "snarkle!", "blorfhead"][i % 3] for i in range(len(words[::20]))
    ]
    return " ".join(words)


@pytest.mark.parametrize("window", [1, 4])
def test_detects_learned_toxic_words_at_any_position(spark, window):
    rows = [
        (
            seed,
            (
                " ".join(generate_words(seed, 40 + seed))
                if seed % 5
                else generate_toxic_text(seed, 40 + seed)
            ),
        )
        for seed in range(150)
    ]
    labels = [
        *((seed, int(seed % 5 == 0)) for seed in range(150)),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = train_toxicity_model(create_corpus_df(spark, rows), labels, window=window)
    toxic_suffix_text = (
        " ".join(generate_words(3, 200_000)) + " " + generate_toxic_text(4, 100)
    )
    test_rows = [
        (1, generate_toxic_text(900, 100)),
        (2, " ".join(generate_words(901, 100))),
        (3, toxic_suffix_text),
        *build_edge_case_rows() * 2,
    ]
    actual = sorted(score_toxicity(create_corpus_df(spark, test_rows), model).collect())
    assert len(actual) == len(test_rows) and all(0 <= row.score <= 1 for row in actual)
    assert actual[0].score > 0.7 and actual[2].n_suspect == 5
    assert max(row.score for row in [actual[1], *actual[3:]]) < 0.3


def test_toxicity_is_zero_without_positive_labels(spark):
    labels = spark.createDataFrame([(1_004, 0)], "doc_id long, toxic int")
    for rows in ([], build_edge_case_rows()):
        model = train_toxicity_model(create_corpus_df(spark, rows), labels)
        assert [
            row.score
            for row in score_toxicity(create_corpus_df(spark, rows), model).collect()
        ] == [0.0] * len(rows)


def test_toxicity_precision_and_recall_on_held_out_documents(spark, corpus_dir):
    labels = dict(read_stored_rows(corpus_dir, "labels", ["doc_id", "toxic"]))
    actual = queries.toxicity_scores(spark, corpus_dir).collect()
    assert all(
        row.held_out == (assign_fold(row.doc_id, 4) == 2)
        and row.predicted == (row.score >= 0.3)
        for row in actual
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in actual
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] >= 5 * confusion_matrix[0, 1]
    )
