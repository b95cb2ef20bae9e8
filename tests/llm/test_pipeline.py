"""Test the corpus pipeline stages individually and in sequence."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starforge.sources.scratch import materialize
from tests.llm.corpora import (
    replace_random_words,
    create_corpus_df,
    generate_words,
    read_stored_rows,
)

FILTER_STAGES = [stage for _, stage in corpus_pipeline.STAGES[:-1]]


def test_each_stage_filters_expected_rows_and_preserves_columns(spark, sample_dir):
    original, (_, benchmark_text) = (
        generate_words(1, 200),
        read_stored_rows(sample_dir, "benchmark", ["item_id", "text"])[0],
    )
    rows = [
        (1, " ".join(original)),
        *[(2, " ".join(generate_words(2, 90)))] * 2,
        (3, " ".join(generate_words(3, 300_000))),
    ]
    rows += [
        (10, None),
        (11, ""),
        (12, "12 + 34"),
        (13, "漢字"),
        (20, "\n".join(original)),
    ]
    rows += [
        (30, " ".join(replace_random_words(original, 1, 2))),
        (40, f"{' '.join(generate_words(4, 50))} {benchmark_text}"),
    ]
    lang = F.when(F.col("doc_id") < 3, "xx")
    docs_df = create_corpus_df(spark, rows).withColumns(
        {"lang": lang, "row": F.lit(7), "_rank": F.lit(8)}
    )
    expected_ids_by_stage = [
        [1, 2, 2, 3, 20, 30, 40],
        [1, 2, 3, 30, 40],
        [1, 2, 3, 40],
        [1, 2, 3],
    ]
    for stage, expected in zip(FILTER_STAGES, expected_ids_by_stage, strict=True):
        filtered_df = materialize(stage(spark, docs_df, sample_dir), "stage")
        assert filtered_df.columns == docs_df.columns and set(
            filtered_df.collect()
        ) <= set(docs_df.collect())
        assert sorted(row.doc_id for row in filtered_df.collect()) == expected
        docs_df = filtered_df
    packed_df = corpus_pipeline.packing(spark, docs_df, sample_dir)
    assert {row[0] for row in packed_df.select(F.explode("doc_ids")).collect()} == {
        1,
        2,
        3,
    }


@pytest.mark.parametrize(
    ("stage", "expected"),
    [*zip(FILTER_STAGES, [[1, 2, 3, 3], [1, 3], [1, 2, 3], [1, 2, 3, 3]])],
)
def test_each_filter_handles_unlabelled_empty_and_duplicate_rows(
    spark, sample_dir, stage, expected
):
    docs_df = create_corpus_df(
        spark, [(1, None), (2, ""), (3, "twice"), (3, "twice")]
    ).withColumn("lang", F.lit(None).cast("string"))
    assert (
        sorted(row.doc_id for row in stage(spark, docs_df, sample_dir).collect())
        == expected
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
