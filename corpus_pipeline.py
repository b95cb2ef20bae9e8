"""Build packed training sequences from a directory containing `documents` and `benchmark` tables.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_DIR OUTPUT_DIR

Each stage is materialized as Parquet and read back by the next, so losing an executor only reruns its own tasks.
See `starforge.llm.stages` for how the filters handle nulls, ties and duplicate rows. The filters pass extra
columns through, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import start_session
from starforge.llm import stages
from starforge.llm.corpus import read_table
from starforge.llm.packing import pack_documents
from starforge.llm.queries import PACKING_TOKENIZER
from starforge.llm.tasks import materialize_step
from starforge.llm.tokenizing import tokenizer_path
from starforge.sources.scratch import release_scratch


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not in one of the corpus languages."""
    return stages.filter_known_languages(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, keeping the first document of each group."""
    return stages.remove_exact_duplicates(docs)


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the first document of each cluster."""
    return stages.remove_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return stages.remove_contaminated_documents(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 2,048 token ids, each with its source `doc_ids`."""
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER)).withColumn(
        "doc_ids", F.col("pieces.doc_id")
    )


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("jaccard_join", jaccard_join),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on `documents` and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_step(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument("corpus_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    try:
        run(start_session(), args.corpus_dir).write.parquet(args.output_dir)
    finally:
        release_scratch()


if __name__ == "__main__":
    main()
