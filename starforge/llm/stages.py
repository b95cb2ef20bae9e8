"""Pipeline stages that filter documents on an operator's result and preserve all input columns.

Filters join on `doc_id`, so rows with a null id are dropped and rows sharing an id get the same filter decision.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.decontamination import find_contamination
from starforge.llm.exact_dedup import deduplicate
from starforge.llm.jaccard_join import near_duplicate_components
from starforge.llm.language import identify_languages, train_language_profiles
from starforge.llm.tasks import materialize_step
from starforge.operators.lookups import lookup_join
from starforge.operators.ordering import top_per_group


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join on rejected ids, materialized first so Spark knows their size and can try to avoid shuffling texts."""
    rejected = materialize_step(rejected.select("doc_id").distinct(), "rejected")
    keyed_docs = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.struct("*").alias("row")
    )
    return lookup_join(keyed_docs, rejected, "doc_id", "left_anti").select("row.*")


def _select_one_row_per_id(docs: DataFrame, keep_ids: DataFrame) -> DataFrame:
    """Return one row per `doc_id` in `keep_ids`, choosing the row whose text sorts first."""
    matched_docs = docs.select("doc_id", F.struct("*").alias("row")).join(
        keep_ids.select("doc_id"), "doc_id", "left_semi"
    )
    return top_per_group(
        matched_docs, ["doc_id"], [F.col("row.text").asc_nulls_last()], 1
    ).select("row.*")


def filter_known_languages(docs: DataFrame) -> DataFrame:
    """Drop documents that have no letters or share no n-gram with any language profile trained on `lang`.

    If no document has a `lang` label, no profiles can be trained and language filtering is skipped.
    """
    profiles = train_language_profiles(docs)
    if not profiles.languages:
        return docs.filter(F.col("doc_id").isNotNull())
    return _exclude_rejected(
        docs, identify_languages(docs, profiles).filter(F.col("score") == 0)
    )


def remove_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by text, keeping a single row with the lowest `doc_id` in each group."""
    return _select_one_row_per_id(docs, deduplicate(docs).filter("kept"))


def remove_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep a single row with the lowest `doc_id` in each near-duplicate cluster.

    Texts with no words never match as near-duplicates and are all retained.
    """
    return _select_one_row_per_id(
        docs,
        near_duplicate_components(docs).filter(
            F.col("doc_id") == F.col("component_id")
        ),
    )


def remove_contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that share a word n-gram with any benchmark item. Empty texts are retained."""
    return _exclude_rejected(
        docs, find_contamination(docs, benchmark).filter(F.size("hit_words") > 0)
    )
