"""Queries that run each operator on a corpus's full `documents` table and reduce large outputs to checksums."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.corpus import in_fold, read_table
from starforge.llm.decontamination import find_contamination
from starforge.llm.exact_dedup import deduplicate
from starforge.llm.jaccard_join import near_duplicate_components
from starforge.llm.language import identify_languages, train_language_profiles
from starforge.llm.lm_scoring import score_texts, train_language_model
from starforge.llm.packing import pack_documents
from starforge.llm.substring_dedup import remove_repeated_passages
from starforge.llm.token_counts import count_tokens
from starforge.llm.token_files import read_token_files, write_token_files
from starforge.llm.tokenizing import tokenizer_path
from starforge.llm.toxicity import score_toxicity, train_toxicity_model
from starforge.sources.scratch import scratch_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
FILE_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
TOXICITY_THRESHOLD = 0.3


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return one row per piece with a checksum of its token ids."""
    sequences = pack_documents(
        read_table(spark, corpus_dir, "documents"), tokenizer_path(PACKING_TOKENIZER)
    )
    token_ids = F.substring(
        "ids", (4 * F.col("offset") + 1).cast("int"), (4 * F.col("length")).cast("int")
    )
    return sequences.select("sequence_id", "ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(token_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained with a 20% holdout."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(0, of=5)
    predictions = identify_languages(
        docs, train_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_file_contents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write token ids to Arrow files, then read back each document's offset, token count and checksum."""
    output_dir = scratch_path(spark, "token-files")
    write_token_files(
        read_table(spark, corpus_dir, "documents"),
        tokenizer_path(FILE_TOKENIZER),
        output_dir,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def passage_removals(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove 20-word windows that occur earlier in the corpus, and hash each document's remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, corpus_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def document_token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a 4,096-token context window."""
    counts = count_tokens(
        read_table(spark, corpus_dir, "documents"), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def exact_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the first document with the same text after whitespace normalization."""
    groups = deduplicate(read_table(spark, corpus_dir, "documents"))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document using a language model trained with a 10% holdout."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(0, of=10)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def benchmark_overlaps(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words in each document that overlap the `benchmark` table, and hash the list of matched items."""
    overlaps = find_contamination(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group documents into connected components using a Jaccard threshold of 0.75 on five-word shingles."""
    components = near_duplicate_components(read_table(spark, corpus_dir, "documents"))
    return components.select("doc_id", "n_shingles", "component_id")


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained on `labels` with a 25% holdout."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(2, of=4)
    model = train_toxicity_model(
        docs, read_table(spark, corpus_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )
