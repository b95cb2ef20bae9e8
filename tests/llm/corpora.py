"""Small synthetic corpora for tests."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

Rows = list[tuple[int | None, str | None]]

# Edge cases for splitting and tokenising: unusual whitespace, combining marks, special tokens and long words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  words  ",
    "it's  Mr. O'Neil's, isn't it?\n\nNo.\r\n 3.14, 1,000 ... ,,",
    "café è ß no break     　  \n\u0085 x \x1c \x1f y\x00z",
    "é ́a ΟΔΟΣ İstanbul ﬁn 漢字 かな 한글 ไทย 😀 𝒳 ▁ ▁mark▁ ",
    "<|endoftext|> a<|endoftext|>b <|startoftext|>. <s> </s><unk>",
    "x" * 5_000 + " fifteen_bytes_1 fifteen_bytes_2 sixteen__bytes_1 sixteen__bytes_2",
    "again " * 3_000,
    "1234 5678 -- !!",
]


def generate_words(seed: int, length: int, vocabulary: int = 5_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(length)]


def replace_random_words(words: list[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of `words` with `num_edits` randomly chosen words replaced by unique ones."""
    edited_words = list(words)
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        edited_words[index] = f"edit{seed}at{index}"
    return edited_words


def build_edge_case_rows(first_id: int = 1_000) -> Rows:
    return list(enumerate(EDGE_CASE_TEXTS, first_id))


def create_corpus_df(spark, rows: Rows, num_partitions: int = 3):
    """Build a DataFrame from `rows`, adding a null-ID row and columns whose names collide with operator columns."""
    ids, texts = zip(*rows, (None, "a row without an id")) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    colliding_names = [
        "score",
        "start",
        "count",
        "n_tokens",
        "n_words",
        "digest",
        "block",
        "kept",
        "variant",
        "toxic",
    ]
    extra_columns = (f"'extra' AS {name}" for name in colliding_names)
    return (
        spark.createDataFrame(table)
        .selectExpr("*", *extra_columns)
        .repartition(num_partitions)
    )


def read_stored_rows(
    data_dir: str, table_name: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    arrow_table = pq.read_table(
        os.path.join(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def compute_ids_crc32(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds
