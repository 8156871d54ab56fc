"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import duckdb
import pyarrow as pa

from footfall.runtime import create_local_dataframe

_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER)


def prose(seed, word_count):
    """Generate random words whose n-grams are unlikely to occur with another seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(2, 11)))
        for _ in range(word_count)
    ]


def text(*word_lists):
    return " ".join(word for words in word_lists for word in words)


def make_documents(spark, texts):
    return create_local_dataframe(spark, enumerate(texts), "doc_id long, text string")


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def run_sql(statement, folder):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    return pa.table(connection.sql(statement))
