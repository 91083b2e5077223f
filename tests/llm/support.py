"""Synthetic documents and helpers for the corpus operator tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from bidwright.llm.sparse_join import BROADCAST_ENTRIES_KEY
from bidwright.llm.tables import CORPUS_TABLES
from bidwright.sources.tables import small_table

SYLLABLES = [consonant + vowel for consonant in "bdklmnr" for vowel in "aeio"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "\x00\x00",
    "É İ K ß 😀\u00a0x\u2028y",
]
EDGE_CASE_TEXTS += ["x" * 50_000]
# Simulate joins on a large corpus, where no key table is small enough to broadcast.
NO_BROADCAST_CONF = {BROADCAST_ENTRIES_KEY: "0"}


def prose(seed, n_words):
    """Generate lines of random synthetic words, each line ending with a period."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    return "\n".join(" ".join(words[i : i + 12]) + "." for i in range(0, n_words, 12))


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (i, text, None, None, text and len(text) or None) for i, text in zip(ids, texts)
    ]
    return small_table(spark, rows, CORPUS_TABLES["documents"])


def with_conflicting_columns(df, *col_names):
    """Add columns whose names collide with an operator's output or temporary columns."""
    return df.withColumns({name: lit("clash") for name in col_names})


def index_by_key(df, key="doc_id"):
    records = df.toArrow().to_pylist()
    records_by_key = {record[key]: record for record in records}
    assert len(records_by_key) == len(records)
    return records_by_key


def read_parquet_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df):
    assert not any(
        node in get_executed_plan(df) for node in ("Python", "Pandas", "MapInArrow")
    )
