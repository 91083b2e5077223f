"""Small input tables with malformed values and skewed keys.

Every row here, including the deliberately corrupted text, is synthetic test data.
"""

import datetime
import random

import pyarrow as pa
import pyarrow.parquet as pq

from bidwright.sources.schemas import TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
NAN, INFINITY = float("nan"), float("inf")

# Purchases in isolated regions, whose only bidder falls back to all held-out purchases.
ISOLATED_PURCHASE_IDS = range(201, 206)

WORD_FORMS = [
    ("бумага", "бумага", "NOUN"),
    ("бумаги", "бумага", "NOUN"),
    ("белой", "белый", "ADJ"),
    ("столы", "стол", "NOUN"),
    ("ёлки", "ёлка", "NOUN"),
    ("омска", "Омск", "PROPN"),
    ("уланудэ", "Улан-Удэ", "PROPN"),
    ("я", "я", "NOUN"),
    ("купить", "купить", "VERB"),
    ("для", "для", "ADP"),
    ("a4", "A4", "PROPN"),
    ("ручки", "ручка", "noun"),
]
EDGE_CASE_WORDS = [
    "БУМАГИ",
    "сто́лы",
    "x_1",
    "12,5",
    "QT-22",
    "бумаги\u00a0для",
    '"я";',
    "null",
    "\\",
]
MALFORMED_ID_TEMPLATES = [
    "{}-5",
    "{}_5x",
    "{}__5",
    "{}_ 5",
    "{}_5\n",
    "{}_-5",
    "{}_５",
    "{}_" + "1" * 19,
    "",
    "5",
]
EDGE_CASE_DATES = [
    "2021-02-30",
    "26.09.2022",
    "2021-1-15",
    "0000-01-01",
    " 2021-01-01",
    "",
    None,
]
EDGE_CASE_PRICES = [0.0, -5.5, NAN, INFINITY, -INFINITY, None, 1e9]
EDGE_CASE_NUMBERS = [
    "",
    "1,5",
    "+.5e1",
    "3.",
    "1e999",
    "NaN",
    " 7",
    "-7",
    "1234567890",
    "1d",
    '"8"',
    ".",
]
EDGE_CASE_CSV_FIELDS = [
    '"a;b"',
    '"a""b"',
    'a"b',
    '""',
    '"open',
    '"a"b',
    '"x\ny"',
    " a ",
    '""""',
    "a;b",
    "",
]
EDGE_CASE_LISTS = [
    "[]",
    "[ 7,,8 ,]",
    "[007 7]",
    "[1, nan]",
    "[1",
    "[1]\n",
    f"[{10**18}]",
    "",
    None,
]
EDGE_CASE_PARAMS = [
    "{}",
    None,
    "depth: 3\ndepth: 4\nDepth: 5",
    "  rate : .5e1 \nnote: a: b\n: 1\n- item\nempty:\nnothing: null",
    "big: 1e999\ntab:\t2\r\nn_estimators: 3",
]


def write_tables(output_dir, rows_by_table):
    """Write all input tables as Parquet, empty where no rows are given, and return the directory."""
    for table_name in TABLES:
        write_table(
            f"{output_dir}/{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(output_dir)


def write_table(path, table_name, rows):
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLES[table_name].items()}
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path, write_statistics=False)
