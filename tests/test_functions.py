"""Tests for column expressions using hand-written cases. Malformed values are synthetic."""

import datetime

import pytest
from pyspark.sql.functions import col, transform

from bidwright.functions import fields, parsing, tokens
from bidwright.sources.tables import small_table

PARSING_CASES = {
    parsing.parse_id: {
        "Purchase_17": 17,
        "x_007_2": 7,
        "_5": 5,
        "P_" + "9" * 18: int("9" * 18),
        **dict.fromkeys(
            ["P_" + "1" * 19, "P-5", "P_5x", "P__5", "P_ 5", "P_5\n", "P_+5", "5", ""]
        ),
    },
    parsing.parse_date: {
        "2020-02-29": datetime.date(2020, 2, 29),
        "2021-03-15 10:00:00": datetime.date(2021, 3, 15),
        **dict.fromkeys(
            ["2021-02-29", "2021-13-01", "15.03.2021", "2021-3-15", "0000-01-01", ""]
        ),
    },
    parsing.parse_flag: {"t": 1, "f": 0, "T": None, "true": None},
    parsing.parse_integer: {
        "007": 7,
        "999999999": 999999999,
        "1234567890": None,
        "-1": None,
    },
    parsing.parse_decimal: {
        "3.": 3.0,
        "-.5E+1": -5.0,
        "1e-999": 0.0,
        **dict.fromkeys(
            ["1,5", ".", "1e", "1e999", "NaN", "Infinity", "1d", "0x10", " 1", "1\n"]
        ),
    },
    parsing.parse_vector: {
        "[ 0.1 -2.5e-03\n 3. ]": [0.1, -0.0025, 3.0],
        "[]": [],
        **dict.fromkeys(
            ["[1, 2]", "[1 ... 2]", "[nan]", "[1 2", " [1]", "[1]\n", "[1-2]", ""]
        ),
    },
    parsing.parse_id_list: {
        "[12, 7]": [12, 7],
        "[,012\n7 ,]": [12, 7],
        "[]": [],
        **dict.fromkeys(["[1, nan]", "[1", "[-1]", "[1.0]", "[" + "1" * 19 + "]", ""]),
    },
    tokens.words: {
        "Привет, МИР-2 a_b": ["привет", "мир", "2", "a_b"],
        "сто́л": ["сто", "л"],
    },
    tokens.terms: {
        "Привет мир a big": ["привет", "мир", "big"],
        "Улан-Удэ я": ["улан", "удэ"],
    },
}


def evaluate(spark, function, texts):
    df = small_table(spark, [(text,) for text in texts], {"text": "string"})
    return dict(df.select("text", function(col("text"))).collect())


def three_fields(record):
    return transform(fields.split_fields(record, 3), fields.unquote)


@pytest.mark.parametrize(
    "function", PARSING_CASES, ids=lambda function: function.__name__
)
def test_expression_returns_expected_values(spark, function):
    expected = PARSING_CASES[function] | {None: None}
    assert evaluate(spark, function, expected) == expected


def test_split_fields_enforces_strict_quoting(spark):
    expected = {
        "a; b ;": ["a", " b ", None],
        '"a;b";"c""d";""': ["a;b", 'c"d', None],
        'a"b;"x\ny";""""': ['a"b', "x\ny", '"'],
        **dict.fromkeys(['"a"b;c;d', 'a;b;"c', '"a;b;c', "a;b", "a;b;c;d", ""]),
    }
    assert evaluate(spark, three_fields, expected) == expected


def test_long_fields_are_parsed_without_truncation(spark):
    ids = list(range(200_000))
    assert evaluate(spark, parsing.parse_id_list, [str(ids)]) == {str(ids): ids}
    record = 'a;"' + 'x""' * 200_000 + '";c'
    assert evaluate(spark, three_fields, [record]) == {
        record: ["a", 'x"' * 200_000, "c"]
    }
