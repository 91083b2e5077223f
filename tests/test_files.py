"""Tests for delimited file ingestion. All file contents, including malformed ones, are synthetic."""

import csv
import random
import re

import pytest
from hypothesis import settings
from hypothesis import strategies as st

from bidwright.jobs import ingest
from bidwright.plans.records import ACCEPTED_FILTER, parse_vectors
from bidwright.sources.deliveries import read_delivery, read_records
from bidwright.sources.schemas import PARTICIPATION_FIELDS, PURCHASE_FIELDS
from bidwright.sources.stored import read_published
from bidwright.sources.tables import read_table, small_table
from tests import support
from tests.support import to_sorted_tuples

HEADER = "purchase;supplier;is_winner"
SPECIAL_CHAR_TEXT = st.text(
    st.sampled_from("a;\"\\\n\r\t #,'\0\ufeff\u2028я😀"), max_size=6
)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_record_does_not_consume_adjacent_records(
    spark, tmp_path, as_if_huge, line_end
):
    records = [
        HEADER,
        'P_1;"two\nlines";1',
        'P_2;"never closed;1',
        "P_3;S_3;0",
        '"first\n\nbreak";"second ""\r\nbreak";1',
        "",
        '5";"after an inch\nmark";0',
        'P_4;"ends in a break\n";1',
        'P_4;S_4;"the last field\nis quoted"',
        "P_5;cut",
        '"P_6;S_6;1',
        *(f"P_{i};S_7;0" for i in range(40)),
    ]
    (tmp_path / "a.csv").write_bytes(
        ("\ufeff" + line_end.join(records) + line_end).encode()
    )
    (tmp_path / "b.csv").write_bytes(line_end.join(records[:2]).encode())
    actual_rows = to_sorted_tuples(read_records(spark, str(tmp_path), "suppliers"))
    assert [row[4] for row in actual_rows] == records + records[:2]
    assert [row[3] for row in actual_rows[:4]] == [1, 2, 4, 5]


def read_records_sequentially(content, n_fields):
    """Parse the content sequentially, yielding each record's starting line number and text."""
    field_pattern = r'(?:"(?:[^"]|"")*+"|(?!")(?:(?!\r\n)[^;\n])*+)'
    record_pattern = re.compile(
        rf"((?:{field_pattern};){{{n_fields - 1}}}{field_pattern}|[^\n]*?)(?:\r?\n|\Z)"
    )
    position, line_no = 0, 1
    while position < len(content):
        match = record_pattern.match(content, position)
        yield line_no, match[1]
        position = match.end()
        line_no = line_no + match[0].count("\n")


def test_record_boundaries_match_sequential_reader_on_random_files(
    spark, tmp_path, as_if_huge
):
    lines = ['"', 'a;"', '";a', 'a;a;"', '";"', 'a";"b', '"a";";b', '";";"']
    lines += ["a;a;a", '""', "", "a\r"]
    rng, expected = random.Random(1), []
    for i in range(12):
        body = "".join(
            rng.choice(["\n", "\r\n"]) + line for line in rng.choices(lines, k=150)
        )
        content = HEADER + body + ["", "\n", "\r", "\r\n"][i % 4]
        path = tmp_path / f"day={i} +%20é" / "same.csv"
        path.parent.mkdir()
        path.write_bytes(("\ufeff" * (i % 3 == 0) + content).encode())
        expected += [
            (f"{path.parent.name}/same.csv", *r)
            for r in read_records_sequentially(content, 3)
        ]
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        records_df = read_delivery(spark, str(tmp_path))
    assert to_sorted_tuples(
        records_df.select("file_name", "line_no", "line")
    ) == sorted(expected)
    assert records_df.select("line_id").distinct().count() == len(expected)


def test_ingest_folder_classifies_files_by_header(spark, tmp_path):
    source = tmp_path / "delivery"
    target = f"{tmp_path}/stored"
    source.mkdir()
    contents = {
        "bids": f"{HEADER}\r\nP_1;S_1;1\r\n\r\n",
        "commas": "purchase,supplier,is_winner\nP_1,S_1,1\n",
        "empty": "",
        "header_only": HEADER,
        "notices": ";".join(PURCHASE_FIELDS) + '\nP_1;7;;;t;5;;;;"a\r\nb"',
    }
    for file_name, content in contents.items():
        (source / file_name).write_bytes(content.encode())
    ingested_df = ingest.ingest_folder(spark, str(source), target)
    actual_df = ingested_df.select(
        "file_name", "line_no", "status", "item_descriptions", "supplier"
    )
    assert to_sorted_tuples(actual_df) == [
        ("bids", 2, "ok", None, "S_1"),
        ("bids", 3, "bad_fields", None, None),
        ("commas", 1, "bad_header", None, None),
        ("empty", 1, "bad_header", None, None),
        ("notices", 2, "ok", "a\r\nb", None),
    ]
    assert read_published(spark, f"{target}/bad_files").count() == 2


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_files_split_across_partitions_preserve_records(
    spark, medium_dir, tmp_path, end
):
    source_df = read_table(spark, medium_dir, "csv_lines").filter("kind = 'purchases'")
    source_rows = to_sorted_tuples(source_df.select("file_name", "line_no", "line"))
    for file_name, _, line in source_rows:
        with open(tmp_path / file_name, "ab") as file:
            file.write(f"{line}{end}".encode())
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        actual_rows = to_sorted_tuples(read_records(spark, str(tmp_path), "purchases"))
    assert [row[4] for row in actual_rows] == [
        line.removeprefix("\ufeff") for _, _, line in source_rows
    ]


def test_ingest_stores_accepted_rows_and_quarantines_the_rest(spark, tmp_path):
    source = tmp_path / "delivery"
    target = f"{tmp_path}/stored"
    source.mkdir()
    (source / "a.csv").write_text(f"{HEADER}\nP_1;S_1;1\nP_2;S_2;yes\nP_3\n")
    ingest.ingest_files(spark, str(source), "suppliers", target)
    published_df = read_published(spark, target)
    accepted_df = published_df.filter("verdict = 'accepted'").select(
        *PARTICIPATION_FIELDS
    )
    assert to_sorted_tuples(accepted_df) == [("P_1", "S_1", 1)]
    quarantined_df = published_df.filter("verdict = 'quarantine'")
    assert to_sorted_tuples(
        quarantined_df.select("file_name", "line_no", "line", "status")
    ) == [
        ("a.csv", 3, "P_2;S_2;yes", "bad_outcome"),
        ("a.csv", 4, "P_3", "bad_fields"),
    ]


def test_malformed_lists_are_quarantined_with_their_supplier(spark, tmp_path):
    rows = [(1, "[4, 4]"), (2, "[5, nan]"), (2, "[5, nan]"), (3, None)]
    submissions_df = small_table(
        spark, rows, {"supplier": "bigint", "purchases": "string"}
    )
    assert to_sorted_tuples(
        ingest.import_submissions(submissions_df, str(tmp_path))
    ) == [(1, 4)]
    assert to_sorted_tuples(read_published(spark, f"{tmp_path}/quarantine")) == rows[2:]
