"""All addresses, numbers and names here are synthetic test data."""

import hashlib
import random
import re

from bidwright.llm.bootstrapping import BootstrapSettings
from bidwright.llm.personal_data import (
    find_personal_data,
    extract_mention_contexts,
    redact_personal_data,
)
from bidwright.llm.queries import personal_data_spans
from tests.llm.support import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    index_by_key,
    documents,
    prose,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import settings

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(value):
    return [int(c) for c in value if c.isdigit()]


def passes_luhn(value):
    checksum_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    )
    return 12 <= len(extract_digits(value)) <= 19 and sum(checksum_terms) % 10 == 0


PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PII_FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_detected_identifiers(df):
    return {
        row.text[span.start : span.end]
        for row in df.collect()
        for span in row.spans
        if span.kind == "identifier"
    }


def test_known_formats_match_reference_on_random_texts(spark):
    fragments = [
        "a",
        "é😀",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        "1",
        "00",
        "256",
        "x@y.z",
        "\n",
    ]
    fragments += [CARD_NUMBER, "10.0.0.1", "+1 (555) 010-0000", "000000"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    results_by_id = index_by_key(find_personal_data(documents(spark, texts)))
    for i, text in enumerate(texts):
        spans = [(s["kind"], s["start"], s["end"]) for s in results_by_id[i]["spans"]]
        assert [
            span for span in spans if span[0] in PII_FORMATS
        ] == reference_pii_spans(text), text


def test_query_matches_reference_spans(spark, medium_dir):
    results_by_id = index_by_key(personal_data_spans(spark, medium_dir))
    for doc in read_parquet_rows(medium_dir, "documents"):
        row, spans = results_by_id[doc["doc_id"]], reference_pii_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{pii_type}"] == sum(s[0] == pii_type for s in spans)
            for pii_type in PII_FORMATS
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
    assert all(
        any(row[f"n_{pii_type}"] for row in results_by_id.values())
        for pii_type in PII_FORMATS
    )


def test_bootstrapping_learns_new_patterns_from_earlier_matches(spark):
    handles = [f"user_{i}x{i}" for i in range(20)]
    texts = [f"Reach me at p{i}@example.org" for i in range(200)]
    texts += [f"Reach me at {handle}." for handle in [*handles, "555 0100 99"]]
    texts += [f"Login: {handle}" for handle in [*handles, "zoe_1987"]]
    texts += [f"Part number AB-{i}0000" for i in range(30)] + [
        "Part number 10.0.0.1"
    ] * 500
    docs_df = documents(spark, texts)
    single_pass_df = find_personal_data(docs_df, settings=BootstrapSettings(passes=1))
    assert collect_detected_identifiers(single_pass_df) == {*handles, "555 0100 99"}
    assert collect_detected_identifiers(find_personal_data(docs_df)) == {
        *handles,
        "555 0100 99",
        "zoe_1987",
    }
    with settings(spark, NO_BROADCAST_CONF):
        assert collect_detected_identifiers(find_personal_data(docs_df)) == {
            *handles,
            "555 0100 99",
            "zoe_1987",
        }
    assert_no_python_udfs(single_pass_df)
    assert_no_python_udfs(extract_mention_contexts(docs_df))


def test_redaction_handles_edge_cases(spark):
    filler = prose(1, 300).replace("a", "😀")
    cases = {text: text for text in EDGE_CASE_TEXTS} | {
        f"a@b.test {filler}{CARD_NUMBER}, 10.0.0.1": f"[EMAIL] {filler}[CARD], [IP]",
        "call +378282246310005 or 1.2.3.4@b.test!": "call [PHONE] or [EMAIL]!",
        "é a@b.test " * 5000: "é [EMAIL] " * 5000,
        "1" * 100_000
        + " "
        + "a" * 100_000
        + "@": "1" * 100_000
        + " "
        + "a" * 100_000
        + "@",
    }
    docs_df = documents(spark, [*cases, *cases], [None] * 2 * len(cases))
    docs_df = with_conflicting_columns(
        docs_df, "spans", "digest", "pattern"
    ).selectExpr("*", "text AS before")
    redacted_df = redact_personal_data(docs_df, length="n_chars")
    rows = redacted_df.collect()
    assert redacted_df.dtypes == docs_df.dtypes and len(rows) == 2 * len(cases)
    for row in rows:
        assert row.text == cases[row.before] and row.spans == "clash"
        assert row.n_chars == (len(row.text or "") or None)


def test_empty_table(spark):
    assert redact_personal_data(documents(spark, [])).collect() == []
