from pyspark.sql.functions import col

from bidwright.llm.bloom import BlockedBloomFilter, add_membership_flag
from bidwright.llm.url_filter import ALLOW, BLOCK, UrlRule, canonical_url, filter_urls
from bidwright.sources.tables import small_table
from tests.llm.support import assert_no_python_udfs, with_conflicting_columns
from tests.support import get_executed_plan

URL_RULES = [
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(ALLOW, "example.org", "/es/"),
    UrlRule(ALLOW, "ok.example.org", "/es/"),
]


def create_urls_df(spark, urls):
    return small_table(spark, [(url,) for url in urls], {"url": "string"})


def numbers(spark, *range_args):
    return spark.range(*range_args).select(col("id").cast("string").alias("value"))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.build(numbers(spark, 5000), "value", bits_per_value=16)
    candidates_df = bloom.probe(numbers(spark, 55_000), "value", "possible").filter(
        "possible"
    )
    assert candidates_df.filter("int(value) < 5000").count() == 5000
    assert 0 < candidates_df.count() - 5000 < 0.005 * 50_000


def test_join_removes_false_positives_from_saturated_bloom_filter(spark, as_if_huge):
    values_df = numbers(spark, 6000)
    members_df = numbers(spark, 0, 6000, 3)
    bloom = BlockedBloomFilter.build(members_df, "value", bits_per_value=2)
    assert bloom.probe(values_df, "value", "possible").filter("possible").count() > 4000
    flagged_df = add_membership_flag(
        values_df, "value", members_df.union(members_df), "member", bits_per_value=2
    )
    assert sorted(flagged_df.collect()) == sorted(
        (str(i), i % 3 == 0) for i in range(6000)
    )
    assert "ShuffledHashJoin" in get_executed_plan(flagged_df)


def test_url_canonicalization(spark):
    cases = {
        "https://me@WWW.Site.test.:443//a//B/?utm_source=x&b=2&a=1#top": "site.test/a/B?a=1&b=2",
        "http://example.com/a/index.html?ref=feed": "example.com/a",
        "http://example.com:8080": "example.com:8080",
        "http://example.com/?reference=1": "example.com?reference=1",
        "example.com/a": None,
        None: None,
    }
    assert (
        dict(
            create_urls_df(spark, cases)
            .select("url", canonical_url(col("url")))
            .collect()
        )
        == cases
    )


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    expected = {
        "http://A.Example.ORG/es/1?x#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://ok.example.org/es/1": (
            "ok.example.org",
            "/es/1",
            "ok.example.org/es/",
            ALLOW,
        ),
        "http://badexample.org/es/1": ("badexample.org", "/es/1", "org/", ALLOW),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://spam.org/x": ("spam.org", "/x", "org/", ALLOW),
        "http://spam.org?to=http://b/c": ("spam.org", "", None, ALLOW),
        "https://www.spam.test/x/#top": ("www.spam.test", "/x/", None, BLOCK),
        "https://spam.test/y": ("spam.test", "/y", None, ALLOW),
        "x://É.test/" + "p" * 100_000: ("É.test", "/" + "p" * 100_000, None, ALLOW),
        "spam.test/x": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = with_conflicting_columns(
        create_urls_df(spark, [*expected, *expected]),
        "host",
        "verdict",
        "block",
        "words",
    )
    blocklist_df = create_urls_df(
        spark, ["http://spam.test/x", "http://spam.org/x", None, "", "spam.test/y"]
    )
    result_df = filter_urls(pages_df, blocklist_df, URL_RULES)
    rows = result_df.collect()
    assert len(rows) == 2 * len(expected) and {row.words for row in rows} == {"clash"}
    assert all(
        (row.host, row.path, row.rule, row.verdict) == expected[row.url] for row in rows
    )
    assert_no_python_udfs(result_df)


def test_empty_tables(spark):
    urls_df = create_urls_df(spark, ["http://a.test/"])
    empty_df = create_urls_df(spark, [])
    assert filter_urls(empty_df, urls_df, URL_RULES).collect() == []
    assert [
        (row.rule, row.verdict) for row in filter_urls(urls_df, empty_df).collect()
    ] == [(None, ALLOW)]
