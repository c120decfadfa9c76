import random

import pytest
from pyspark.sql.functions import xxhash64

from roofatlas.llm import url_filter
from roofatlas.llm.queries import URL_RULES
from roofatlas.llm.url_filter import (
    RuleIndex,
    build_rule_index,
    apply_url_rules,
    open_rule_index,
)
from tests.helpers import assert_same_rows, spark_only_uri

# All hostnames are fictitious.
RULES = [
    *URL_RULES,
    ("A.example.org", None, "block"),
    ("b.org", "/x", "allow"),
    ("b.org", "/x", "block"),
    ("org", "/xyz", "allow"),
    ("é.org", "/😀", "block"),
]
INVALID_RULES = [
    (None, "/", "block"),
    ("", "", "block"),
    ("org", "/", None),
    ("org", "x", "block"),
]
URLS = [
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "x://com",
        "http://com/",
        "HTTP://WWW.Example.COM/en/a?b#c",
    ),
    *(
        "http://a.www.example.com/en/",
        "http://awww.example.com/en/",
        "http://example.com/EN/",
        "http://example.com/en",
    ),
    *(
        "http://example.com:80/en/",
        "http://me@example.com/en/",
        "http://example.com?/en/",
        "http://x.net#/es/",
    ),
    *(
        "http://x.net/es/",
        "http://x.net/es/",
        "http://xnet/es/",
        "http://x.net./es/",
        "a?u=b://c.net/fr/://d",
    ),
    *(
        "http://a.example.org",
        "http://b.org/xyz",
        "http://É.org/😀",
        "http://é.org/😀\n",
        "http://.com/",
    ),
    f"http://{'a.' * 20_000}net/fr/{'b' * 50_000}",
]


def expected_verdict(url, rules):
    host_and_path = url.partition("://")[2].split("?")[0].split("#")[0] if url else ""
    host = host_and_path.split("/")[0]
    host, path = host.encode().lower().decode(), host_and_path[len(host) :]
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in (
            (domain.encode().lower().decode(), path or "", v)
            for domain, path, v in rules
        )
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def assert_matches_brute_force(
    spark, index_dir, rules, urls, invalid_rules=(), **options
):
    rules_df = spark.createDataFrame(
        [*rules, *invalid_rules], "host string, path string, verdict string"
    )
    assert build_rule_index(rules_df, index_dir, **options) == open_rule_index(
        spark, index_dir
    )
    pages_df = spark.createDataFrame(
        [(url, 1, 2, 3) for url in urls],
        "url string, row int, candidates int, host int",
    )
    expected = [(url, 1, 2, *expected_verdict(url, rules)) for url in urls]
    assert_same_rows(
        apply_url_rules(pages_df, open_rule_index(spark, index_dir)), expected
    )


def test_edge_case_urls_and_rules(spark, tmp_path):
    assert_matches_brute_force(spark, tmp_path, RULES, URLS, INVALID_RULES)


def test_index_on_spark_only_filesystem(spark, tmp_path):
    index_uri = spark_only_uri(spark, tmp_path)
    assert_matches_brute_force(spark, index_uri, [], URLS)
    assert_matches_brute_force(
        spark, index_uri, RULES, URLS, INVALID_RULES, rules_per_shard=1
    )


def test_sharded_index_copied_to_executors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(RuleIndex, "is_mounted", False)
    rng = random.Random(0)

    def join_random_segments(separator):
        return separator.join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))

    rules = [
        (
            join_random_segments("."),
            f"/{join_random_segments('/')}",
            rng.choice(["allow", "block"]),
        )
        for _ in range(300)
    ]
    urls = [
        f"http://{join_random_segments('.')}/{join_random_segments('/')}"
        for _ in range(500)
    ]
    assert_matches_brute_force(spark, tmp_path, rules, urls, rules_per_shard=70)


def test_resolves_hash_collisions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter, "_digest", lambda rule: xxhash64(rule) % 2)
    assert_matches_brute_force(spark, tmp_path, RULES, URLS, rules_per_shard=2)


@pytest.mark.parametrize(
    "rules, urls", [([], URLS), (RULES, [])], ids=["no rules", "no pages"]
)
def test_empty_tables(spark, tmp_path, rules, urls):
    assert_matches_brute_force(spark, tmp_path, rules, urls)
