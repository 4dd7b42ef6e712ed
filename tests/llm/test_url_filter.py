import random
import re

import pytest
from pyspark.sql.functions import concat, lit

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_native_plan,
    get_physical_plan,
    with_conflicting_columns,
)
from wickline.llm import url_filter
from wickline.llm.url_filter import classify_urls

PAGE_SCHEMA = "page_id long, url string"
RULE_SCHEMA = "host string, path string, verdict string"


def get_verdicts_by_url(spark, pages, rules, **options):
    input_dfs = spark.createDataFrame(pages, PAGE_SCHEMA), spark.createDataFrame(
        rules, RULE_SCHEMA
    )
    rows = classify_urls(*input_dfs, **options).collect()
    assert len(rows) == len(pages)
    return {row.url: (row.host, row.path, row.rule, row.verdict) for row in rows}


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        ("test", "/", "block"),
        ("Shop.test", "en/", "allow"),
        ("both.example", None, "allow"),
        ("both.example", "", "block"),
        (None, "/", "block"),
        ("example", "/", None),
    ]
    long_path = "/en/" + "a/" * 100_000
    expected = {
        "https://WWW.SHOP.test/en/1?x=/y#z": (
            "www.shop.test",
            "/en/1",
            "shop.test/en/",
            "allow",
        ),
        "https://workshop.test/en/1": ("workshop.test", "/en/1", "test/", "block"),
        "https://shop.test/EN/1": ("shop.test", "/EN/1", "test/", "block"),
        "https://shop.test?to=http://b.test/": ("shop.test", "", None, "allow"),
        "x://É.both.example#/": ("É.both.example", "", "both.example", "block"),
        "https://test.example/": ("test.example", "/", None, "allow"),
        f"://shop.test{long_path}": ("shop.test", long_path, "shop.test/en/", "allow"),
        "shop.test/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(page_id, url) for url in expected for page_id in (1, 1, None)]
    assert get_verdicts_by_url(spark, pages, rules) == expected


@pytest.mark.parametrize("bits_per_rule", [0.5, 16])
def test_large_rule_set_matches_brute_force_despite_bloom_false_positives(
    spark, monkeypatch, bits_per_rule
):
    monkeypatch.setattr(url_filter, "_BROADCAST_BYTES", 0)
    rng = random.Random(1)

    def random_host_and_path(num_labels, num_segments):
        host = ".".join(rng.choices("abcdefg", k=num_labels))
        return host, "/" + "/".join(rng.choices("wxyz", k=num_segments))

    rule_keys = sorted(
        {random_host_and_path(rng.randint(2, 4), rng.randint(1, 2)) for _ in range(600)}
    )
    rules = [(host, path, rng.choice(["allow", "block"])) for host, path in rule_keys]
    urls = ["http://" + "".join(random_host_and_path(4, 3)) for _ in range(1500)]

    def classify_brute_force(url):
        host, path = re.fullmatch("http://([^/]*)(.*)", url).groups()
        matching_rules = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return (host, path, *max(matching_rules, default=(0, 0, None, "block"))[2:])

    actual = get_verdicts_by_url(
        spark,
        list(enumerate(urls)),
        rules,
        default="block",
        bits_per_rule=bits_per_rule,
    )
    assert actual == {url: classify_brute_force(url) for url in urls}


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls = spark.range(40_000).select(
        "id", concat("id", lit(".example/")).alias("rule")
    )
    candidates = url_filter._apply_bloom_filter(
        urls, urls.where("id < 3200").select("rule"), blocks=100
    )
    assert candidates.where("id < 3200").count() == 3200
    assert candidates.where("id >= 3200").count() < 100


def test_empty_inputs_conflicting_columns_and_physical_plan(spark):
    assert get_verdicts_by_url(spark, [], [("a", "/", "block")]) == {}
    assert get_verdicts_by_url(spark, [(1, "x://a/")], []) == {
        "x://a/": ("a", "/", None, "allow")
    }
    pages = spark.createDataFrame([(1, "x://a/", "old")], f"{PAGE_SCHEMA}, Host string")
    rules = spark.createDataFrame([("a", "/", "block")], RULE_SCHEMA)
    classified = classify_urls(with_conflicting_columns(pages), rules)
    assert "Host" not in classified.columns
    assert_conflicting_columns_preserved(classified)
    assert_native_plan(classified)
    assert "bit_or" in get_physical_plan(classified)
