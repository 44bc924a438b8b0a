import random
from itertools import combinations

from pyspark.sql.functions import col

from fleetlife.llm import jobs, jobs_sql
from fleetlife.llm.url_rules import (
    MinedRule,
    MiningConfig,
    classify_urls,
    mine_rules,
    extract_tokens,
)
from tests.helpers import assert_matches_sql, rows


def make_labelled_urls(spark, seed, n):
    """Generate synthetic URLs with one blocked host, one token pair blocked only in combination, and label noise."""
    rng, records = random.Random(seed), []
    for i in range(n):
        host = rng.choice(["free", "news", "shop", "wiki", "pills"])
        segment = rng.choice(["casino", "home", "sport"])
        blocked = (host == "pills" or (host, segment) == ("free", "casino")) != (
            rng.random() < 0.03
        )
        records.append(
            (i, f"https://{host}.test/{segment}/{i}?{rng.choice('abc')}=1", blocked)
        )
    return spark.createDataFrame(records, "page_id long, url string, blocked boolean")


def brute_force_rules(labelled_df):
    examples = [
        (set(tokens), blocked)
        for tokens, blocked in rows(labelled_df, extract_tokens(col("url")), "blocked")
    ]
    vocabulary = set().union(*(tokens for tokens, _ in examples))
    expected = {}
    for itemset in (
        frozenset(c) for size in (1, 2, 3) for c in combinations(vocabulary, size)
    ):
        labels = [blocked for tokens, blocked in examples if itemset <= tokens]
        if (
            sum(labels) >= 5
            and sum(labels) / len(labels) >= 0.8
            and not any(existing < itemset for existing in expected)
        ):
            expected[itemset] = (sum(labels), sum(labels) / len(labels))
    return expected


def index_rules_by_tokens(rules):
    return {frozenset(rule.tokens): (rule.support, rule.confidence) for rule in rules}


def test_mined_rules_match_brute_force_and_generalize_to_holdout(spark):
    train_df = make_labelled_urls(spark, 1, 800)
    holdout_df = make_labelled_urls(spark, 2, 400)
    rules = mine_rules(
        train_df.union(train_df).union(
            spark.createDataFrame([(0, None, True)], train_df.schema)
        ),
        MiningConfig(),
    )

    expected = brute_force_rules(train_df)
    assert index_rules_by_tokens(rules) == expected
    assert set(expected) == {
        frozenset({"host:pills"}),
        frozenset({"host:free", "path:casino"}),
    }

    classified_df = classify_urls(holdout_df, [], rules).join(holdout_df, "page_id")
    assert classified_df.filter("(verdict = 'block') = blocked").count() >= 0.94 * 400


def test_finds_rules_among_least_predictive_tokens_of_long_urls(spark):
    rng, records = random.Random(3), []
    for i in range(400):
        words = rng.sample("abcdefghijklmnopqrst", rng.choice([2, 12]))
        records.append(
            (
                f"https://site.test/{'/'.join(words)}/{i}",
                {"a", "b", "c"} <= set(words) or rng.random() < 0.5,
            )
        )
    labelled_df = spark.createDataFrame(records, "url string, blocked boolean")
    expected = brute_force_rules(labelled_df)
    assert {len(tokens) for tokens in expected} >= {3}
    for config in (MiningConfig(), MiningConfig(max_tokens=2)):
        rules = mine_rules(labelled_df, config)
        assert index_rules_by_tokens(rules) == expected and len(rules) == len(expected)


def test_hundreds_of_cooccurring_tokens_produce_no_rules(spark):
    path = "/".join(map("".join, combinations("abcdefghijklmnopqrstuvwxy", 2)))
    records = [
        (f"https://{'bad' if i % 2 else 'good'}.test/{path}/{i}", i % 2 == 1)
        for i in range(10)
    ]
    assert mine_rules(
        spark.createDataFrame(records, "url string, blocked boolean")
    ) == [MinedRule(("host:bad",), 5, 1.0)]


def test_listed_rules_match_sql(spark, data_dir):
    classified_df = jobs.filter_urls(spark, data_dir).select(
        "page_id", "host", "path", "rule"
    )
    assert_matches_sql(classified_df, data_dir, jobs_sql.LISTED_URL_RULES)


def test_classifies_edge_case_urls_and_preserves_duplicate_rows(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        (
            "x://WWW.Example.COM/en/spam?q=/a#b",
            "www.example.com",
            "/en/spam",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.example.com/en/1",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("://net/es/://b\nc", "net", "/es/://b\nc", "net/es/", "block"),
        ("http://É.net:80/fr/", "É.net:80", "/fr/", None, "allow"),
        (
            "http://a.org/EN/spam/" + "x/" * 5000,
            "a.org",
            "/EN/spam/" + "x/" * 5000,
            None,
            "block",
        ),
    ] * 2
    pages_df = spark.createDataFrame(
        [(None, case[0], "clash") for case in cases],
        "page_id long, url string, host string",
    )
    classified_df = classify_urls(
        pages_df, jobs.LISTED_RULES, [MinedRule(("path:spam",), 9, 1.0)]
    )
    assert sorted(
        rows(classified_df, "host", "path", "rule", "verdict"), key=str
    ) == sorted((c[1:] for c in cases), key=str)


def test_empty_input_produces_no_rules(spark):
    empty_df = make_labelled_urls(spark, 0, 0)
    assert (
        mine_rules(empty_df) == []
        and classify_urls(empty_df, jobs.LISTED_RULES, []).count() == 0
    )
