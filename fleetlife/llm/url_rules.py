"""URL filters: a curated allowlist and blocklist of hosts and paths, and association rules mined from labelled URLs."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
    when,
)

from fleetlife.llm.corpus import Scratch

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class ListedRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a host and its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


class MinedRule(NamedTuple):
    """A blocking rule that matches URLs containing all of ``tokens``, which are ordered rarest first.

    ``support`` is the number of matching URLs labelled as blocked, and ``confidence`` is their fraction of all matches.
    """

    tokens: tuple[str, ...]
    support: int
    confidence: float


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for association rule mining.

    A rule has at most ``max_size`` tokens. It must match at least a ``min_support`` fraction and ``min_count`` of the
    blocked URLs, and reach ``min_confidence`` on the labelled URLs it matches. Regardless of the number of labels, the
    rule count is thus at most ``1 / min_support`` times the mean number of itemsets per blocked URL, so the rules can
    be broadcast.

    FP-growth enumerates itemsets of every size, so it receives only each URL's ``max_tokens`` most predictive tokens.
    An exact pass recovers the rules lost by this truncation, so ``max_tokens`` affects the cost but never the rules.
    """

    min_support: float = 0.002
    min_count: int = 5
    min_confidence: float = 0.8
    max_size: int = 3
    max_tokens: int = 8


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text after the first ``://`` up to ``/``, ``?`` or ``#``, or an empty string if absent."""
    return translate(
        _extract_url_part(url, 1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )


def extract_path(url: Column) -> Column:
    """Return the text after the host, up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def extract_tokens(url: Column) -> Column:
    """Return the distinct host, path and query tokens, prefixed by URL component. Numbers are normalised to ``0``."""

    def tokenise_part(group: int, prefix: str) -> Column:
        text = regexp_replace(lower(_extract_url_part(url, group)), "[0-9]+", "0")
        words = regexp_extract_all(text, lit(r"[\p{L}0]+"), 0)
        return transform(words, lambda word: concat(lit(prefix), word))

    return array_distinct(
        concat(
            tokenise_part(1, "host:"),
            tokenise_part(2, "path:"),
            tokenise_part(3, "query:"),
        )
    )


def mine_rules(
    labelled_urls: DataFrame, config: MiningConfig = MiningConfig()
) -> list[MinedRule]:
    """Mine blocking rules with FP-growth from all rows of ``url`` and boolean ``blocked``.

    Rules are sorted by descending confidence, then support. Rows with nulls are dropped, and duplicate rows count once.
    A rule whose tokens are a superset of a shorter rule's is omitted.
    """
    with Scratch(labelled_urls.sparkSession) as scratch:
        distinct_labels = labelled_urls.select("url", "blocked").dropna().distinct()
        columns = (
            monotonically_increasing_id().alias("example"),
            "blocked",
            extract_tokens(col("url")).alias("tokens"),
        )
        examples = scratch.store(distinct_labels.select(*columns))
        candidates = _mine_frequent_itemsets(examples, config, scratch)
        counts = (
            _match_rules(examples, candidates)
            .groupBy("number")
            .agg(count_if("blocked"), count("*"))
            .collect()
        )
    rules = [
        MinedRule(candidates[rule_idx], n_blocked, n_blocked / total)
        for rule_idx, n_blocked, total in counts
    ]
    confident_rules = {
        rule.tokens: rule for rule in rules if rule.confidence >= config.min_confidence
    }
    minimal_rules = [
        rule
        for tokens, rule in confident_rules.items()
        if not any(
            subset in confident_rules
            for size in range(1, len(tokens))
            for subset in combinations(tokens, size)
        )
    ]
    return sorted(
        minimal_rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )


def classify_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    mined_rules: Sequence[MinedRule],
) -> DataFrame:
    """Classify each row's ``url``, returning ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule``.

    The longest matching listed ``rule`` takes precedence, with ties resolved as a block. If none matches, a URL is
    blocked when a mined rule matches; ``mined_rule`` is the first match. A null URL, or one without ``://``, has an
    empty host and path and is allowed. Other columns are dropped.
    """
    urls = pages.selectExpr("page_id", "string(url) AS url")
    host = col("host")
    path = col("path")
    url = col("url")

    def build_rule_expr(rule: ListedRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return when(is_match, array(lit(rule.host + rule.path), lit(rule.verdict)))

    rules_by_priority = sorted(
        listed_rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    decision = coalesce(
        *map(build_rule_expr, rules_by_priority), lit(None).cast("array<string>")
    )

    matches = _match_rules(
        urls.withColumn("tokens", extract_tokens(url)),
        [rule.tokens for rule in mined_rules],
    )
    first_matches = (
        matches.groupBy("page_id", "url")
        .agg(min_by("needed", "number"))
        .toDF("hit_id", "hit_url", "needed")
    )
    classified = urls.join(
        first_matches, expr("page_id <=> hit_id AND url = hit_url"), "left"
    )
    classified = classified.withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    ).withColumn("decision", decision)
    return classified.selectExpr(
        "page_id",
        "host",
        "path",
        "decision[0] AS rule",
        "coalesce(decision[1], if(needed IS NULL, 'allow', 'block')) AS verdict",
        "array_join(needed, ' ') AS mined_rule",
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)


def _mine_frequent_itemsets(
    examples: DataFrame, config: MiningConfig, scratch: Scratch
) -> list[tuple[str, ...]]:
    """Return itemsets that are frequent among blocked URLs, rarest token first. Every valid rule is included."""
    min_count = max(
        config.min_count,
        math.ceil(config.min_support * examples.filter("blocked").count()),
        1,
    )
    tokens = examples.selectExpr("example", "blocked", "explode(tokens) AS token")
    frequent_tokens = scratch.store(
        _count_and_filter_support(tokens, min_count, "token")
    )
    tokens = tokens.join(frequent_tokens, "token")
    tokens_by_confidence = expr(
        "sort_array(collect_list(struct(total / support, token))).token AS items"
    )
    baskets = scratch.store(
        tokens.filter("blocked").groupBy("example").agg(tokens_by_confidence)
    )
    n_baskets, max_basket_size = baskets.selectExpr(
        "count(*)", "max(size(items))"
    ).first()
    if not n_baskets:
        return []

    truncated_baskets = baskets.selectExpr(
        f"slice(items, 1, {config.max_tokens}) AS items"
    )
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / n_baskets)
        .fit(truncated_baskets)
        .freqItemsets
    )
    candidates = [
        items
        for items, _ in itemsets.filter(f"size(items) <= {config.max_size}").collect()
    ]
    if max_basket_size > config.max_tokens:
        # Any undercounted itemset is a subset of some basket that was truncated.
        tokens_to_recount = baskets.filter(
            f"size(items) > {config.max_tokens}"
        ).selectExpr("explode(items) AS token")
        occurrences = tokens.join(
            scratch.store(tokens_to_recount.distinct()), "token"
        ).select("example", "blocked", "token")
        candidates += _mine_confident_itemsets(
            scratch.store(occurrences), min_count, config, scratch
        )
    sort_keys = {
        token: (support, token) for token, support, _ in frequent_tokens.collect()
    }
    return sorted({tuple(sorted(items, key=sort_keys.get)) for items in candidates})


def _mine_confident_itemsets(
    tokens: DataFrame, min_count: int, config: MiningConfig, scratch: Scratch
) -> Iterator[list[str]]:
    """Yield itemsets that meet the support and confidence thresholds, using a level-wise search of token occurrences.

    An itemset is not extended once it is infrequent, qualifies as a rule, or matches the same URLs as its parent.
    """
    occurrences = tokens.selectExpr(
        "example", "blocked", "array(token) AS items", "bigint(NULL) AS total_before"
    )
    is_confident = expr("support / total") >= config.min_confidence
    for _ in range(config.max_size):
        counts = scratch.store(
            _count_and_filter_support(
                occurrences, min_count, "items", "total_before"
            ).filter("NOT total <=> total_before")
        )
        yield from (
            items for [items] in counts.filter(is_confident).select("items").collect()
        )
        prefixes = counts.filter(~is_confident).selectExpr(
            "items", "total AS total_before"
        )
        extensions = (
            occurrences.select("example", "items")
            .join(prefixes, "items")
            .join(tokens, "example")
        )
        occurrences = extensions.filter("token > element_at(items, -1)").withColumn(
            "items", expr("items || array(token)")
        )


def _count_and_filter_support(
    occurrences: DataFrame, min_count: int, *by: str
) -> DataFrame:
    """Count blocked URLs (``support``) and all URLs (``total``) per group, keeping those with ``support >= min_count``."""
    counts = occurrences.groupBy(*by).agg(
        count_if("blocked").alias("support"), count("*").alias("total")
    )
    return counts.filter(f"support >= {min_count}")


def _match_rules(urls: DataFrame, rules: Sequence[tuple[str, ...]]) -> DataFrame:
    """Join each row to every rule its ``tokens`` satisfy, adding the rule's index (``number``) and tokens (``needed``).

    The inverted index keys each rule by its rarest token only, so a URL joins to few rules, and to each at most once.
    """
    columns = {
        "token": pa.array([tokens[0] for tokens in rules], pa.string()),
        "number": pa.array(range(len(rules)), pa.int32()),
        "needed": pa.array(rules, pa.list_(pa.string())),
    }
    index = broadcast(urls.sparkSession.createDataFrame(pa.table(columns)))
    candidates = urls.withColumn("token", explode("tokens")).join(index, "token")
    return candidates.filter("forall(needed, wanted -> array_contains(tokens, wanted))")
