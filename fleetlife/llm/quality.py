"""Document quality rules, implemented as Spark expressions and applied in a short-circuit cascade.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return. Null text is treated as empty. Rows are evaluated independently, so duplicate rows and null ids
do not affect the outcome.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRule:
    """A named predicate on a text and its words. It is true for documents to reject and must never be null."""

    name: str
    rejects: Callable[[Column, Column], Column]


def split_words(text: Column) -> Column:
    """Split non-null text into words."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def word_chars(words: Column) -> Column:
    """Count the code points across all words."""
    return length(concat_ws("", words)).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return _evaluate_once(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    ).cast("long")


def repeated_words(words: Column, ngram_size: int = REPEAT_WINDOW) -> Column:
    """Count the words covered by an n-gram of ``ngram_size`` words that occurs more than once.

    Most texts have no repeats, which a cheap hash check confirms. The rest sort their n-grams for exact comparison.
    """
    n_ngrams = size(words) - ngram_size + 1
    positions = sequence(lit(1), n_ngrams)
    hashes = transform(positions, lambda pos: xxhash64(F.slice(words, pos, ngram_size)))

    def build_ngram(pos: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, pos, ngram_size)).alias("run"),
            pos.alias("at"),
        )

    def find_repeated_positions(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["run"] == get(sorted_ngrams, i - 1)["run"]) | (
                ngram["run"] == get(sorted_ngrams, i + 1)["run"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts, lambda pos, i: least(pos - get(starts, i - 1), lit(ngram_size))
        )
        return aggregate(new_word_counts, lit(0), lambda total, n: total + n)

    n_repeated = _evaluate_once(
        _evaluate_once(
            sort_array(transform(positions, build_ngram)), find_repeated_positions
        ),
        count_covered_words,
    )
    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(n_repeated)
        .cast("long")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def _exceeds_percent(percent: int, count: Column, total: Column) -> Column:
    return 100 * count.cast("long") > percent * total.cast("long")


def _matching_lines_exceed(percent: int, pattern: str, text: Column) -> Column:
    """Check whether more than ``percent`` of the non-blank lines match, using a denominator of at least three."""

    def exceeds_threshold(lines: Column) -> Column:
        matching_lines = F.filter(lines, lambda line: line.rlike(pattern))
        return _exceeds_percent(
            percent, size(matching_lines), greatest(size(lines), lit(3))
        )

    return _evaluate_once(_non_blank_lines(text), exceeds_threshold)


def _has_excess_exclamations(text: Column, words: Column) -> Column:
    return _exceeds_percent(
        25, length(text) - length(replace(text, lit("!"))), size(words)
    )


def _has_abnormal_word_length(text: Column, words: Column) -> Column:
    return _evaluate_once(
        word_chars(words),
        lambda n_chars: ~n_chars.between(2 * size(words), 15 * size(words)),
    )


def _has_few_letters(text: Column, words: Column) -> Column:
    return _exceeds_percent(
        40, size(F.filter(words, lambda word: ~word.rlike(r"\p{L}"))), size(words)
    )


BASE_RULES = (
    QualityRule("too_short", lambda text, words: size(words) < MIN_WORDS),
    QualityRule(
        "repeated_words",
        lambda text, words: _exceeds_percent(
            MAX_REPEAT_PERCENT, repeated_words(words), size(words)
        ),
    ),
)

# Heuristics for non-prose text, based on Rae et al. (2021). None needs a language-specific word list.
STYLE_RULES = (
    QualityRule(
        "symbols",
        lambda text, words: _exceeds_percent(
            25, _count_matches(text, SYMBOL_PATTERN), size(words)
        ),
    ),
    QualityRule(
        "capitals",
        lambda text, words: _exceeds_percent(
            40, _count_matches(text, r"\p{Lu}{2,}"), size(words)
        ),
    ),
    QualityRule("exclamations", _has_excess_exclamations),
    QualityRule("word_length", _has_abnormal_word_length),
    QualityRule("few_letters", _has_few_letters),
    QualityRule(
        "duplicate_lines",
        lambda text, words: _exceeds_percent(15, duplicate_lines(text), size(words)),
    ),
    QualityRule(
        "bullet_lines",
        lambda text, words: _matching_lines_exceed(90, r"^\s*+[-*•]", text),
    ),
    QualityRule(
        "ellipsis_lines",
        lambda text, words: _matching_lines_exceed(
            50, r"(?s)^(?>.*\S)(?<=\.\.\.|…)", text
        ),
    ),
)

RULES = BASE_RULES + STYLE_RULES


@dataclass(frozen=True)
class Cascade:
    """An ordered sequence of rules that short-circuits at the first rule to reject a document.

    Rule order affects the cost and which rule is reported, but never whether a document is kept.
    """

    rules: tuple[QualityRule, ...]

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        rules: Sequence[QualityRule] = RULES,
        sample_size: int = 1000,
    ) -> "Cascade":
        """Profile the rules on a random sample of about ``sample_size`` documents and order by rejections per cost."""
        sample = docs.select(_text_or_empty().alias("text")).sample(
            min(1.0, sample_size / max(docs.count(), 1)), seed=0
        )
        text, words = col("text"), col("words")
        # Struct fields are evaluated in order, so the clock is read before and after each rule.
        fields = [_nano_time().alias("clock_0")]
        for i, rule in enumerate(rules):
            fields += [
                rule.rejects(text, words).alias(f"rejects_{i}"),
                _nano_time().alias(f"clock_{i + 1}"),
            ]
        measurements = _with_words(sample).select(inline(array(struct(*fields))))
        rule_indices = range(len(rules))
        outcomes = measurements.groupBy(
            array(*(f"rejects_{i}" for i in rule_indices))
        ).agg(
            F.count("*"),
            array(*(expr(f"sum(clock_{i + 1} - clock_{i})") for i in rule_indices)),
        )
        outcomes = outcomes.collect()
        costs = [
            sum(elapsed_ns[i] for _, _, elapsed_ns in outcomes) for i in rule_indices
        ]
        order = order_by_rejection_per_cost(
            {tuple(reject_flags): n for reject_flags, n, _ in outcomes}, costs
        )
        return cls(tuple(rules[i] for i in order))

    def rejected_by(self, text: Column, words: Column) -> Column:
        """Return the name of the first rule that rejects the text, or null if none does."""
        rejections = (when(rule.rejects(text, words), rule.name) for rule in self.rules)
        return coalesce(*rejections, expr("string(NULL)"))

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``rejected_by`` column."""
        return docs.withColumn("rejected_by", self._verdict())

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the documents that pass every rule, unchanged."""
        return docs.filter(self._verdict().isNull())

    def _verdict(self) -> Column:
        return _evaluate_once(
            split_words(_text_or_empty()),
            lambda words: self.rejected_by(_text_or_empty(), words),
        )


def order_by_rejection_per_cost(
    outcome_counts: dict[tuple[bool, ...], int], costs: Sequence[float]
) -> list[int]:
    """Order rules greedily by how many of the remaining documents each rejects per unit of cost.

    ``outcome_counts`` maps each tuple of per-rule rejection flags to its number of sampled documents.
    Ties are broken by lower cost, then by original order.
    """
    order = []
    remaining = sorted(range(len(costs)), key=costs.__getitem__)
    while remaining:
        best = max(
            remaining,
            key=lambda i: sum(
                n for reject_flags, n in outcome_counts.items() if reject_flags[i]
            )
            / max(costs[i], 1),
        )
        outcome_counts = {
            reject_flags: n
            for reject_flags, n in outcome_counts.items()
            if not reject_flags[best]
        }
        remaining.remove(best)
        order.append(best)
    return order


def quality_report(
    docs: DataFrame, rules: Sequence[QualityRule] = STYLE_RULES, sample_size: int = 1000
) -> DataFrame:
    """Return each document's quality metrics, whether it fails the ``BASE_RULES``, and whether it is ``kept``.

    The ``rules`` cascade runs only on documents that pass the base rules. Input columns other than ``doc_id``
    are dropped.
    """
    cascade = Cascade.plan(docs, rules, sample_size)
    text = col("text")
    words = col("words")
    metrics = {
        "n_words": size(words).cast("long"),
        "word_chars": word_chars(words),
        "n_symbols": _count_matches(text, SYMBOL_PATTERN),
        "n_dup_lines": duplicate_lines(text),
        "n_repeat_words": repeated_words(words),
    }
    docs_with_metrics = _with_words(
        docs.select("doc_id", _text_or_empty().alias("text"))
    ).withColumns(metrics)
    base_failed = (col("n_words") < MIN_WORDS) | _exceeds_percent(
        MAX_REPEAT_PERCENT, col("n_repeat_words"), col("n_words")
    )
    is_kept = ~base_failed & cascade.rejected_by(text, words).isNull()
    return docs_with_metrics.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), is_kept.alias("kept")
    )


def _text_or_empty() -> Column:
    return expr("coalesce(string(text), '')")


def _with_words(df: DataFrame) -> DataFrame:
    """Add ``words`` via ``explode``, which stops the optimiser from inlining the split at every reference."""
    return df.select("*", explode(array(split_words(col("text")))).alias("words"))


def _nano_time() -> Column:
    return expr("bigint(reflect('java.lang.System', 'nanoTime'))")
