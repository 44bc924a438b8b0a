import pytest
from pyspark.sql.functions import aggregate, assert_true, lit, sequence, sha2, size

from fleetlife.llm import jobs, jobs_sql
from fleetlife.llm.quality import (
    RULES,
    Cascade,
    QualityRule,
    order_by_rejection_per_cost,
    quality_report,
)
from fleetlife.sources.tables import read_table
from tests.helpers import assert_matches_sql, get_query_plan, rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_words

WORDS = generate_words("quality", 60)

# Synthetic low-quality texts, keyed by the rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(WORDS[:19]),
    "repeated_words": " ".join(WORDS + WORDS[:12]),
    "symbols": " | ".join(WORDS),
    "capitals": " ".join(WORDS).upper(),
    "exclamations": "! ".join(WORDS),
    "word_length": " ".join(word * 5 for word in WORDS),
    "few_letters": " ".join(str(1000 + n) for n in range(60)),
    "duplicate_lines": "\nmore\n".join(WORDS),
    "bullet_lines": "\n".join(f"-{word} {word}s" for word in WORDS),
    "ellipsis_lines": "\n".join(f"{word} {word}s... " for word in WORDS),
}


def test_counts_match_sql(spark, sample_texts, tmp_path):
    boundary_cases = [
        WORDS[:45] + WORDS[:8],
        WORDS[:51] + WORDS[:9],
        ["a"] * 8,
        ["a"] * 9,
        ["a", "b"] * 15,
        WORDS[:20],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *sample_texts,
        *LOW_QUALITY_TEXTS.values(),
        *boundary_cases,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert_matches_sql(
        jobs.judge_quality(spark, str(tmp_path)).drop("kept"),
        tmp_path,
        jobs_sql.QUALITY_COUNTS,
    )


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.name)
def test_rule_rejects_low_quality_text_and_accepts_valid_text(spark, rule):
    result = Cascade((rule,)).judge(
        documents(spark, [LOW_QUALITY_TEXTS[rule.name], WORDS])
    )
    assert rows(result, "doc_id", "rejected_by") == [(0, rule.name), (1, None)]


def test_filter_results_match_labels_regardless_of_rule_order(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    report = jobs.judge_quality(spark, data_dir)
    labelled = report.join(read_table(spark, data_dir, "labels"), "doc_id").toPandas()
    assert labelled.query("quality == 0").kept.mean() < 0.02
    assert labelled.query("quality == 1 and not base_failed").kept.mean() > 0.99
    assert rows(Cascade(RULES[::-1]).keep(docs), "doc_id") == rows(
        report.where("kept"), "doc_id"
    )
    assert not any(
        node in get_query_plan(report) for node in ("Python", "Arrow", "Exchange")
    )


def test_rules_are_ordered_by_rejection_per_cost_on_remaining_documents():
    outcome_counts = {
        (True, True, False, False): 50,
        (False, False, True, False): 10,
        (False, False, False, False): 40,
    }
    assert order_by_rejection_per_cost(outcome_counts, [20, 10, 5, 1]) == [1, 2, 3, 0]


def test_planning_measures_cost_and_selectivity(spark):
    def slow_predicate(text, words):
        return (
            aggregate(
                sequence(lit(1), lit(3000)), text, lambda digest, _: sha2(digest, 512)
            )
            != ""
        )

    rules = [
        QualityRule("never", lambda text, words: size(words) < 0),
        QualityRule("slow", slow_predicate),
        RULES[0],
    ]
    assert Cascade.plan(
        documents(spark, ["short"] * 90 + [WORDS] * 10), rules
    ).rules == (rules[2], rules[1], rules[0])


def test_cascade_short_circuits_after_first_rejection(spark):
    asserting_rule = QualityRule(
        "trap", lambda text, words: assert_true(size(words) >= 20).isNotNull()
    )
    docs = documents(spark, [None, "", "short", WORDS, WORDS], [0, 1, None, 3, 3])
    accepted_docs = Cascade((RULES[0], asserting_rule)).keep(docs)
    assert accepted_docs.columns == docs.columns and rows(accepted_docs, "doc_id") == [
        (3,),
        (3,),
    ]
    assert quality_report(documents(spark, [])).count() == 0
