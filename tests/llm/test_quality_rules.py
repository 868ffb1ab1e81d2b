"""Tests for text statistics, quality rules and rule ordering in the filter cascade."""

from __future__ import annotations

import re
from collections import Counter

from quaywatch.llm import definitions, queries
from quaywatch.llm.quality_rules import RULES, Rule, apply_quality_rules, plan_cascade
from tests.comparison import assert_tables_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_row_values,
    documents,
    get_physical_plan,
    generate_text,
    run_sql,
    split_words,
)


def compute_reference_stats(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeat_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * len(repeat_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
        base_failed,
    )


def test_text_statistics_match_reference(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a a a a a"),
        (2, "a a a a a a"),
        (3, "x\n\nx\n \n \nx\r\nx <b> #1"),
        (4, f"v w x y z {generate_text(1, 40)} v w x y z"),
        (5, f"v w x y z {generate_text(1, 39)} v w x y z"),
        (6, generate_text(2, 60_000) + " v w x y z" * 20_000),
    ]
    stat_columns = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    actual = count_row_values(
        apply_quality_rules(documents(spark, rows)), "doc_id", *stat_columns
    )
    assert actual == Counter(
        (doc_id, *compute_reference_stats(text)) for doc_id, text in rows
    )


def test_each_rule_rejects_matching_text_and_keeps_clean_text(spark):
    lines = [generate_text(seed, 12) for seed in range(8)]
    # Synthetic text, deliberately corrupted for this test.
    texts = {
        None: "\n".join(lines),
        "base": "far too short",
        "placeholder": f"Lorem Ipsum {lines[0]}",
        "broken_characters": f"{lines[0]} a��\x01",
        "symbols": lines[0].replace(" ", "# "),
        "few_letters": " ".join(map(str, range(100, 130))),
        "capitals": lines[0].upper(),
        "word_length": " ".join("abcdefghijklmnop"),
        "repeated_lines": "\n".join([generate_text(9, 200), *["read more"] * 5]),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "trailing_off": "\n".join(f"{line}..." for line in lines),
    }
    assert texts.keys() == {None, "base", *(rule.name for rule in RULES)}
    actual = count_row_values(
        apply_quality_rules(documents(spark, enumerate(texts.values()))),
        "doc_id",
        "rejected_by",
        "kept",
    )
    assert actual == Counter(
        (doc_id, name, name is None) for doc_id, name in enumerate(texts)
    )


def test_cascade_orders_rules_by_conditional_rejection_rate_per_cost(spark):
    slow_prefix = "aggregate(sequence(length(text), 50000), 0L, (total, step) -> total + step) > 0 AND "
    rules = [
        Rule("never", "text = ''"),
        Rule("slow_third", slow_prefix + "length(text) % 3 = 0"),
        Rule("covered_quarter", slow_prefix + "length(text) % 4 = 0"),
        Rule("quick_half", "length(text) % 2 = 0"),
    ]
    cascade = plan_cascade(
        documents(spark, [(size, "x" * size) for size in range(1, 121)]), rules
    )
    assert [step.rule.name for step in cascade[:2]] == ["quick_half", "slow_third"]
    assert [step.rejected_share for step in cascade] == [1 / 2, 1 / 3, 0, 0]


def test_empty_input_preserves_rule_order_and_returns_no_rows(spark):
    assert [step.rule for step in plan_cascade(documents(spark, []))] == list(RULES)
    assert apply_quality_rules(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql_without_python_udfs_or_shuffles(
    spark, medium_data
):
    result_df = queries.quality_rules(spark, medium_data)
    assert_tables_equal(
        result_df, run_sql(medium_data, "documents", definitions.QUALITY_RULES_SQL)
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
