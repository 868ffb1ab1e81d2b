"""Apply heuristic quality rules as a short-circuit cascade, using only built-in Spark functions.

A document is rejected by the first matching rule, so rule order affects cost but not which documents are kept.
Rules are profiled on a sample and ordered greedily by rejection rate on the remaining documents per unit of
time (Hellerstein and Stonebraker, "Predicate Migration", 1993). The rules are adapted from Rae et
al., "Scaling Language Models" (2021), excluding those that depend on a vocabulary. Both the rules and the
word counts assume whitespace-delimited words.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.llm.rows import WORD, let, select_texts

SAMPLE_ROWS = 2000
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20


class Rule(NamedTuple):
    """A named SQL predicate over `text` and its statistics. True rejects the document; false or null does not."""

    name: str
    rejects: str


class RuleEstimate(NamedTuple):
    """A rule's mean cost and its rejection rate on the sampled documents that passed all earlier rules."""

    rule: Rule
    nanoseconds: float
    rejected_share: float


def _count_matches_sql(pattern: str) -> str:
    return f"regexp_count(text, r'{pattern}')"


def _count_characters_sql(char_class: str) -> str:
    return f"(length(text) - length(regexp_replace(text, r'[{char_class}]+', '')))"


_LINES = rf"filter(split(text, r'\n'), line -> line RLIKE {WORD})"
_SYMBOL_COUNT = _count_characters_sql("#*$%&|<>")
_NON_LETTER_COUNT = _count_characters_sql(r"^\x20\x09-\x0D\p{L}\p{M}")
_BROKEN_CHARACTER_COUNT = _count_matches_sql(r"[\x{FFFD}\x00-\x08\x0E-\x1F]")


def _exceeds_fraction_sql(count: str, fraction: float, total: str) -> str:
    """Build SQL for `count >= 3 AND count > fraction * total`. `total` is evaluated only if `count >= 3`."""
    return let(f"counted >= 3 AND counted > {fraction}D * {total}", counted=count)


RULES = (
    Rule("placeholder", "text RLIKE '(?i)lorem ipsum'"),
    Rule(
        "broken_characters",
        _exceeds_fraction_sql(_BROKEN_CHARACTER_COUNT, 0.01, "length(text)"),
    ),
    Rule("symbols", _exceeds_fraction_sql("n_symbols", 0.2, "n_words")),
    Rule("few_letters", f"2L * {_NON_LETTER_COUNT} > word_chars"),
    Rule(
        "capitals",
        _exceeds_fraction_sql(_count_matches_sql(r"\p{Lu}"), 0.45, "length(text)"),
    ),
    Rule("word_length", "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words"),
    Rule(
        "repeated_lines", _exceeds_fraction_sql("n_dup_lines", 0.5, f"size({_LINES})")
    ),
    Rule(
        "bullet_lines",
        _exceeds_fraction_sql(
            _count_matches_sql(r"(?md)^\h*+[-*•‣▪]"), 0.9, f"size({_LINES})"
        ),
    ),
    Rule(
        "trailing_off",
        _exceeds_fraction_sql(
            _count_matches_sql(r"(?m)(?:\.\.\.|…)\h*+$"), 0.3, f"size({_LINES})"
        ),
    ),
)


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[RuleEstimate]:
    """Profile the rules on about `sample_rows` full documents and return their estimates in evaluation order.

    Each rule is timed on the executors, so costs exclude the scan and job startup. Collects one row per
    combination of rule outcomes. If there are no documents, the input order is preserved.
    """
    if not rules:
        return []
    sample = _compute_text_stats(
        docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
    )
    nano_time = "bigint(reflect('java.lang.System', 'nanoTime'))"
    # Rebind the text for each rule so that subexpression elimination cannot move work out of the timed section.
    trials = ", ".join(
        let(f"array({nano_time}, if({rule.rejects}, 1L, 0L), {nano_time})", text="text")
        for rule in rules
    )
    durations = ", ".join(
        f"sum(trials[{i}][2] - trials[{i}][0])" for i in range(len(rules))
    )
    outcomes = (
        sample.selectExpr(f"array({trials}) AS trials")
        .groupBy(F.expr("transform(trials, trial -> trial[1] = 1) AS rejected"))
        .agg(F.expr("count(*) AS documents"), F.expr(f"array({durations}) AS spent"))
        .collect()
    )
    n_sampled = max(sum(outcome.documents for outcome in outcomes), 1)
    costs = {
        i: max(sum(row.spent[i] for row in outcomes) / n_sampled, 1.0)
        for i in range(len(rules))
    }

    cascade = []
    while costs:
        n_remaining = max(sum(outcome.documents for outcome in outcomes), 1)
        rejection_rates = {
            i: sum(row.documents for row in outcomes if row.rejected[i]) / n_remaining
            for i in costs
        }
        best = max(costs, key=lambda i: (rejection_rates[i] / costs[i], -costs[i]))
        cascade.append(
            RuleEstimate(rules[best], costs.pop(best), rejection_rates[best])
        )
        outcomes = [outcome for outcome in outcomes if not outcome.rejected[best]]
    return cascade


def _count_repeated_words_sql() -> str:
    """Build SQL that counts the `words` covered by duplicate n-grams. Sorting makes duplicates adjacent."""
    ngrams = (
        f"transform(sequence(1, size(words) - {REPEAT_WINDOW - 1}),"
        f" place -> concat_ws(' ', slice(words, place, {REPEAT_WINDOW})))"
    )
    is_duplicate = (
        "own.phrase IN (get(sorted, place - 1).phrase, get(sorted, place + 1).phrase)"
    )
    newly_covered = f"transform(starts, (own, place) -> least(own - get(starts, place - 1), {REPEAT_WINDOW}))"
    n_covered = let(
        f"aggregate({newly_covered}, 0, (total, more) -> total + more)",
        sorted="sort_array(transform(phrases, (phrase, place) -> named_struct('phrase', phrase, 'place', place)))",
        starts=f"sort_array(filter(sorted, (own, place) -> {is_duplicate}).place)",
    )
    n_repeated = let(
        f"if(size(array_distinct(phrases)) = size(phrases), 0, {n_covered})",
        phrases=ngrams,
    )
    return f"if(size(words) <= {REPEAT_WINDOW}, 0, {n_repeated})"


def _compute_text_stats(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and the text statistics for each row."""
    stat_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": _SYMBOL_COUNT,
        "n_dup_lines": let("size(found) - size(array_distinct(found))", found=_LINES),
        "n_repeat_words": _count_repeated_words_sql(),
    }
    fields = ", ".join(f"'{name}', bigint({expr})" for name, expr in stat_exprs.items())
    statistics = let(
        f"named_struct({fields})", words=f"regexp_extract_all(text, {WORD}, 0)"
    )
    return select_texts(docs).selectExpr(
        "doc_id", "text", f"inline(array({statistics}))"
    )


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Compute statistics and evaluate the quality rules on each document's full text, without a shuffle.

    Returns one row per input row, even for null or duplicate ids: `doc_id`, `n_words`, `word_chars`,
    `n_symbols`, `n_dup_lines`, `n_repeat_words`, `base_failed` (too few words, or too many in duplicate
    n-grams), `kept` and `rejected_by`. Null text has no words, so it fails the base check. The cascade runs only
    on texts that pass it. If several rules match, `rejected_by` depends on the profiled rule order.
    """
    cascade = F.when(F.col("base_failed"), "base")
    for estimate in plan_cascade(docs, rules, sample_rows):
        cascade = cascade.when(F.expr(estimate.rule.rejects), estimate.rule.name)
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return (
        _compute_text_stats(docs)
        .selectExpr("*", f"{base_failed} AS base_failed")
        .withColumn("verdict", cascade)
        .selectExpr(
            "* EXCEPT (text, verdict)",
            "verdict IS NULL AS kept",
            "verdict AS rejected_by",
        )
    )
