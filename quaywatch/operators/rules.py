"""Named row-level validation rules, with expressions to filter valid rows and report violations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each rule name to a SQL predicate that valid rows satisfy. A null result counts as a violation.
Rules = Mapping[str, str]


def passes_all(rules: Rules) -> Column:
    """Return a filter for valid rows, built as a plain conjunction to allow predicate pushdown."""
    return F.expr(" AND ".join(f"({predicate})" for predicate in rules.values()))


def first_violation(rules: Rules) -> Column:
    """Return the name of the first rule a row violates, or null if the row is valid."""
    cases = " ".join(
        f"WHEN ({predicate}) IS NOT TRUE THEN {name!r}"
        for name, predicate in rules.items()
    )
    return F.expr(f"CASE {cases} END")


def count_violations(rules: Rules) -> Column:
    """Count the rules a row violates."""
    return F.expr(
        " + ".join(f"int(({predicate}) IS NOT TRUE)" for predicate in rules.values())
    )
