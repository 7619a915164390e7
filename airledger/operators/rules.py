"""Rule-based validation: an ordered list of named rules gives both a keep filter and a reason.

A rule is a boolean column that is true when the row passes. A rule that evaluates to NULL
counts as failed, so three-valued logic can never let a bad row through. The same rules give
the cleaned rows (all pass) and the quarantine (the first rule that fails), so the two always
partition the input exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class Rule:
    reason: str
    passes: Column

    def holds(self) -> Column:
        return F.coalesce(self.passes, F.lit(False))


def all_pass(rules: list[Rule]) -> Column:
    cond = F.lit(True)
    for rule in rules:
        cond = cond & rule.holds()
    return cond


def first_failure(rules: list[Rule]) -> Column:
    """Name of the first failing rule in list order, NULL when all pass."""
    expr = None
    for rule in rules:
        expr = F.when(~rule.holds(), F.lit(rule.reason)) if expr is None else expr.when(~rule.holds(), F.lit(rule.reason))
    return expr if expr is not None else F.lit(None).cast("string")


def keep_valid(df: DataFrame, rules: list[Rule]) -> DataFrame:
    return df.filter(all_pass(rules))


def quarantine(df: DataFrame, rules: list[Rule], reason_col: str = "reason") -> DataFrame:
    """Rows that fail some rule, with the first failing rule's name appended."""
    return df.filter(~all_pass(rules)).withColumn(reason_col, first_failure(rules))


def not_null_all(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def not_null_or_nan_all(cols: list[str], types: dict[str, str]) -> Column:
    """Every column filled, and no floating column holding NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
        if types.get(c) in ("double", "float"):
            cond = cond & ~F.isnan(F.col(c))
    return cond
