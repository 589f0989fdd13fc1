"""Row audits: one output row per input row and rule it breaks.

A rule is a name and a violation predicate. All rules of one table are
evaluated in a single narrow projection (no shuffle): each row carries an
array of the names of the rules it breaks, and the array is exploded. A
predicate that is NULL counts as not broken, as in a SQL ``WHERE``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named violation predicate over one table's columns."""

    name: str
    predicate: Column


def broken_rules(rules: Sequence[Rule]) -> Column:
    """Array of the names of the rules a row breaks, in rule order."""
    return F.array_compact(F.array(*[F.when(r.predicate, F.lit(r.name)) for r in rules]))


def audit_rows(df: DataFrame, keep: Sequence[str | Column], rules: Sequence[Rule], rule_col: str = "rule") -> DataFrame:
    """Rows breaking any rule, one output row per (row, broken rule)."""
    return df.select(*keep, F.explode(broken_rules(rules)).alias(rule_col))


def audit_columns(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    rules_for,
    column_label: str = "name_column",
    value_label: str = "value",
) -> DataFrame:
    """Audit several columns with the same rule set in one pass.

    ``rules_for(column_name)`` returns the rules for one column. Output rows
    hold the id columns, the column's name, its value and the broken rule.
    """
    entries = []
    for name in columns:
        for rule in rules_for(name):
            entries.append(
                F.when(
                    rule.predicate,
                    F.struct(F.lit(name).alias(column_label), F.col(name).alias(value_label), F.lit(rule.name).alias("rule")),
                )
            )
    hit = F.explode(F.array_compact(F.array(*entries))).alias("_hit")
    return df.select(*id_cols, hit).select(*id_cols, f"_hit.{column_label}", f"_hit.{value_label}", "_hit.rule")


def count_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Violation count per rule in one aggregation pass: columns rule, violations."""
    if not rules:
        raise ValueError("no rules")
    counts = df.agg(*[F.count_if(F.coalesce(r.predicate, F.lit(False))).alias(f"c{i}") for i, r in enumerate(rules)])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(r.name).alias("rule"), F.col(f"c{i}").alias("violations")) for i, r in enumerate(rules)])
    )
    return counts.select(stacked.alias("_r")).select("_r.rule", "_r.violations")
