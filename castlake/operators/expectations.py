"""Declarative data-quality rules ("expectations").

A rule is a SQL boolean expression.  ``drop`` rules remove failing rows,
``warn`` rules keep them and only count them.  A rule whose value is null
fails.  Counting uses ``DataFrame.observe`` so the counts are collected by the
same job that writes the table, without a second pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    expr: str
    action: str  # "drop" or "warn"

    def passed(self) -> Column:
        return F.coalesce(F.expr(self.expr), F.lit(False))


def apply_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Keep the rows that pass every ``drop`` rule."""
    keep = F.lit(True)
    for rule in rules:
        if rule.action == "drop":
            keep = keep & rule.passed()
    return df.filter(keep)


def observe_rules(df: DataFrame, rules: list[Rule], name: str) -> tuple[DataFrame, Observation]:
    """Attach pass/fail counters to ``df``; read them after an action."""
    obs = Observation(name)
    metrics = [F.count(F.lit(1)).alias("checked")]
    metrics += [F.sum(F.when(r.passed(), 0).otherwise(1)).alias(r.name) for r in rules]
    return df.observe(obs, *metrics), obs


def rule_report(df: DataFrame, rules: list[Rule], table_name: str) -> DataFrame:
    """One row per rule: table_name, rule, action, checked, failed."""
    sums = [F.count(F.lit(1)).alias("checked")]
    sums += [F.sum(F.when(r.passed(), 0).otherwise(1)).alias(f"f{i}") for i, r in enumerate(rules)]
    agg = df.agg(*sums)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r.name).alias("rule"),
                    F.lit(r.action).alias("action"),
                    F.coalesce(F.col(f"f{i}"), F.lit(0)).cast("bigint").alias("failed"),
                )
                for i, r in enumerate(rules)
            ]
        )
    )
    return agg.select(F.col("checked"), stacked.alias("r")).select(
        F.lit(table_name).alias("table_name"),
        "r.rule",
        "r.action",
        F.col("checked").cast("bigint").alias("checked"),
        "r.failed",
    )


def observed_report(metrics: dict, rules: list[Rule], table_name: str) -> list[tuple]:
    """Rows (table_name, rule, action, checked, failed) from an observation's metrics."""
    checked = int(metrics.get("checked") or 0)
    return [(table_name, r.name, r.action, checked, int(metrics.get(r.name) or 0)) for r in rules]


REPORT_SCHEMA = "table_name string, rule string, action string, checked bigint, failed bigint"
