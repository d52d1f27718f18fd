"""Data-quality rules, declared once and checked together.

    rules = [filled("city"), unique("id"), Rule("old:updated_at", lambda: F.col("updated_at") < "2020")]

A rule names the rows that break it.  All rules on single rows are counted in one
aggregate, together with the first column that must be unique.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.functions.values import to_coordinate, trim_space


@dataclass(frozen=True)
class Rule:
    """``breaks`` gives a condition that is true for a row that breaks the rule; null counts as kept.

    With ``unique`` the named column must not repeat instead.  A broken rule that
    ``stops`` is a failure, any other a warning.
    """

    name: str
    breaks: Callable[[], Column] | None = None
    unique: str | None = None
    stops: bool = False


class QualityError(ValueError):
    """Rows break a rule that stops the run."""


def filled(column: str, stops: bool = False) -> Rule:
    return Rule(f"filled:{column}", lambda: F.col(column).isNull(), stops=stops)


def unique(column: str, stops: bool = False) -> Rule:
    """No other row has the value; rows without one pass."""
    return Rule(f"unique:{column}", unique=column, stops=stops)


def trimmed(column: str, stops: bool = False) -> Rule:
    return Rule(f"trimmed:{column}", lambda: trim_space(column) != F.col(column), stops=stops)


def listed(column: str, values: list[str], stops: bool = False) -> Rule:
    return Rule(f"listed:{column}", lambda: ~F.col(column).isin(values), stops=stops)


def number(column: str, least: float, most: float, stops: bool = False) -> Rule:
    """Text that is a decimal number within the bounds, white space around it aside."""
    return Rule(f"number:{column}", lambda: F.col(column).isNotNull() & ~F.coalesce(to_coordinate(column).between(least, most), F.lit(False)),
                stops=stops)


def link(column: str, stops: bool = False) -> Rule:
    return Rule(f"link:{column}", lambda: ~F.col(column).rlike("^(?i)https?://"), stops=stops)


def same(column: str, other: str, stops: bool = False) -> Rule:
    return Rule(f"same:{column}", lambda: F.col(column) != F.col(other), stops=stops)


def check_rules(rows: DataFrame, rules: list[Rule], by: list[str] | None = None) -> DataFrame:
    """(*by, rule, checked, failures, verdict) of every rule, also of those that no row breaks.

    The verdict is ok, failed (for rules that stop) or warning.  Empty input
    has one row per rule without ``by``, and none with it.
    """
    by = by or []
    row_rules = [(i, r) for i, r in enumerate(rules) if r.unique is None]
    keys = sorted({r.unique for r in rules if r.unique is not None}) or [None]
    found = None
    for key in keys:
        # Each value of a key is one row after the first step, so a value that fills the table is no hot group.
        counted = [F.count(F.lit(1)).alias("n")] + [F.count_if(r.breaks()).alias(f"f{i}") for i, r in row_rules]
        values = rows.groupBy(*by, *([F.col(key).alias("value")] if key else [])).agg(*counted)
        repeated = F.when(F.col("value").isNotNull() & (F.col("n") > 1), F.col("n")) if key else None
        sums = {i: F.sum(f"f{i}") for i, _ in row_rules} | {i: F.sum(repeated) for i, r in enumerate(rules) if r.unique and r.unique == key}
        lines = values.groupBy(*by).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("checked"), *[s.alias(f"s{i}") for i, s in sums.items()])
        each = F.array(*[F.struct(F.lit(rules[i].name).alias("rule"), F.lit(rules[i].stops).alias("stops"),
                                  F.coalesce(F.col(f"s{i}"), F.lit(0)).alias("failures")) for i in sums])
        part = lines.select(*by, "checked", F.inline(each))
        found = part if found is None else found.unionByName(part)
        row_rules = []
    verdict = F.when(F.col("failures") == 0, "ok").when(F.col("stops"), "failed").otherwise("warning")
    return found.select(*by, "rule", "checked", "failures", verdict.alias("verdict"))


def require_rules(rows: DataFrame, rules: list[Rule]) -> DataFrame:
    """The report on ``rows``; raises :class:`QualityError` when a rule that stops is broken."""
    report = check_rules(rows, rules)
    broken = report.where(F.col("verdict") == "failed").collect()
    if broken:
        raise QualityError("; ".join(f"{r.rule}: {r.failures} of {r.checked} rows" for r in broken))
    return report
