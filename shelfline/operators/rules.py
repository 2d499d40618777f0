"""Data quality rules, each with a name, a SQL condition and an action to take on violation."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, count_if, expr, when

from shelfline.functions.text import sql_string_literal

COUNT_COLUMNS = ("passed_rows", "failed_rows", "dropped_rows")
REPORT_SCHEMA = {
    "rule_name": "string",
    "rule_action": "string",
    **dict.fromkeys(COUNT_COLUMNS, "bigint"),
}


class Action(StrEnum):
    """The action to take when a row violates a rule."""

    WARN = "warn"  # keep the row and count the violation
    DROP = "drop"  # drop the row and count the violation
    FAIL = "fail"  # abort the whole update


@dataclass(frozen=True)
class Rule:
    """A data quality rule. A row passes only if ``condition`` is true; null fails, as in a WHERE clause."""

    name: str
    condition: str
    action: Action

    def __post_init__(self) -> None:
        object.__setattr__(self, "action", Action(self.action))

    @property
    def broken_sql(self) -> str:
        """The SQL predicate matching rows that violate the rule. It never evaluates to null."""
        return f"({self.condition}) IS NOT TRUE"


class RuleViolation(Exception):
    """Raised when rows violate a FAIL rule. The affected update publishes nothing."""

    def __init__(self, rule: Rule, violations: int):
        super().__init__(
            f"{violations} row(s) break the rule {rule.name}: {rule.condition}"
        )
        self.rule = rule
        self.violations = violations


class RuleSet:
    """The data quality rules for a dataset. Each rule is evaluated independently against every row."""

    def __init__(self, *rules: Rule):
        if len({rule.name for rule in rules}) != len(rules):
            raise ValueError("rule names must be unique")
        self._rules = rules

    def __iter__(self) -> Iterator[Rule]:
        return iter(self._rules)

    def can_fail(self) -> bool:
        """Return whether any rule can abort an update."""
        return any(rule.action == Action.FAIL for rule in self)

    def breaks(self, *actions: Action) -> Column:
        """Return a predicate matching rows that violate any rule with one of the given actions."""
        return expr(
            " OR ".join(rule.broken_sql for rule in self if rule.action in actions)
            or "false"
        )

    def accepts(self) -> Column:
        """Return a predicate matching rows that pass all DROP and FAIL rules."""
        return ~self.breaks(Action.DROP, Action.FAIL)

    def rejection_reasons(self) -> Column:
        """Return the comma-separated names of the DROP and FAIL rules each row violates, in rule order."""
        names = [
            when(expr(rule.broken_sql), rule.name)
            for rule in self
            if rule.action != Action.WARN
        ]
        return concat_ws(",", *names)

    def counters(self) -> list[Column]:
        """Return aggregates for ``agg`` or ``observe`` that compute the counts for all rules in a single pass."""
        return [
            count("*").alias("checked"),
            count_if(self.breaks(Action.DROP)).alias("dropped"),
            *(
                count_if(expr(rule.broken_sql)).alias(f"broken_{i}")
                for i, rule in enumerate(self)
            ),
        ]

    def violation(self, counts: Mapping[str, int]) -> RuleViolation | None:
        """Return the exception for the first violated FAIL rule, if any, given the results of ``counters``."""
        for i, rule in enumerate(self):
            if rule.action == Action.FAIL and counts[f"broken_{i}"]:
                return RuleViolation(rule, counts[f"broken_{i}"])
        return None

    def summary(self, counts: Mapping[str, int]) -> str:
        """Format the results of ``counters`` as a log message."""
        violations = {
            rule.name: counts[f"broken_{i}"]
            for i, rule in enumerate(self)
            if counts[f"broken_{i}"]
        }
        return f"{counts['checked']} rows checked, {counts['dropped']} dropped, rules broken: {violations or 'none'}"

    def tabulate(self, counts: DataFrame) -> DataFrame:
        """Unpivot a row of ``counters`` into one row per rule."""
        stack_rows = [
            f"{sql_string_literal(rule.name)}, '{rule.action}', broken_{i}"
            for i, rule in enumerate(self)
        ]
        stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (rule_name, rule_action, failed_rows)"
        return counts.selectExpr("checked", "dropped", stack_expr).selectExpr(
            "rule_name",
            "rule_action",
            "checked - failed_rows AS passed_rows",
            "failed_rows",
            "dropped AS dropped_rows",
        )

    def report(self, df: DataFrame) -> DataFrame:
        """Return pass and violation counts per rule. FAIL rule violations are reported, not raised."""
        return self.tabulate(df.agg(*self.counters()))


def merge_reports(reports: DataFrame) -> DataFrame:
    """Aggregate the unioned ``RuleSet.report`` results of several batches into a single report."""
    sums = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
    return reports.groupBy("rule_name", "rule_action").agg(*sums)
