"""Data-quality rules: warn, drop and fail, with passed and failed counts.

A rule is a name, a SQL predicate and an action. A NULL outcome counts as a failure,
and every rule of a dataset is counted on the same unfiltered rows in one aggregation,
so adding rules adds no scans. Fail rules are checked with an action *before* anything
is written, because an unused assertion column would be optimised away.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WARN, DROP, FAIL = "warn", "drop", "fail"


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    action: str = WARN

    def holds(self) -> Column:
        """True only when the predicate is true; NULL and false both fail."""
        return F.coalesce(F.expr(self.predicate), F.lit(False))


class RuleViolation(RuntimeError):
    """A fail rule fired; ``counts`` holds the rule-metrics rows of the checked data."""

    def __init__(self, failed: list[str], counts: list[dict]):
        super().__init__(f"fail rules violated: {', '.join(failed)}")
        self.failed = failed
        self.counts = counts


# Yields in percent that can be real; anything else is a misplaced decimal point or junk.
YIELD_RANGE = (-2, 25)

# Row rules on the long dataset.
LONG_RULES = (
    Rule("valid_curve_date", "curve_date IS NOT NULL", FAIL),
    Rule("known_maturity", "maturity_months IS NOT NULL", FAIL),
    Rule("yield_in_range", "yield_pct BETWEEN {} AND {}".format(*YIELD_RANGE), DROP),
)

# Row rule on the daily curve table.
GOLD_RULES = (Rule("has_10y_and_2y", "y_10y IS NOT NULL AND y_2y IS NOT NULL", WARN),)


def health_rules(max_age_days: int = 7) -> tuple[Rule, ...]:
    """Table-level rules checked on the one-row health summary."""
    return (
        Rule("not_empty", "row_count > 0", FAIL),
        Rule("unique_keys", "duplicate_keys = 0", FAIL),
        Rule("fresh_data", f"age_days <= {int(max_age_days)}", FAIL),
    )


def rule_metrics(df: DataFrame, rules: tuple[Rule, ...], dataset: str, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per rule: dataset, name, action, passed_records, failed_records.

    All rules are counted in one global aggregation over the same input rows; each
    task combines its partition first, so only one small row per task is shuffled. With ``by``,
    the rules are counted for each value of these columns.
    """
    counts = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(~r.holds()).alias(f"_failed_{i}") for i, r in enumerate(rules)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(dataset).alias("dataset"),
                F.lit(r.name).alias("name"),
                F.lit(r.action).alias("action"),
                (F.col("_rows") - F.col(f"_failed_{i}")).alias("passed_records"),
                F.col(f"_failed_{i}").alias("failed_records"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return counts.select(*by, F.inline(entries))


def keep_passing(df: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Remove the rows that break any drop rule."""
    condition = F.lit(True)
    for rule in rules:
        if rule.action == DROP:
            condition = condition & rule.holds()
    return df.where(condition)


def fired_rules(metrics: list[dict]) -> list[str]:
    """Names of the fail rules that have failures in collected metrics rows."""
    return [m["name"] for m in metrics if m["action"] == FAIL and (m["failed_records"] or 0) > 0]


def check_fail_rules(metrics: list[dict]) -> None:
    """Raise :class:`RuleViolation` if a fail rule has failures in collected metrics rows."""
    failed = fired_rules(metrics)
    if failed:
        raise RuleViolation(failed, metrics)


def collect_metrics(metrics: DataFrame) -> list[dict]:
    """Collect rule-metrics rows; there is one row per rule, so this is always tiny."""
    return [r.asDict() for r in metrics.collect()]
