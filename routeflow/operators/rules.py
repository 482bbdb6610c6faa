"""Route records using a rules table: rule_id, priority, tag, min_age, max_age and parity.

A rule matches a record if all of its non-null conditions are true. Rules are manually maintained
configuration, so they are collected once and compiled into a single expression on the record's age.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from routeflow.operators.routing import parity

# Larger tables are rejected: they are data rather than configuration and should be joined instead.
MAX_RULES = 10_000


class FirstMatchingRule:
    """Assigns each record the ``tag`` of the first matching rule, by ascending priority and id."""

    def __init__(self, rules: DataFrame, default_tag: str):
        self._winner = F.coalesce(
            *map(_result_if_matched, _in_order(rules)), _match_result(default_tag, None)
        )

    def __call__(self, records: DataFrame) -> DataFrame:
        return records.select("*", F.inline(F.array(self._winner)))


class EveryMatchingTag:
    """Emits each record once per ``tag`` with a matching rule; unmatched records are dropped."""

    def __init__(self, rules: DataFrame):
        results_by_tag: dict[str, list[Column]] = {}
        for rule in _in_order(rules):
            results_by_tag.setdefault(rule.tag, []).append(_result_if_matched(rule))
        self._matches = [
            F.coalesce(*results) for results in results_by_tag.values()
        ] or [_match_result(None, None)]

    def __call__(self, records: DataFrame) -> DataFrame:
        return records.select("*", F.inline(F.array(*self._matches))).where(
            "tag IS NOT NULL"
        )


def _in_order(rules: DataFrame) -> list[Row]:
    sorted_rules = rules.orderBy("priority", "rule_id").take(MAX_RULES + 1)
    if len(sorted_rules) > MAX_RULES:
        raise ValueError(f"there are more than {MAX_RULES} rules")
    return sorted_rules


def _result_if_matched(rule: Row) -> Column:
    age, condition = F.col("age"), F.lit(True)
    if rule.min_age is not None:
        condition &= age >= rule.min_age
    if rule.max_age is not None:
        condition &= age <= rule.max_age
    if rule.parity is not None:
        condition &= parity(age) == rule.parity
    return F.when(condition, _match_result(rule.tag, rule.rule_id))


def _match_result(tag: str | None, rule_id: int | None) -> Column:
    tag_column = F.lit(tag).cast("string")
    id_column = F.lit(rule_id).cast("long")
    return F.struct(tag_column.alias("tag"), id_column.alias("rule_id"))
