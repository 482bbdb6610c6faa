import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from routeflow.operators.routing import (
    branch_by_filters,
    branch_by_split,
    fan_out,
    filter_even,
    filter_odd,
    pick,
    split_by,
)
from routeflow.operators.rules import EveryMatchingTag, FirstMatchingRule
from routeflow.schemas import RULES_SCHEMA
from routeflow.settings import RouteSettings
from tests.support import collect_multiset, make_df

AGES = [-55_132, -9998, -3, -2, -1, 0, 0, 1, 17, 18, 24, 25, 25, 9998, 55_132]


@pytest.fixture
def records(spark):
    return make_df(spark, zip(AGES), "age int")


@pytest.mark.parametrize("branching", [branch_by_filters, branch_by_split])
def test_tagged_outputs_match_parity_filters(records, branching):
    tagged_df = branching(records)
    assert collect_multiset(tagged_df) == Counter(
        (age, "odd" if age % 2 else "even") for age in AGES
    )
    assert collect_multiset(pick(tagged_df, "even"), "age") == collect_multiset(
        filter_even(records)
    )
    assert collect_multiset(pick(tagged_df, "odd"), "age") == collect_multiset(
        filter_odd(records)
    )


def test_split_assigns_first_matching_tag_and_fan_out_assigns_all(spark):
    df = make_df(spark, [(1,), (5,), (9,), (None,)], "age int")
    rules = {"infant": F.col("age") < 2, "child": F.col("age") < 6}
    assert collect_multiset(split_by(df, rules, "rest")) == Counter(
        [(1, "infant"), (5, "child"), (9, "rest"), (None, "rest")]
    )
    assert collect_multiset(fan_out(df, rules)) == Counter(
        [(1, "infant"), (1, "child"), (5, "child")]
    )
    assert collect_multiset(split_by(df, {}, "rest"), "branch") == {("rest",): 4}
    assert not collect_multiset(fan_out(df, {}))


def test_unconditional_rule_matches_all_ages_and_empty_rule_table_matches_none(
    spark, records
):
    catch_all_df, empty_rules_df = (
        make_df(spark, r, RULES_SCHEMA) for r in ([(1, 1, "all", None, None, None)], [])
    )
    for tagger in (
        FirstMatchingRule(catch_all_df, "rest"),
        EveryMatchingTag(catch_all_df),
    ):
        assert collect_multiset(tagger(records)) == Counter(
            (age, "all", 1) for age in AGES
        )
    assert collect_multiset(
        FirstMatchingRule(empty_rules_df, "rest")(records), "tag"
    ) == {("rest",): len(AGES)}
    assert not collect_multiset(EveryMatchingTag(empty_rules_df)(records))


def test_rule_tables_match_brute_force_evaluation(spark, records):
    rng = random.Random(3)
    bounds = [None, *range(-4, 30)]
    parities = [None, "even", "odd", "ODD"]
    rules = [
        (
            n,
            rng.randrange(3),
            rng.choice("abc"),
            *rng.choices(bounds, k=2),
            rng.choice(parities),
        )
        for n in range(25)
    ]

    def get_matching_rules(age):
        return sorted(
            (priority, rule_id, tag)
            for rule_id, priority, tag, min_age, max_age, parity in rules
            if (min_age is None or min_age <= age)
            and (max_age is None or age <= max_age)
            if parity in (None, "odd" if age % 2 else "even")
        )

    rules_df = make_df(spark, rules, RULES_SCHEMA)
    first_match_df = FirstMatchingRule(rules_df, default_tag="rest")(records)
    assert collect_multiset(first_match_df, "age", "rule_id", "tag") == Counter(
        (age, *(get_matching_rules(age) or [(None, None, "rest")])[0][1:])
        for age in AGES
    )
    assert collect_multiset(
        EveryMatchingTag(rules_df)(records), "age", "tag"
    ) == Counter(
        (age, tag)
        for age in AGES
        for tag in {rule[2] for rule in get_matching_rules(age)}
    )


@pytest.mark.parametrize(
    "setting",
    [
        {"job": "merge"},
        {"zone": "Europe/Nowhere"},
        {"zone": ""},
        {"window": timedelta(0)},
        {"window": timedelta(minutes=-1)},
        {"files_per_window": 0},
        {"even_topic": "two words"},
    ],
    ids=str,
)
def test_invalid_settings_raise_on_construction(setting):
    with pytest.raises(ValueError):
        RouteSettings(**setting)
