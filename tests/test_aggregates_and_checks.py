"""Tests for aggregations, validation rules and constraint checks against hand-computed results."""

from pyspark.sql import functions as F

from blotter.functions.conditions import nulls_last, all_not_null
from blotter.operators import aggregates, constraints
from blotter.operators.validation import split_by_rules, verdict
from blotter.sources.spec import ForeignKey, TableSpec
from tests.support import bag, make_df

PARENT = TableSpec("parent", {"id": "bigint"}, primary_key=("id",))
CHILD = TableSpec(
    "child",
    {"id": "bigint", "name": "string", "parent_id": "bigint"},
    primary_key=("id",),
    required=("name",),
    widths={"name": 3},
    foreign_keys=(ForeignKey("parent_id", PARENT),),
)


def test_first_per_key_sorts_nulls_first_by_default(spark):
    df = make_df(spark, "k long, v long", [(1, 5), (1, None), (2, None)])
    assert bag(aggregates.first_per_key(df, ["k"], ["v"])) == bag(
        [(1, None), (2, None)]
    )
    assert bag(aggregates.first_per_key(df, ["k"], [nulls_last("v")])) == bag(
        [(1, 5), (2, None)]
    )


def test_most_frequent_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    df = make_df(
        spark,
        "k long, v long",
        [(1, 9), (1, 9), (1, 2), (2, 4), (2, 3), (2, None), (2, None), (3, None)],
    )
    assert bag(aggregates.most_frequent(df, ["k"], "v")) == bag([(1, 9), (2, 3)])


def test_row_counts_are_zero_for_empty_and_missing_dataframes(spark):
    counts_df = aggregates.row_counts(
        rows={"a": spark.range(3), "b": spark.range(0)}, others={"b": spark.range(2)}
    )
    assert bag(counts_df) == bag([("a", 3, 0), ("b", 0, 2)])


def test_subtotals_distinguish_null_key_from_grand_total(spark):
    totals_df = aggregates.subtotals(
        make_df(spark, "k long, n long", [(1, 2), (None, 3)]), ["k"]
    )
    assert bag(totals_df) == bag([(0, 1, 2), (0, None, 3), (1, None, 5)])


def test_grand_total_of_empty_input_is_zero(spark):
    totals_df = aggregates.subtotals(
        make_df(spark, "a long, b long, n long"), ["a", "b"], cube=True
    )
    assert bag(totals_df) == bag([(3, None, None, 0)])


def test_failed_rule_takes_precedence_over_null_result(spark):
    df = make_df(spark, "id long, v long", [(1, 1), (2, 0), (3, None), (None, None)])
    rules = [all_not_null("id"), F.col("v") > 0]
    assert list(map(bag, split_by_rules(df, rules))) == [
        bag([(1, 1)]),
        bag([(2, 0), (None, None)]),
        bag([(3, None)]),
    ]
    assert [row[0] for row in df.select(verdict(rules, unknown="bad")).collect()] == [
        "good",
        "bad",
        "bad",
        "bad",
    ]


def test_each_constraint_check_reports_only_its_own_violations(spark):
    rows = [
        (1, "ŵŵŵ", 7),
        (1, "a", None),
        (None, "b", 7),
        (2, None, 7),
        (3, "four", 7),
        (4, "c", 8),
    ]
    child_df = make_df(spark, CHILD, rows)
    parent_df = make_df(spark, PARENT, [(7,), (7,), (None,)])
    assert bag(constraints.check_primary_key(child_df, ["id"])) == bag(
        [(1, "repeated_key", 2), (None, "null_key", 1)]
    )
    assert bag(constraints.check_not_null(child_df, ["name"])) == bag(
        [(2, None, 7, "name")]
    )
    assert bag(constraints.check_types(child_df, CHILD)) == bag(
        [(3, "four", 7, "name")]
    )
    assert bag(
        constraints.check_foreign_key(child_df, "parent_id", parent_df, "id")
    ) == bag([(8, 1)])
    assert constraints.inspect_rows(
        child_df, CHILD, {"parent": parent_df}
    ) == constraints.ViolationCounts(
        offered_rows=6,
        key_violations=3,
        required_violations=1,
        fit_violations=1,
        parent_violations=1,
    )


def test_check_types_reports_values_that_cannot_be_cast(spark):
    df = make_df(spark, "id string", [("12",), ("x",), ("1" * 30,), (None,)])
    assert bag(constraints.check_types(df, PARENT)) == bag(
        [("x", "id"), ("1" * 30, "id")]
    )


def test_table_without_constraints_has_no_violations(spark):
    df = make_df(spark, "id long", [(1,), (1,), (None,)])
    assert constraints.inspect_rows(
        df, TableSpec.like("free", df)
    ) == constraints.ViolationCounts(offered_rows=3)


def test_inspect_rows_supports_composite_and_string_keys(spark):
    parent_spec = TableSpec("codes", {"code": "string"}, primary_key=("code",))
    child_spec = TableSpec(
        "uses",
        {"id": "bigint", "code": "string"},
        ("id", "code"),
        foreign_keys=(ForeignKey("code", parent_spec),),
    )
    df = make_df(spark, child_spec, [(1, "a"), (1, "b"), (2, "b"), (2, "b"), (3, None)])
    assert constraints.inspect_rows(
        df, child_spec, {"codes": make_df(spark, parent_spec, [("a",)])}
    ) == constraints.ViolationCounts(
        offered_rows=5, key_violations=3, parent_violations=3
    )
