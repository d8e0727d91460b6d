"""Tests for physical plan properties that large loads rely on and that results alone cannot verify."""

import re

import pytest
from pyspark.sql import functions as F

from blotter.integration import case_status, crosswalk, repairs, steps
from blotter.sources import police
from blotter.sources.inputs import read_tables
from blotter.star.admission import validate_crimes
from tests.support import get_physical_plan

pytestmark = pytest.mark.usefixtures("tiny_partitions")

CRIME_STEP_INPUTS = [
    police.REGISTER,
    police.LOCATION,
    police.OFFENCE,
    police.CRIME_TYPE,
    police.STATION,
    police.CRIME,
]


def admitted_crimes(*tables):
    return validate_crimes(*tables).admitted


@pytest.mark.parametrize(
    ("choose", "inputs"),
    [
        (admitted_crimes, [police.CRIME, police.STATION, police.CRIME_TYPE]),
        (crosswalk.person_per_reporter, [police.REPORTER]),
        (repairs.normalized_officers, [police.OFFICER, police.EMPLOYEE]),
        (repairs.one_crime_per_id, CRIME_STEP_INPUTS),
    ],
)
def test_deduplication_applies_window_group_limit_before_shuffle(
    spark, hostile_dir, choose, inputs
):
    plan = get_physical_plan(choose(*read_tables(spark, hostile_dir, *inputs)))
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*, 1, Partial", plan
    ), plan


def test_upsert_scans_register_once(spark, hostile_dir):
    crimes_df, register_df = read_tables(
        spark, hostile_dir, police.CRIME, police.REGISTER
    )
    merged_df = case_status.merge_register_statuses(
        case_status.CASE_STATUS.conform(crimes_df), register_df
    )
    merged_df.collect()
    final_plan, _, _ = get_physical_plan(merged_df).partition("== Initial Plan ==")
    assert final_plan.count("FileScan parquet [crime_id") == 1, final_plan


def test_crime_step_joins_register_once_per_join_key(spark, hostile_dir):
    plan = get_physical_plan(
        steps.new_crimes(*read_tables(spark, hostile_dir, *CRIME_STEP_INPUTS))
    )
    assert plan.count("Exchange hashpartitioning") < 15, plan
    assert plan.count("SortMergeJoin") == 5, plan


@pytest.mark.parametrize(
    "hot_table", [police.REGISTER, police.OFFENCE], ids=lambda spec: spec.name
)
def test_crime_step_uses_skew_join_for_hot_key_on_either_side(
    spark, sample_dir, hot_table
):
    tables = dict(
        zip(
            CRIME_STEP_INPUTS,
            read_tables(spark, sample_dir, *CRIME_STEP_INPUTS),
            strict=True,
        )
    )
    skewed_id = F.when(F.col("crime_id") % 3 == 0, -1).otherwise(F.col("crime_id"))
    # Rows with the same id compress well, so replicate them until their partition is large enough to count as skewed.
    copy_index = F.explode(
        F.expr(
            f"sequence(1, if(crime_id = -1, {100 if hot_table is police.OFFENCE else 9}, 1))"
        )
    )
    tables[hot_table] = (
        tables[hot_table]
        .withColumn("crime_id", skewed_id)
        .withColumn("copy", copy_index)
        .repartition(8)
    )
    crimes_df = steps.new_crimes(*tables.values())
    crimes_df.collect()
    assert re.search(
        r"SortMergeJoin\(skew=true\) \[coalesce\(crime_id", get_physical_plan(crimes_df)
    )
