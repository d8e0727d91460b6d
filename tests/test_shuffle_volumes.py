"""Tests for shuffle volume and storage compression in large jobs. All people, addresses and crimes are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from blotter.integration.crosswalk import build_crosswalk
from blotter.integration.id_maps import CRIME_MAP, map_crimes
from blotter.integration.rules import DEFAULT_RULES
from blotter.models.linkage import link_people
from blotter.operators.admission import Admission
from blotter.sources import police
from blotter.sources.warehouse import CODEC_SETTING
from tests.support import bag, make_df, count_shuffled_rows

pytestmark = pytest.mark.usefixtures("tiny_partitions")

ROWS = 2_000


def test_linkage_does_not_shuffle_an_address_once_per_character(spark):
    people = spark.range(2 * ROWS).selectExpr(
        "id", "left(sha(string(id)), 16)", "md5(string(id))"
    )
    reporters = people.filter(f"id <= {ROWS}").toDF(
        "reporter_id", "reporter_name", "address"
    )
    witnesses = people.filter(f"id >= {ROWS}").toDF(
        "witness_id", "witness_name", "witness_address"
    )
    assert (
        count_shuffled_rows(
            spark, lambda: link_people(reporters, witnesses).pairs.collect()
        )
        < 25 * 2 * ROWS
    )


def test_new_witnesses_are_identified_and_assigned_ids_in_three_shuffles(spark):
    reporters = spark.range(ROWS).selectExpr(
        "id as reporter_id", "string(id) as reporter_name", "'x' as address"
    )
    witnesses = make_df(spark, police.WITNESS, [(1, "1", "x")])
    assert (
        count_shuffled_rows(
            spark, lambda: build_crosswalk(reporters, witnesses).new_witnesses.collect()
        )
        < 3.5 * ROWS
    )


def test_crimes_are_mapped_in_four_shuffles(spark):
    reports = spark.range(ROWS).selectExpr(
        "id", "timestampadd(second, id, timestamp_ntz '2020-01-01')", "1"
    )
    register = police.REGISTER.by_position(
        reports, ["crime_id", "reported_date", "location_id"]
    )
    existing_reports = reports.filter("id = 1000")
    crimes = police.CRIME.by_position(
        existing_reports, ["reported_crime_id", "date_reported", "fk2_station_id"]
    )
    location_dfs = [
        make_df(spark, spec, [(1, "Bala")])
        for spec in (police.LOCATION, police.STATION)
    ]
    tables = register, *location_dfs, crimes, make_df(spark, CRIME_MAP)
    assert (
        count_shuffled_rows(spark, lambda: map_crimes(*tables, DEFAULT_RULES).collect())
        < 4.5 * ROWS
    )


def test_writes_use_zstd_unless_codec_is_configured(spark, warehouse):
    def write_and_get_codecs():
        files = warehouse.replace(
            CRIME_MAP, make_df(spark, CRIME_MAP, [(1, 1)])
        ).inputFiles()
        return {Path(name).suffixes[-2] for name in files}

    assert write_and_get_codecs() == {".zstd"}
    spark.conf.set(CODEC_SETTING, "snappy")
    try:
        assert write_and_get_codecs() == {".snappy"}
    finally:
        spark.conf.unset(CODEC_SETTING)


def test_admitted_and_rejected_rows_share_one_ranking(spark):
    df = spark.range(ROWS + 5).selectExpr(f"id % {ROWS} as key", "id as value")

    def collect_admitted_and_rejected():
        admission = Admission(df, {"too_low": F.col("value") > 0}, ["value"]).settled()
        assert len(admission.admitted.collect()) == ROWS
        assert len(admission.rejected.collect()) == 5

    assert count_shuffled_rows(spark, collect_admitted_and_rejected) < 2.5 * ROWS


def test_shared_ranking_preserves_results_with_skewed_key(spark):
    df = spark.range(2 * ROWS).selectExpr(
        f"if(id < {ROWS}, null, id % 700) as key", "id % 5 + id % 3 as value"
    )
    admission = Admission(df, {"too_low": F.col("value") > 0}, ["value"])
    materialized = admission.settled()
    assert bag(materialized.admitted) == bag(admission.admitted)
    assert bag(materialized.rejected) == bag(admission.rejected)
