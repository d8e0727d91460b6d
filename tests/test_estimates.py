"""Tests that approximate results stay within their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from blotter.estimates import jobs, sketches
from blotter.functions.sql import VALID_CASES, days, key
from tests.support import connect_duckdb, get_expected_rows


def test_distinct_reporters(spark, data_sets):
    exact_counts_sql = """
    SELECT ['year', 'location', NULL, 'total'][grouping(location_id, year) + 1], location_id, year,
           count(DISTINCT reporter_id), count(*)
    FROM (SELECT location_id, year(reported_date) AS year, reporter_id FROM src_crime_register)
    WHERE COLUMNS(*) IS NOT NULL GROUP BY ROLLUP (location_id, year)
    """
    for data_dir in data_sets:
        exact_counts = {
            row[:3]: row[3:] for row in get_expected_rows(data_dir, exact_counts_sql)
        }
        estimates = jobs.approx_distinct_reporters(spark, data_dir).collect()
        assert len(estimates) == len(exact_counts)
        for row in estimates:
            reporter_count, report_count = exact_counts[row[:3]]
            assert row.reporters == pytest.approx(reporter_count, rel=0.05, abs=1)
            assert row.report_rows == report_count


def test_closing_time_quantiles(spark, data_sets):
    durations_sql = f"""
    SELECT fk1_crime_type_id, list_sort(list({days('date_reported', 'date_closed')})) FROM {VALID_CASES}
    WHERE crime_status = 'CLOSED' AND date_closed >= date_reported GROUP BY 1
    """
    for data_dir in data_sets:
        with connect_duckdb(data_dir) as connection:
            durations_by_type = dict(connection.sql(durations_sql).fetchall())
        estimates = jobs.approx_closing_time_quantiles(spark, data_dir).collect()
        assert len(estimates) == len(durations_by_type)
        for row in estimates:
            durations = durations_by_type[row.crime_type_id]
            assert row.closed_cases == len(durations)
            for name, p in sketches.CLOSING_QUANTILES.items():
                min_rank = math.floor((p - 0.005) * len(durations))
                max_rank = math.ceil((p + 0.005) * len(durations))
                assert (
                    durations[max(min_rank, 1) - 1]
                    <= row[name]
                    <= durations[max_rank - 1]
                )


def test_dominant_references(spark, data_sets):
    exact_counts_sql = """
    SELECT name, value, count(*), (SELECT count(*) FROM src_crime_register)
    FROM (UNPIVOT src_crime_register ON location_id, reporter_id, police_id) GROUP BY 1, 2
    """
    for data_dir in data_sets:
        estimates = {
            row[:2]: row
            for row in jobs.approx_dominant_references(spark, data_dir).collect()
        }
        for column, value, row_count, total in get_expected_rows(
            data_dir, exact_counts_sql
        ):
            if row := estimates.pop((column, value), None):
                assert row_count >= 0.005 * total
                assert (row.estimated_rows, row.total_rows) == (
                    pytest.approx(row_count, abs=0.005 * total),
                    total,
                )
            else:
                assert row_count < 0.01 * total
        assert not estimates


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    value = (
        F.when(bucket < 10, -1).when(bucket < 14, -2).when(bucket >= 300, F.col("id"))
    )
    (row,) = sketches.estimate_frequent_values(
        spark.range(500_000).select(value.alias("v")), ["v"]
    ).collect()
    assert (row.id_value, row.estimated_rows) == (-1, pytest.approx(5_000, abs=250))


def test_merge_overlap(spark, data_sets):
    key_queries = {
        "crime": (
            "SELECT reported_date FROM src_crime_register",
            "SELECT date_reported FROM pl_reported_crime",
        ),
        "witness": (
            f"SELECT {key('reporter_name')}, {key('address')} FROM src_crime_reporter",
            f"SELECT {key('witness_name')}, {key('witness_address')} FROM pl_witness",
        ),
    }
    for data_dir in data_sets:
        estimates = jobs.approx_merge_overlap(spark, data_dir).collect()
        assert sorted(row.entity for row in estimates) == sorted(key_queries)
        for row in estimates:
            source, master = (
                {k for k in get_expected_rows(data_dir, query) if None not in k}
                for query in key_queries[row.entity]
            )
            assert row.source_keys == pytest.approx(len(source), rel=0.03, abs=2)
            assert row.master_keys == pytest.approx(len(master), rel=0.03, abs=2)
            assert row.shared_keys == pytest.approx(
                len(source & master), abs=max(2, 0.03 * len(source | master))
            )


def test_key_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    estimate = sketches.estimate_key_overlap(
        spark.range(1_000_000), spark.range(700_000, 1_200_000)
    ).first()
    assert tuple(estimate) == pytest.approx((1_000_000, 500_000, 300_000), rel=0.03)
