"""Tests for report boundary conditions, using synthetic rows with hand-computed results."""

import datetime

from blotter.reports import officers, patterns, progress, volumes
from blotter.sources.police import ALLOCATION, CRIME, EMPLOYEE, OFFENCE, REGISTER
from tests.records import parse_timestamp
from tests.support import bag, make_df


def day(offset, **timedelta_kwargs):
    return parse_timestamp("2024-01-01 00:00:00") + datetime.timedelta(
        days=offset, **timedelta_kwargs
    )


def crimes(spark, *case_dates):
    """Build one crime at station 5 per (reported, closed) pair. Crimes without a closing date are open."""
    rows = [
        (crime_id, reported_at, "CLOSED" if closed_at else "OPEN", closed_at, 101, 5)
        for crime_id, (reported_at, closed_at) in enumerate(case_dates)
    ]
    return make_df(spark, CRIME, rows)


def test_adjacent_periods_do_not_overlap(spark):
    periods = [(1, 0, 2), (2, 2, 4), (3, 3, 4), (3, 3, 4), (4, 8, None), (5, 10, 9)]
    rows = [
        (crime_id, 7, None, None, day(start), end and day(end))
        for crime_id, start, end in periods
    ]
    assert bag(officers.peak_concurrency(make_df(spark, ALLOCATION, rows))) == bag(
        [(7, 4, 2, day(3), 6.0)]
    )


def test_open_caseload_excludes_crimes_with_any_closed_row(spark):
    employees_df = make_df(
        spark, EMPLOYEE, [(1, "A", 1), (1, "A", 3), (2, "B", 3), (3, "C", 3)]
    )
    allocations_df = make_df(
        spark, ALLOCATION, [(10, 1, None, 2), (10, 1, None, 2), (11, 2, None, 2)]
    )
    statuses_df = make_df(
        spark,
        CRIME,
        [
            (10, None, "OPEN"),
            (10, None, "closed"),
            (11, None, "OPEN"),
            (11, None, "CLOSED"),
        ],
    )
    caseloads_df = officers.caseloads(employees_df, allocations_df, statuses_df)
    assert bag(caseloads_df) == bag(
        [(1, 3, 1, 1, 0, 1), (2, 3, 1, 0, 2, 2), (3, 3, 0, 0, 0, 2)]
    )


def test_series_continues_across_gap_of_exactly_seven_days(spark):
    timestamps = [day(0), day(7), day(14), day(21, seconds=1), day(22)]
    register_df = make_df(
        spark,
        REGISTER,
        [
            (crime_id, reported_at, None, None, 1)
            for crime_id, reported_at in enumerate(timestamps)
        ]
        * 2,
    )
    assert bag(patterns.location_series(register_df)) == bag([(1, day(0), day(14), 3)])


def test_lift_is_ratio_of_observed_to_expected_cooccurrence(spark):
    offences = [
        (1, "a"),
        (1, "B"),
        (1, "b "),
        (2, "A"),
        (2, "B"),
        (2, "C"),
        (3, "A"),
        (4, "C"),
        (5, " "),
    ]
    assert bag(patterns.offence_associations(make_df(spark, OFFENCE, offences))) == bag(
        [("A", "B", 2, 3, 2, 4 / 3)]
    )


def test_quantiles_interpolate_and_skip_negative_durations(spark):
    cases_df = crimes(
        spark, (day(1), day(1)), (day(1), day(11)), (day(1), day(0)), (day(1), None)
    )
    assert bag(progress.closure_performance(cases_df)) == bag(
        [(5, 2024, 4, 3, 0.75, 2, 5.0, 9.0)]
    )


def test_age_band_bounds_are_inclusive(spark):
    cases_df = crimes(
        spark,
        *((day(-age, hours=23), None) for age in (0, 30, 31, 90, 91, 365, 366)),
        (None, None)
    )
    allocations_df = make_df(spark, ALLOCATION, [(0, 1), (1, None)])
    assert bag(progress.open_case_ages(cases_df, allocations_df)) == bag(
        [(5, 8, 2, 2, 2, 1, 1, 7)]
    )


def test_backlog_carries_over_empty_months_and_ignores_closures_after_last_report_month(
    spark,
):
    backlog_df = volumes.compute_monthly_backlog(
        crimes(spark, (day(0), day(65)), (day(1), day(200)), (day(70), None))
    )
    assert [row[2:] for row in backlog_df.sort("month_start").collect()] == [
        (2, 0, 2),
        (0, 0, 2),
        (1, 1, 2),
    ]


def test_spike_detection_requires_four_weeks_of_history(spark):
    cases_df = crimes(
        spark, *((day(offset), None) for offset in (0, 27, 27, 28, 28, 90))
    )
    assert bag(volumes.detect_daily_spikes(cases_df)) == bag(
        [(5, day(28).date(), 2, 3)]
    )


def test_year_to_date_total_resets_in_january_but_trailing_year_does_not(spark):
    trend_df = volumes.compute_monthly_trend(
        crimes(spark, (day(0), None), (day(0), None), (day(40), None), (day(366), None))
    )
    assert max(trend_df.collect()) == (101, datetime.date(2025, 1, 1), 1, 1, 2, 2, 0.5)
