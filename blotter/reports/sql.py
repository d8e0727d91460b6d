"""DuckDB SQL reference queries that define the expected output of each report."""

from blotter.functions.sql import (
    VALID_CASES,
    code_list,
    days,
    key,
    trim_to_null,
    with_ctes,
)
from blotter.star.sql import FACTS, STATION_DIMENSION

REGION_QUARTER_TOTALS = f"""
SELECT CASE grouping(region, year, quarter) WHEN 0 THEN 'quarter' WHEN 1 THEN 'year' WHEN 3 THEN 'region'
       ELSE 'total' END AS level,
       region, year, quarter, count(*) AS cases, count(*) FILTER (status_name = 'OPEN') AS open_cases,
       count(*) FILTER (status_name = 'CLOSED') AS closed_cases
FROM (SELECT region, year(full_date) AS year, quarter(full_date) AS quarter, status_name
      FROM ({FACTS}) JOIN ({STATION_DIMENSION}) USING (station_key))
GROUP BY ROLLUP (region, year, quarter)
"""

CASE_CUBE = f"""
SELECT grouping(crime_type_id, status, year) AS summed_over, crime_type_id, status, year, count(*) AS cases
FROM (SELECT fk1_crime_type_id AS crime_type_id, crime_status AS status, year(date_reported) AS year FROM {VALID_CASES})
GROUP BY CUBE (crime_type_id, status, year)
"""

TOP_CRIME_TYPES = with_ctes(
    f"""
    SELECT station_id, year,
           row_number() OVER (PARTITION BY station_id, year ORDER BY cases DESC, crime_type_id) AS place,
           crime_type_id,
           (SELECT min({trim_to_null('code_text')}) FROM {code_list('pl_crime_type')}
            WHERE code_id = crime_type_id) AS crime_type_desc,
           cases, cases / sum(cases) OVER (PARTITION BY station_id, year) AS share
    FROM counts WHERE COLUMNS(*) IS NOT NULL QUALIFY place <= 3
    """,
    counts=f"""
    SELECT fk2_station_id AS station_id, year(date_reported) AS year, fk1_crime_type_id AS crime_type_id,
           count(*) AS cases
    FROM {VALID_CASES} GROUP BY ALL
    """,
)

MONTHLY_TREND = with_ctes(
    """
    SELECT *, sum(cases) OVER (PARTITION BY crime_type_id, year(month_start) ORDER BY month_start)::BIGINT
                  AS year_to_date,
           sum(cases) OVER (by_month ROWS 11 PRECEDING)::BIGINT AS trailing_12,
           lag(cases, 12) OVER by_month AS cases_year_before, cases / nullif(cases_year_before, 0) AS year_on_year
    FROM monthly WINDOW by_month AS (PARTITION BY crime_type_id ORDER BY month_start)
    """,
    reports=f"""
    SELECT reported_crime_id, fk1_crime_type_id AS crime_type_id,
           date_trunc('month', date_reported)::DATE AS month_start
    FROM {VALID_CASES} WHERE crime_type_id IS NOT NULL AND date_reported IS NOT NULL
    """,
    months="SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM reports",
    grid="SELECT crime_type_id, unnest((FROM months))::DATE AS month_start FROM reports GROUP BY 1",
    monthly="""
    SELECT crime_type_id, month_start, count(reported_crime_id) AS cases
    FROM grid LEFT JOIN reports USING (crime_type_id, month_start) GROUP BY ALL
    """,
)

MONTHLY_BACKLOG = with_ctes(
    """
    SELECT station_id, month_start, count(*) FILTER (opens = month_start) AS opened,
           count(*) FILTER (closes = month_start) AS closed,
           count(*) FILTER (opens <= month_start) - count(*) FILTER (closes <= month_start) AS backlog
    FROM grid JOIN spans USING (station_id) GROUP BY ALL
    """,
    spans=f"""
    SELECT fk2_station_id AS station_id, date_trunc('month', date_reported) AS opens,
           CASE WHEN crime_status = 'CLOSED' THEN date_trunc('month', date_closed) END AS closes
    FROM {VALID_CASES}
    WHERE station_id IS NOT NULL AND opens IS NOT NULL AND (crime_status = 'OPEN' OR date_closed >= date_reported)
    """,
    grid="""
    SELECT station_id,
           unnest(generate_series(min(opens), (SELECT max(opens) FROM spans), INTERVAL 1 MONTH))::DATE AS month_start
    FROM spans GROUP BY 1
    """,
)

DAILY_SPIKES = with_ctes(
    """
    FROM (SELECT *, coalesce(sum(cases) OVER (PARTITION BY station_id ORDER BY report_day
                    RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0)::BIGINT AS prior_cases
          FROM daily)
    WHERE cases >= 2 AND 28 * cases > 3 * prior_cases AND report_day >= (SELECT min(report_day) + 28 FROM daily)
    """,
    daily=f"""
    SELECT fk2_station_id AS station_id, date_reported::DATE AS report_day, count(*) AS cases FROM {VALID_CASES}
    WHERE station_id IS NOT NULL AND report_day IS NOT NULL GROUP BY ALL
    """,
)


def _quantile_sql(probability: float) -> str:
    position = f"((timed_cases - 1) * {probability}::DOUBLE)"
    low, high = (
        f"durations[{round_func}({position})::BIGINT + 1]"
        for round_func in ("floor", "ceil")
    )
    return f"{low} + ({high} - {low}) * ({position} - floor({position}))"


CLOSURE_PERFORMANCE = with_ctes(
    f"SELECT * EXCLUDE (durations), {_quantile_sql(0.5)} AS median_days, {_quantile_sql(0.9)} AS p90_days FROM yearly",
    timed=f"""
    SELECT *, CASE WHEN crime_status = 'CLOSED' AND date_closed >= date_reported
              THEN {days('date_reported', 'date_closed')} END AS duration
    FROM {VALID_CASES} WHERE fk2_station_id IS NOT NULL AND date_reported IS NOT NULL
    """,
    yearly="""
    SELECT fk2_station_id AS station_id, year(date_reported) AS year, count(*) AS cases,
           count(*) FILTER (crime_status = 'CLOSED') AS closed_cases, closed_cases / cases AS closure_rate,
           count(duration) AS timed_cases, list(duration ORDER BY duration NULLS LAST) AS durations
    FROM timed GROUP BY 1, 2
    """,
)

OPEN_CASE_AGES = f"""
SELECT fk2_station_id AS station_id, count(*) AS open_cases, count(*) FILTER (age BETWEEN 0 AND 30) AS age_0_30,
       count(*) FILTER (age BETWEEN 31 AND 90) AS age_31_90, count(*) FILTER (age BETWEEN 91 AND 365) AS age_91_365,
       count(*) FILTER (age > 365) AS age_over_365, count(*) FILTER (date_reported IS NULL) AS undated,
       count(*) FILTER (NOT staffed) AS unallocated
FROM (SELECT *, (SELECT max(date_reported)::DATE FROM pl_reported_crime) - date_reported::DATE AS age,
             EXISTS (FROM pl_work_allocation
                     WHERE s_reported_crime_id = reported_crime_id AND d_emp_id IS NOT NULL) AS staffed
      FROM {VALID_CASES} WHERE crime_status = 'OPEN')
GROUP BY 1
"""

_CRIME_STATEMENTS_SUBQUERY = (
    "FROM pl_statement WHERE s_reported_crime_id = reported_crime_id"
)
_CRIME_ALLOCATIONS_SUBQUERY = (
    "FROM pl_work_allocation WHERE s_reported_crime_id = reported_crime_id"
)

CASE_SUMMARIES = f"""
SELECT *, (epoch_us(first_work_start) - epoch_us(date_reported)) / 3600000000.0::DOUBLE AS wait_hours
FROM (SELECT *, (SELECT count(*) {_CRIME_STATEMENTS_SUBQUERY}) AS statements,
             (SELECT count(DISTINCT d_witness_id) {_CRIME_STATEMENTS_SUBQUERY}) AS witnesses,
             (SELECT count(DISTINCT d_emp_id) {_CRIME_ALLOCATIONS_SUBQUERY}) AS officers,
             (SELECT min(work_start_date) {_CRIME_ALLOCATIONS_SUBQUERY}) AS first_work_start
      FROM (SELECT reported_crime_id, min(date_reported) AS date_reported FROM pl_reported_crime GROUP BY 1)
      WHERE reported_crime_id IS NOT NULL)
"""

CASELOADS = with_ctes(
    "SELECT *, rank() OVER (PARTITION BY emp_grade ORDER BY open_crimes DESC) AS grade_rank FROM loads",
    still_open="""
    SELECT reported_crime_id FROM pl_reported_crime WHERE crime_status = 'OPEN'
    EXCEPT SELECT reported_crime_id FROM pl_reported_crime WHERE crime_status = 'CLOSED'
    """,
    loads="""
    SELECT *, (SELECT count(DISTINCT s_reported_crime_id) FROM pl_work_allocation WHERE d_emp_id = emp_id) AS crimes,
           (SELECT count(DISTINCT s_reported_crime_id) FROM pl_work_allocation
            WHERE d_emp_id = emp_id AND s_reported_crime_id IN (FROM still_open)) AS open_crimes,
           (SELECT count(DISTINCT s_reported_crime_id) FROM pl_work_allocation
            WHERE lead_police_officer = emp_id) AS led_crimes
    FROM (SELECT emp_id, max(emp_grade) AS emp_grade FROM pl_police_employee GROUP BY 1) WHERE emp_id IS NOT NULL
    """,
)

PEAK_CONCURRENCY = with_ctes(
    """
    SELECT emp_id, sum(starts)::BIGINT AS periods, max(held)::BIGINT AS peak_load,
           first(instant ORDER BY held DESC, instant) AS peak_from,
           sum(micros) FILTER (held > 0)::BIGINT / 86400000000.0::DOUBLE AS busy_days
    FROM loads GROUP BY 1
    """,
    horizon="SELECT max(greatest(work_start_date, work_end_date)) FROM pl_work_allocation",
    spans="""
    FROM (SELECT d_emp_id AS emp_id, work_start_date AS begins, coalesce(work_end_date, (FROM horizon)) AS ends
          FROM (SELECT DISTINCT * EXCLUDE (work_desc, lead_police_officer) FROM pl_work_allocation))
    WHERE emp_id IS NOT NULL AND ends > begins
    """,
    loads="""
    SELECT emp_id, instant, count(*) FILTER (step = 1) AS starts, sum(sum(step)) OVER in_order AS held,
           epoch_us(lead(instant) OVER in_order) - epoch_us(instant) AS micros
    FROM (SELECT emp_id, unnest([begins, ends]) AS instant, unnest([1, -1]) AS step FROM spans)
    GROUP BY emp_id, instant WINDOW in_order AS (PARTITION BY emp_id ORDER BY instant)
    """,
)

OFFENCE_ASSOCIATIONS = with_ctes(
    """
    SELECT a.offence AS offence_a, b.offence AS offence_b, count(*) AS crimes_both, a.crimes AS crimes_a,
           b.crimes AS crimes_b,
           count(*) * (SELECT count(DISTINCT crime_id) FROM contents) / (a.crimes * b.crimes) AS lift
    FROM contents a JOIN contents b USING (crime_id) WHERE a.offence < b.offence
    GROUP BY a.offence, b.offence, a.crimes, b.crimes HAVING count(*) >= 2
    """,
    contents=f"""
    SELECT *, count(*) OVER (PARTITION BY offence) AS crimes
    FROM (SELECT DISTINCT crime_id, {key('offence_type')} AS offence FROM src_offence) WHERE COLUMNS(*) IS NOT NULL
    """,
)

LOCATION_SERIES = with_ctes(
    """
    SELECT location_id, min(reported_date) AS first_reported, max(reported_date) AS last_reported, count(*) AS reports
    FROM (SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY location_id ORDER BY reported_date) AS series
          FROM breaks)
    GROUP BY location_id, series HAVING count(*) >= 3
    """,
    breaks="""
    SELECT *, reported_date - INTERVAL 7 DAY
              > lag(reported_date) OVER (PARTITION BY location_id ORDER BY reported_date) AS is_break
    FROM (SELECT DISTINCT location_id, crime_id, reported_date FROM src_crime_register) WHERE COLUMNS(*) IS NOT NULL
    """,
)
