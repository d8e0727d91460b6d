"""DuckDB reference queries for the expected output of the star schema jobs."""

from blotter.functions.sql import (
    VALID_CASES,
    code_list,
    union_all,
    title,
    trim_to_null,
    with_ctes,
)

_TYPES = code_list("pl_crime_type")
_CALENDAR_FIELDS = ", ".join(
    f"{part}(full_date) AS {part}" for part in ("year", "month", "day", "quarter")
)

TIME_DIMENSION = f"""
SELECT row_number() OVER (ORDER BY full_date) AS time_key, full_date, {_CALENDAR_FIELDS}
FROM (SELECT DISTINCT date_reported AS full_date FROM pl_reported_crime) WHERE full_date IS NOT NULL
"""

STATION_DIMENSION = with_ctes(
    f"""
    SELECT row_number() OVER (ORDER BY station_id) AS station_key, station_id, name AS station_name,
           (SELECT min(code_text) FROM {code_list('pl_area')}
            WHERE code_id = fk1_area_id AND length(code_text) BETWEEN 1 AND 20) AS region
    FROM winners
    """,
    winners=f"""
    FROM (SELECT *, {title('station_name')} AS name FROM pl_station)
    WHERE station_id IS NOT NULL AND length(station_name) BETWEEN 1 AND 20
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY name, fk1_area_id NULLS LAST) = 1
    """,
)

STATUS_DIMENSION = f"""
SELECT row_number() OVER (ORDER BY crime_status) AS status_key, crime_status AS status_name
FROM {VALID_CASES} GROUP BY crime_status
"""

CRIME_TYPE_DIMENSION = f"""
SELECT code_id AS crime_type_key, min({trim_to_null('code_text')}) AS crime_type_name FROM {_TYPES}
WHERE code_id IS NOT NULL AND code_text <> '' AND length(trim(code_text, ' ')) <= 20 GROUP BY 1
"""

_VALIDATED_CRIMES = with_ctes(
    """
    SELECT * EXCLUDE (fault), coalesce(fault, CASE WHEN row_number() OVER (
        PARTITION BY reported_crime_id, fault ORDER BY fk1_crime_type_id, fk2_station_id, date_reported, crime_status
    ) > 1 THEN 'repeated_id' END) AS reason
    FROM faults
    """,
    faults=f"""
    SELECT reported_crime_id, date_reported, crime_status, fk1_crime_type_id, fk2_station_id, CASE
        WHEN reported_crime_id IS NULL THEN 'missing_id'
        WHEN coalesce(crime_status, '') NOT IN ('OPEN', 'CLOSED') THEN 'bad_status'
        WHEN date_reported IS NULL THEN 'missing_time'
        WHEN station_key IS NULL THEN 'unknown_station'
        WHEN crime_type_key IS NULL THEN 'unknown_type' END AS fault
    FROM pl_reported_crime LEFT JOIN ({STATION_DIMENSION}) ON fk2_station_id = station_id
    LEFT JOIN ({CRIME_TYPE_DIMENSION}) ON fk1_crime_type_id = crime_type_key
    """,
)

FACTS = f"""
SELECT reported_crime_id AS crime_id, station_key, time_key, status_key, fk1_crime_type_id AS crime_type_key,
       1::BIGINT AS number_of_cases, station_id, full_date, status_name
FROM ({_VALIDATED_CRIMES}) JOIN ({STATION_DIMENSION}) ON fk2_station_id = station_id
JOIN ({TIME_DIMENSION}) ON date_reported = full_date JOIN ({STATUS_DIMENSION}) ON crime_status = status_name
WHERE reason IS NULL
"""

REJECTED_CRIMES = f"FROM ({_VALIDATED_CRIMES}) WHERE reason IS NOT NULL"

CALENDAR = with_ctes(
    f"""
    SELECT row_number() OVER (ORDER BY full_date) AS time_key, full_date, {_CALENDAR_FIELDS},
           count(date_reported) AS reports
    FROM every_day LEFT JOIN pl_reported_crime ON date_reported::DATE = full_date GROUP BY full_date
    """,
    every_day="""
    SELECT unnest(generate_series(min(date_reported)::DATE, max(date_reported), INTERVAL 1 DAY))::DATE AS full_date
    FROM pl_reported_crime
    """,
)

EXTENDED_TIME_DIMENSION = with_ctes(
    f"""
    SELECT row_number() OVER (ORDER BY is_new, full_date) AS time_key, full_date, {_CALENDAR_FIELDS}, is_new
    FROM (SELECT full_date, bool_and(in_batch) AS is_new FROM times WHERE full_date IS NOT NULL GROUP BY 1)
    """,
    times=union_all(
        "SELECT date_reported AS full_date, false AS in_batch FROM pl_reported_crime",
        "SELECT reported_date, true FROM src_crime_register",
    ),
)


def _build_inferred_members_sql(dimension: str, column: str, known_ids_sql: str) -> str:
    return f"""
    SELECT '{dimension}' AS dimension, {column} AS member_id, 'Unknown' AS member_name, count(*) AS cases,
           min(date_reported) AS first_reported
    FROM {VALID_CASES} ANTI JOIN ({known_ids_sql}) members(id) ON {column} = id WHERE {column} IS NOT NULL GROUP BY {column}
    """


MISSING_MEMBERS = union_all(
    _build_inferred_members_sql(
        "station",
        "fk2_station_id",
        "SELECT station_id FROM pl_station WHERE station_name <> ''",
    ),
    _build_inferred_members_sql(
        "crimetype",
        "fk1_crime_type_id",
        f"SELECT code_id FROM {_TYPES} WHERE code_text <> ''",
    ),
)

NUMBERED_CRIMES = """
SELECT row_number() OVER (ORDER BY date_reported NULLS LAST, reported_crime_id NULLS LAST) AS sequence_no,
       reported_crime_id, date_reported
FROM pl_reported_crime
"""

WEIGHTED_CRIME_TYPES = with_ctes(
    "SELECT *, 1 / count(*) OVER (PARTITION BY crime_id) AS weight FROM types",
    judged=_VALIDATED_CRIMES,
    types="""
    SELECT DISTINCT reported_crime_id AS crime_id, other.fk1_crime_type_id AS crime_type_key,
           other.fk1_crime_type_id = fact.fk1_crime_type_id AS is_primary
    FROM judged fact JOIN judged other USING (reported_crime_id, date_reported)
    WHERE fact.reason IS NULL AND (other.reason IS NULL OR other.reason = 'repeated_id')
    """,
)
