"""DuckDB SQL reference queries for the output of the mart jobs."""

from blotter.functions.sql import code_list, key, title, trim_to_null, with_ctes

VALIDATED_STATIONS = """
SELECT station_id, nullif(station_name, '') AS station_name, fk1_area_id,
       CASE WHEN station_id IS NOT NULL AND station_name <> '' THEN 'good' ELSE 'bad' END AS verdict
FROM pl_station
"""

STATUS_VALIDATION_EXPR = """
CASE WHEN reported_crime_id IS NULL THEN 'bad' WHEN coalesce(crime_status, '') = '' THEN 'undecided'
     WHEN crime_status IN ('OPEN', 'CLOSED') THEN 'good' ELSE 'bad' END
"""

VALIDATED_STATUSES = f"""
SELECT reported_crime_id AS crime_id, nullif(crime_status, '') AS crime_status, {STATUS_VALIDATION_EXPR} AS verdict
FROM pl_reported_crime
"""

VALIDATED_CRIME_TYPES = f"""
SELECT code_id AS crime_type_id, nullif(code_text, '') AS crime_type_desc,
       CASE WHEN code_id IS NOT NULL AND code_text <> '' THEN 'good' ELSE 'bad' END AS verdict
FROM {code_list('pl_crime_type')}
"""

REPAIRED_STATUSES = f"""
SELECT reported_crime_id AS crime_id, crime_status AS raw_status, {key('crime_status')} AS status_desc,
       CASE WHEN crime_id IS NULL OR coalesce(status_desc, '') NOT IN ('OPEN', 'CLOSED') THEN 'bad'
            WHEN raw_status = status_desc THEN 'good' ELSE 'repaired' END AS verdict
FROM pl_reported_crime
"""


def _atomic_load_sql(
    source_sql: str, id_col: str, text_col: str, max_length: int
) -> str:
    check_sql = f"SELECT count(*) = count(DISTINCT {id_col}) AND coalesce(max(length({text_col})), 0) <= {max_length}"
    return with_ctes(
        f"FROM offered WHERE ({check_sql} FROM offered)", offered=source_sql
    )


STATION_DIMENSION = _atomic_load_sql(
    f"""
    SELECT station_id, {title('station_name')} AS station_name, fk1_area_id AS fk_area_id
    FROM ({VALIDATED_STATIONS}) WHERE verdict = 'good'
    """,
    "station_id",
    "station_name",
    100,
)

CRIME_TYPE_DIMENSION = _atomic_load_sql(
    f"""
    SELECT crime_type_id, {trim_to_null('crime_type_desc')} AS crime_type_desc
    FROM ({VALIDATED_CRIME_TYPES}) WHERE verdict = 'good'
    """,
    "crime_type_id",
    "crime_type_desc",
    50,
)

TIME_DIMENSION = """
SELECT row_number() OVER (ORDER BY date_reported) AS time_key, date_reported AS date_value,
       year(date_reported) AS year_val, month(date_reported) AS month_val, day(date_reported) AS day_val,
       quarter(date_reported) AS quarter_val
FROM pl_reported_crime GROUP BY date_reported HAVING date_reported IS NOT NULL
"""


def sample_facts_sql(
    source_sql: str, time_sql: str, station_sql: str, crime_type_sql: str
) -> str:
    """Build a query returning one sample fact per row of ``source_sql``, given the three dimension queries."""

    def round_robin_sql(dimension_sql: str, first_key: int) -> str:
        return f"coalesce(i % (SELECT nullif(count(*), 0) FROM ({dimension_sql})), i) + {first_key}"

    return f"""
    SELECT i + 1 AS reported_crime_id, {round_robin_sql(time_sql, 1)} AS time_key,
           {round_robin_sql(station_sql, 1)} AS fk_station_id, {round_robin_sql(crime_type_sql, 101)} AS fk_crime_type_id,
           ['CLOSED', 'OPEN'][i % 2 + 1] AS fk_status, 1::BIGINT AS number_of_cases
    FROM (SELECT row_number() OVER () - 1 AS i FROM ({source_sql}))
    """


SAMPLE_FACTS = sample_facts_sql(
    "FROM range(15)", TIME_DIMENSION, STATION_DIMENSION, CRIME_TYPE_DIMENSION
)
