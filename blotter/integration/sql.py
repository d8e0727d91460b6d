"""DuckDB reference queries for the expected output of the merge steps and audits."""

from blotter.functions.sql import (
    code_list,
    key,
    union_all,
    title,
    trim_to_null,
    with_ctes,
)

_TYPES = code_list("pl_crime_type")
_STATUS = f"CASE WHEN {key('crime_status')} = 'CLOSED' THEN 'CLOSED' ELSE 'OPEN' END"
_CLOSING = f"CASE WHEN {key('crime_status')} = 'CLOSED' THEN closed_date END"
_GRADE = "CASE WHEN officer_rank < 3 THEN 1 WHEN officer_rank IN (3, 4) THEN 3 ELSE 5 END::BIGINT"
_OFFICER_NAME = "concat(first_name, ' ', middle_name, ' ', last_name)"

REPORTER_PERSONS = f"""
SELECT reporter_id, {key('reporter_name')} AS name, {key('address')} AS address
FROM src_crime_reporter WHERE reporter_id IS NOT NULL
"""

WITNESS_PERSONS = f"""
SELECT witness_id, {key('witness_name')} AS name, {key('witness_address')} AS address
FROM pl_witness WHERE witness_id IS NOT NULL
"""

NEW_AREAS = f"""
SELECT code_id AS area_id, {title('code_text')} AS area_name
FROM {code_list('src_region')} ANTI JOIN {code_list('pl_area')} USING (code_id)
"""

NEW_CRIME_TYPES = f"""
SELECT row_number() OVER (ORDER BY offence_type) + 500 AS crime_type_id,
       {title(trim_to_null('offence_type'))} AS crime_type_desc
FROM (SELECT offence_type FROM src_offence WHERE offence_type <> '' GROUP BY ALL)
ANTI JOIN {_TYPES} ON {key('offence_type')} = {key('code_text')}
"""

NEW_STATIONS = f"""
SELECT * FROM (SELECT location_id + 1000 AS station_id, {title(trim_to_null('city_name'))} AS station_name,
                      region_id AS fk1_area_id FROM src_location)
WHERE station_id <> ALL (SELECT station_id FROM pl_station) GROUP BY ALL
"""

NEW_EMPLOYEES = f"""
SELECT * FROM (SELECT officer_id + 2000 AS emp_id, {title(trim_to_null(_OFFICER_NAME))} AS emp_name,
                      {_GRADE} AS emp_grade FROM src_officer)
ANTI JOIN pl_police_employee USING (emp_name)
"""

REPORTERS_AS_WITNESSES = f"""
SELECT reporter_id + 500 AS witness_id, {title(trim_to_null('reporter_name'))} AS witness_name,
       {trim_to_null('address')} AS witness_address, 800::BIGINT AS witness_type_id
FROM src_crime_reporter WHERE reporter_id IS NOT NULL
"""

NEW_WITNESSES = f"FROM ({REPORTERS_AS_WITNESSES}) ANTI JOIN pl_witness USING (witness_name, witness_address)"

MERGED_CRIME_TYPES = union_all(f"FROM {_TYPES}", NEW_CRIME_TYPES)
MERGED_WITNESSES = union_all("FROM pl_witness", NEW_WITNESSES)
MERGED_EMPLOYEES = union_all("FROM pl_police_employee", NEW_EMPLOYEES)
MERGED_STATIONS = union_all("FROM pl_station", NEW_STATIONS)

NEW_CRIMES = with_ctes(
    f"""
    SELECT crime_id + 1000 AS reported_crime_id, reported_date AS date_reported, {_STATUS} AS crime_status,
           {_CLOSING} AS date_closed, coalesce(type_id, 110) AS fk1_crime_type_id,
           coalesce(station_id, 22) AS fk2_station_id
    FROM reports JOIN cities USING (location_id) LEFT JOIN src_offence USING (crime_id)
    LEFT JOIN type_ids ON type_key = {key('offence_type')} LEFT JOIN station_ids ON station_name = city
    """,
    reports="FROM src_crime_register ANTI JOIN pl_reported_crime ON reported_date = date_reported",
    cities=f"SELECT location_id, {title(trim_to_null('city_name'))} AS city FROM src_location",
    type_ids=f"SELECT {key('code_text')} AS type_key, min(code_id) AS type_id FROM ({MERGED_CRIME_TYPES}) GROUP BY 1",
    station_ids=f"SELECT station_name, min(station_id) AS station_id FROM ({MERGED_STATIONS}) GROUP BY 1",
)

MERGED_CRIMES = union_all("FROM pl_reported_crime", NEW_CRIMES)

NEW_STATEMENTS = f"""
SELECT *, 'Initial Report' AS statement_type, 'Wales' AS statement_location
FROM (SELECT crime_id + 1000 AS s_reported_crime_id, reporter_id + 500 AS d_witness_id FROM src_crime_register)
SEMI JOIN ({MERGED_CRIMES}) ON s_reported_crime_id = reported_crime_id
SEMI JOIN ({MERGED_WITNESSES}) ON d_witness_id = witness_id
ANTI JOIN pl_statement USING (s_reported_crime_id, d_witness_id)
"""

NEW_ALLOCATIONS = f"""
FROM (SELECT crime_id + 1000 AS s_reported_crime_id, police_id + 2000 AS d_emp_id,
             'Wales Crime Investigation' AS work_desc, d_emp_id AS lead_police_officer,
             reported_date AS work_start_date,
             coalesce(closed_date, reported_date + INTERVAL 30 DAY) AS work_end_date
      FROM src_crime_register)
SEMI JOIN ({MERGED_CRIMES}) ON s_reported_crime_id = reported_crime_id
SEMI JOIN ({MERGED_EMPLOYEES}) ON d_emp_id = emp_id
ANTI JOIN pl_work_allocation USING (s_reported_crime_id, d_emp_id)
"""

NORMALIZED_CRIME_TYPES = f"""
SELECT row_number() OVER (ORDER BY match_key) + (SELECT greatest(max(code_id), 500) FROM {_TYPES}) AS crime_type_id,
       match_key, {title('match_key')} AS crime_type_desc, spellings, offence_rows
FROM (SELECT {key('offence_type')} AS match_key, count(DISTINCT offence_type) AS spellings, count(*) AS offence_rows
      FROM src_offence GROUP BY 1)
ANTI JOIN {_TYPES} ON match_key = {key('code_text')}
WHERE match_key IS NOT NULL
"""

STATIONS_BY_CITY = with_ctes(
    f"""
    SELECT city_key, min(location_id) + 1000 AS station_id, {title('city_key')} AS station_name,
           (SELECT region_id FROM candidates same WHERE same.city_key = candidates.city_key AND region_id IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS fk1_area_id,
           count(DISTINCT location_id) AS locations
    FROM candidates GROUP BY city_key
    """,
    candidates=f"""
    FROM (SELECT *, {key('city_name')} AS city_key FROM src_location)
    ANTI JOIN pl_station named ON city_key = {key('named.station_name')}
    ANTI JOIN pl_station numbered ON location_id + 1000 = numbered.station_id
    WHERE location_id IS NOT NULL AND city_key IS NOT NULL
    """,
)

NORMALIZED_OFFICERS = f"""
SELECT name_key, emp_id, {title('name_key')} AS emp_name, emp_grade
FROM (SELECT regexp_replace({key(_OFFICER_NAME)}, ' +', ' ', 'g') AS name_key, officer_id + 2000 AS emp_id,
             {_GRADE} AS emp_grade FROM src_officer)
ANTI JOIN (SELECT regexp_replace({key('emp_name')}, ' +', ' ', 'g') AS name_key FROM pl_police_employee)
USING (name_key)
WHERE emp_id IS NOT NULL AND name_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY emp_id, emp_grade) = 1
"""

DEDUPLICATED_CRIMES = with_ctes(
    """
    FROM winners ANTI JOIN pl_reported_crime same_id USING (reported_crime_id)
    ANTI JOIN pl_reported_crime same_event USING (date_reported, fk2_station_id)
    """,
    station_ids=f"""
    SELECT location_id, coalesce(min(station_id), 22) AS fk2_station_id
    FROM src_location LEFT JOIN pl_station ON {key('city_name')} = {key('station_name')} GROUP BY 1
    """,
    type_ids=f"""
    SELECT crime_id, min(code_id) AS type_id
    FROM src_offence JOIN {_TYPES} ON {key('offence_type')} = {key('code_text')} GROUP BY 1
    """,
    candidates=f"""
    SELECT crime_id + 1000 AS reported_crime_id, reported_date AS date_reported, {_STATUS} AS crime_status,
           {_CLOSING} AS date_closed, coalesce(type_id, 110) AS fk1_crime_type_id, fk2_station_id
    FROM src_crime_register JOIN station_ids USING (location_id) LEFT JOIN type_ids USING (crime_id)
    WHERE crime_id IS NOT NULL AND reported_date IS NOT NULL
    """,
    winners="""
    FROM candidates QUALIFY row_number() OVER (
        PARTITION BY reported_crime_id
        ORDER BY crime_status, date_closed DESC NULLS LAST, date_reported, fk2_station_id) = 1
    """,
)

WITNESS_ID_MAP = with_ctes(
    """
    SELECT *, coalesce(known_witness_id, (SELECT coalesce(max(witness_id), 0) FROM pl_witness)
              + dense_rank() OVER (PARTITION BY known_witness_id ORDER BY first_reporter_id)) AS witness_id
    FROM resolved
    """,
    chosen=f"""
    FROM ({REPORTER_PERSONS})
    QUALIFY row_number() OVER (PARTITION BY reporter_id ORDER BY name NULLS LAST, address NULLS LAST) = 1
    """,
    known=f"SELECT name, address, min(witness_id) AS known_witness_id FROM ({WITNESS_PERSONS}) GROUP BY ALL",
    resolved="""
    SELECT reporter_id, known_witness_id,
           min(reporter_id) OVER (PARTITION BY chosen.name, chosen.address) AS first_reporter_id
    FROM chosen LEFT JOIN known
    ON chosen.name IS NOT DISTINCT FROM known.name AND chosen.address IS NOT DISTINCT FROM known.address
    """,
)

_REPORT_OUTCOMES = """
SELECT *, CASE
    WHEN EXISTS (FROM pl_reported_crime WHERE reported_crime_id = crime_id + 1000 AND date_reported = reported_date)
    THEN 'already_loaded'
    WHEN reported_date IN (SELECT date_reported FROM pl_reported_crime) THEN 'hidden_by_time'
    WHEN location_id IN (SELECT location_id FROM src_location) THEN 'loaded'
    ELSE 'unknown_location' END AS outcome
FROM src_crime_register
"""

STATEMENTS_BY_IDENTITY = with_ctes(
    """
    SELECT *, 'Initial Report' AS statement_type, 'Wales' AS statement_location
    FROM pairs ANTI JOIN pl_statement USING (s_reported_crime_id, d_witness_id)
    """,
    mapped=f"""
    SELECT reporter_id, coalesce(min(witness_id), reporter_id + 500) AS d_witness_id
    FROM ({REPORTER_PERSONS}) LEFT JOIN ({WITNESS_PERSONS}) USING (name, address) GROUP BY 1
    """,
    pairs=f"""
    SELECT DISTINCT crime_id + 1000 AS s_reported_crime_id, d_witness_id
    FROM ({_REPORT_OUTCOMES}) JOIN mapped USING (reporter_id)
    WHERE crime_id IS NOT NULL AND outcome IN ('already_loaded', 'loaded')
    """,
)

UPSERTED_STATUSES = with_ctes(
    """
    SELECT reported_crime_id, date_reported, coalesce(new_status, old_status) AS crime_status,
           CASE WHEN new_status IS NULL THEN old_closing ELSE new_closing END AS date_closed,
           CASE WHEN stored IS NULL THEN 'inserted'
                WHEN crime_status IS DISTINCT FROM old_status OR date_closed IS DISTINCT FROM old_closing
                THEN 'updated' ELSE 'unchanged' END AS action
    FROM target FULL JOIN changes USING (reported_crime_id, date_reported)
    """,
    target="""
    SELECT reported_crime_id, date_reported, crime_status AS old_status, date_closed AS old_closing, true AS stored
    FROM pl_reported_crime
    """,
    changes=f"""
    SELECT crime_id + 1000 AS reported_crime_id, reported_date AS date_reported,
           min({_STATUS}) AS new_status, max({_CLOSING}) AS new_closing
    FROM src_crime_register WHERE crime_id IS NOT NULL AND reported_date IS NOT NULL GROUP BY 1, 2
    """,
)

LOAD_OUTCOMES = f"""
SELECT crime_id, reported_date, location_id, outcome,
       CASE WHEN outcome = 'loaded' THEN places * coalesce(offences, 1) ELSE 0 END AS rows_written
FROM ({_REPORT_OUTCOMES})
LEFT JOIN (SELECT location_id, count(*) AS places FROM src_location GROUP BY 1) USING (location_id)
LEFT JOIN (SELECT crime_id, count(*) AS offences FROM src_offence GROUP BY 1) USING (crime_id)
"""

STATEMENT_OUTCOMES = f"""
SELECT crime_id, reporter_id, CASE
    WHEN crime_id IS NULL OR reporter_id IS NULL THEN 'missing_id'
    WHEN NOT EXISTS (FROM ({MERGED_CRIMES}) WHERE reported_crime_id = crime_id + 1000)
    THEN 'crime_not_in_master'
    WHEN NOT EXISTS (FROM ({MERGED_WITNESSES}) WHERE witness_id = reporter_id + 500)
    THEN 'witness_not_in_master'
    WHEN EXISTS (FROM pl_statement
                 WHERE s_reported_crime_id = crime_id + 1000 AND d_witness_id = reporter_id + 500)
    THEN 'already_linked' ELSE 'linked' END AS outcome
FROM src_crime_register
"""

ALLOCATION_OUTCOMES = f"""
SELECT crime_id, police_id, CASE
    WHEN crime_id IS NULL OR police_id IS NULL THEN 'missing_id'
    WHEN NOT EXISTS (FROM ({MERGED_CRIMES}) WHERE reported_crime_id = crime_id + 1000)
    THEN 'crime_not_in_master'
    WHEN NOT EXISTS (FROM ({MERGED_EMPLOYEES}) WHERE emp_id = police_id + 2000)
    THEN 'employee_not_in_master'
    WHEN EXISTS (FROM pl_work_allocation
                 WHERE s_reported_crime_id = crime_id + 1000 AND d_emp_id = police_id + 2000)
    THEN 'already_linked' ELSE 'linked' END AS outcome
FROM src_crime_register
"""

ALLOCATIONS_BY_NAME = with_ctes(
    """
    SELECT s_reported_crime_id, d_emp_id, 'Wales Crime Investigation' AS work_desc, d_emp_id AS lead_police_officer,
           min(reported_date) AS work_start_date,
           coalesce(max(closed_date), min(reported_date) + INTERVAL 30 DAY) AS work_end_date
    FROM links ANTI JOIN pl_work_allocation USING (s_reported_crime_id, d_emp_id)
    GROUP BY s_reported_crime_id, d_emp_id
    """,
    namesakes=f"""
    SELECT officer_id, min(emp_id) AS d_emp_id FROM src_officer JOIN pl_police_employee
    ON regexp_replace({key(_OFFICER_NAME)}, ' +', ' ', 'g') = regexp_replace({key('emp_name')}, ' +', ' ', 'g')
    WHERE emp_id IS NOT NULL GROUP BY officer_id
    """,
    links="""
    SELECT crime_id + 1000 AS s_reported_crime_id, d_emp_id, reported_date, closed_date
    FROM src_crime_register JOIN namesakes ON police_id = officer_id
    SEMI JOIN pl_reported_crime ON reported_crime_id = crime_id + 1000 AND date_reported = reported_date
    """,
)


def _build_collisions_query(
    entity: str, offset: int, source_query: str, master_query: str
) -> str:
    per_id_template = "SELECT id, count(*) AS n, list(value) AS held FROM ({}) rows(id, value) GROUP BY id"
    return f"""
    SELECT '{entity}' AS entity, s.id AS source_id, m.id AS master_id, s.n AS source_rows, m.n AS master_rows
    FROM ({per_id_template.format(source_query)}) s JOIN ({per_id_template.format(master_query)}) m ON m.id = s.id + {offset}
    WHERE NOT list_has_any(s.held, m.held)
    """


def _build_name_keys_query(id_column: str, name_expr: str, table: str) -> str:
    return f"SELECT {id_column}, nullif(upper(replace({name_expr}, ' ', '')), '') FROM {table}"


ID_COLLISIONS = union_all(
    _build_collisions_query(
        "crime",
        1000,
        "SELECT crime_id, reported_date FROM src_crime_register",
        "SELECT reported_crime_id, date_reported FROM pl_reported_crime",
    ),
    _build_collisions_query(
        "station",
        1000,
        _build_name_keys_query("location_id", "city_name", "src_location"),
        _build_name_keys_query("station_id", "station_name", "pl_station"),
    ),
    _build_collisions_query(
        "officer",
        2000,
        _build_name_keys_query("officer_id", _OFFICER_NAME, "src_officer"),
        _build_name_keys_query("emp_id", "emp_name", "pl_police_employee"),
    ),
    _build_collisions_query(
        "witness",
        500,
        _build_name_keys_query("reporter_id", "reporter_name", "src_crime_reporter"),
        _build_name_keys_query("witness_id", "witness_name", "pl_witness"),
    ),
)

AMBIGUOUS_CITIES = with_ctes(
    """
    SELECT city, candidate_stations, chosen_station_id, count(DISTINCT places.location_id) AS locations,
           count(report.location_id) AS register_rows,
           count(*) FILTER (report.location_id + 1000 <> chosen_station_id) AS redirected_rows
    FROM places JOIN shared USING (city) LEFT JOIN src_crime_register report USING (location_id) GROUP BY ALL
    """,
    places=f"""
    SELECT DISTINCT location_id, {title(trim_to_null('city_name'))} AS city FROM src_location WHERE location_id IS NOT NULL
    """,
    shared=f"""
    SELECT station_name AS city, count(DISTINCT station_id) AS candidate_stations, min(station_id) AS chosen_station_id
    FROM ({MERGED_STATIONS}) GROUP BY 1 HAVING candidate_stations > 1
    """,
)

LEAD_VERSIONS = with_ctes(
    """
    SELECT crime_id, row_number() OVER by_time AS version, lead_police_officer, valid_from,
           lead(valid_from) OVER by_time AS valid_to, valid_to IS NULL AS is_current
    FROM changes WINDOW by_time AS (PARTITION BY crime_id ORDER BY valid_from)
    """,
    starts=f"""
    SELECT s_reported_crime_id AS crime_id, work_start_date AS valid_from,
           min(lead_police_officer) AS lead_police_officer
    FROM ({union_all('FROM pl_work_allocation', NEW_ALLOCATIONS)})
    WHERE crime_id IS NOT NULL AND valid_from IS NOT NULL AND lead_police_officer IS NOT NULL GROUP BY 1, 2
    """,
    changes="""
    FROM starts
    QUALIFY lag(lead_police_officer) OVER (PARTITION BY crime_id ORDER BY valid_from)
            IS DISTINCT FROM lead_police_officer
    """,
)
