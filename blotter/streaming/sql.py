"""DuckDB reference queries for each stream's expected output once all rows have arrived.

The crime stream produces the same rows as the batch step, ``blotter.integration.sql.NEW_CRIMES``. Which ID the
witness stream keeps for a person depends on arrival order; within a single batch it keeps the lowest.
"""

from blotter.functions.sql import key
from blotter.integration.sql import REPORTERS_AS_WITNESSES
from blotter.mart.sql import STATUS_VALIDATION_EXPR

DISTINCT_NEW_WITNESSES = f"""
SELECT min(new.witness_id) AS witness_id, new.witness_name, new.witness_address, new.witness_type_id
FROM ({REPORTERS_AS_WITNESSES}) new ANTI JOIN pl_witness known
ON new.witness_name IS NOT DISTINCT FROM nullif(known.witness_name, '')
AND new.witness_address IS NOT DISTINCT FROM nullif(known.witness_address, '')
GROUP BY ALL
"""

RELEASED_STATEMENTS = """
SELECT *, 'Initial Report' AS statement_type, 'Wales' AS statement_location
FROM (SELECT crime_id + 1000 AS s_reported_crime_id, reporter_id + 500 AS d_witness_id
      FROM src_crime_register SEMI JOIN src_crime_reporter USING (reporter_id) WHERE crime_id IS NOT NULL
      EXCEPT SELECT s_reported_crime_id, d_witness_id FROM pl_statement)
"""

STATUS_QUALITY = f"""
SELECT {STATUS_VALIDATION_EXPR} AS verdict, nullif(crime_status, '') AS crime_status, count(*) AS row_count,
       max(date_reported) AS latest_reported
FROM pl_reported_crime GROUP BY 1, 2
"""

CURRENT_CASE_STATE = f"""
SELECT crime_id, CASE WHEN bool_or(is_closed) THEN 'CLOSED' ELSE 'OPEN' END AS crime_status,
       min(reported_date) AS date_reported, max(closed_date) FILTER (is_closed) AS date_closed, count(*) AS rows_seen
FROM (SELECT *, {key('crime_status')} = 'CLOSED' AS is_closed FROM src_crime_register)
WHERE crime_id IS NOT NULL GROUP BY crime_id
"""

DAILY_REGION_REPORTS = """
SELECT region_id, reported_date::DATE AS report_day, count(DISTINCT crime_id) AS crimes,
       min(reported_date) AS first_reported, max(reported_date) AS last_reported
FROM src_crime_register
LEFT JOIN (SELECT location_id, min(region_id) AS region_id FROM src_location GROUP BY 1) USING (location_id)
WHERE crime_id IS NOT NULL AND reported_date IS NOT NULL GROUP BY 1, 2
"""
