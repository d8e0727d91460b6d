"""DuckDB SQL reference queries for the matching jobs."""

from blotter.functions.sql import edits, key, with_ctes
from blotter.integration.sql import REPORTER_PERSONS, WITNESS_PERSONS

DUPLICATE_WITNESSES = with_ctes(
    """
    SELECT witness_id, min(witness_id) OVER (PARTITION BY name, address) AS survivor_id,
           (SELECT count(*) FROM pl_statement WHERE d_witness_id = witness_id) AS statements_moved
    FROM persons QUALIFY survivor_id <> witness_id
    """,
    persons=f"""
    FROM ({WITNESS_PERSONS}) WHERE name IS NOT NULL AND address IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY witness_id ORDER BY name, address) = 1
    """,
)

NEAREST_WITNESSES = f"""
FROM (SELECT reporter_id, witness_id, {edits('reporter.name', 'witness.name')} AS edit_distance
      FROM ({REPORTER_PERSONS}) reporter JOIN ({WITNESS_PERSONS}) witness USING (address)
      WHERE reporter.name IS NOT NULL AND witness.name IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY reporter_id ORDER BY edit_distance, witness_id) = 1
    AND edit_distance IN (1, 2)
"""


def _connected_components_sql(memberships_sql: str) -> str:
    """Build a query over (node, link) rows that labels each ``node`` with the lowest node in its component."""
    return f"""
    WITH RECURSIVE members(node, link) AS MATERIALIZED (SELECT DISTINCT * FROM ({memberships_sql})),
    labels(node, label) USING KEY (node) AS (
        SELECT DISTINCT node, node FROM members
        UNION ALL
        SELECT members.node, min(offer.label)
        FROM (SELECT link, min(label) AS label FROM labels JOIN members USING (node) GROUP BY link) offer
        JOIN members USING (link) JOIN recurring.labels held ON held.node = members.node
        WHERE offer.label < held.label GROUP BY members.node)
    FROM labels
    """


REPORTER_CLUSTERS = f"""
SELECT node AS reporter_id, label AS cluster_id, count(*) OVER (PARTITION BY label) AS cluster_size
FROM ({_connected_components_sql(f"SELECT reporter_id, length(name) || ':' || name || address FROM ({REPORTER_PERSONS})")})
"""

SPELLING_GROUPS = with_ctes(
    f"""
    SELECT spelling, offence_rows,
           first(spelling) OVER (PARTITION BY label ORDER BY offence_rows DESC, spelling) AS preferred_spelling,
           count(*) OVER (PARTITION BY label) AS group_spellings
    FROM spellings JOIN ({_connected_components_sql('FROM neighbours')}) ON spelling = node
    """,
    spellings=f"""
    SELECT {key('offence_type')} AS spelling, count(*) AS offence_rows FROM src_offence
    WHERE spelling IS NOT NULL GROUP BY 1
    """,
    # A character has at most four bytes, so the byte-level edit distance is a cheap prefilter.
    neighbours=f"""
    SELECT a.spelling AS own, b.spelling AS other FROM spellings a, spellings b
    WHERE CASE WHEN abs(length(a.spelling) - length(b.spelling)) <= 1 AND levenshtein(a.spelling, b.spelling) <= 4
          THEN {edits('a.spelling', 'b.spelling')} <= 1 END
    """,
)

CASE_GROUPS = with_ctes(
    """
    SELECT crime_id, group_id, group_crimes, group_witnesses
    FROM grouped JOIN (
        SELECT group_id, count(DISTINCT crime_id) AS group_crimes, count(DISTINCT witness_id) AS group_witnesses
        FROM grouped JOIN pairs USING (crime_id) GROUP BY 1) USING (group_id)
    """,
    pairs="""
    SELECT s_reported_crime_id AS crime_id, d_witness_id AS witness_id FROM pl_statement
    WHERE crime_id IS NOT NULL AND witness_id IS NOT NULL
    """,
    grouped=f"SELECT node AS crime_id, label AS group_id FROM ({_connected_components_sql('FROM pairs')})",
)
