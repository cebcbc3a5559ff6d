"""DuckDB reference queries for the expected output of the load jobs, over the same tables."""

from comptoir.plans.quality_sql import WITH_CELLS
from comptoir.plans.rfm_sql import stored_scores_sql

ALL_OR_NOTHING_AUDIT = f"""
{WITH_CELLS},
faulty AS (
    SELECT id_file, line_no FROM records WHERE fault IS NOT NULL
    UNION SELECT id_file, line_no FROM dangling
    UNION SELECT id_file, line_no FROM keyed
          QUALIFY count(*) OVER (PARTITION BY entity, key_name, key_value) > 1),
audit AS (
    SELECT entity, count(records.line_no) AS n_records, count(faulty.line_no) AS n_faulty
    FROM (SELECT DISTINCT entity FROM declared) LEFT JOIN records USING (entity)
    LEFT JOIN faulty USING (id_file, line_no) GROUP BY ALL)
SELECT *, if(published, n_records, 0) AS n_stored
FROM (SELECT *, bool_and(n_faulty = 0 AND entity IN (SELECT entity FROM csv_lines)) OVER ()
                    AS published FROM audit)
"""

WITH_OUTCOMES = f"""
{WITH_CELLS},
conflicts AS (
    SELECT DISTINCT id_file, line_no, true AS in_conflict FROM keyed WHERE fault IS NULL
    QUALIFY count(DISTINCT content) OVER (PARTITION BY entity, key_name, key_value) > 1),
screened AS MATERIALIZED (
    SELECT *, CASE WHEN fault IS NOT NULL THEN fault WHEN in_conflict THEN 'conflict'
                   WHEN row_number() OVER (PARTITION BY entity, content, fault) > 1 THEN 'repeat'
              END AS rejection
    FROM records NATURAL LEFT JOIN conflicts),
orphans AS (
    SELECT DISTINCT id_file, line_no, 'orphan' AS orphaned
    FROM pointers ANTI JOIN (FROM screened WHERE rejection IS NULL) parents
         ON parents.entity = parent AND content[1] = value),
outcomes AS (
    SELECT entity, content, coalesce(rejection, orphaned, 'loaded') AS outcome
    FROM screened NATURAL LEFT JOIN orphans)
"""

RECORD_OUTCOMES = f"""
{WITH_OUTCOMES} SELECT entity, outcome, count(*) AS n_records FROM outcomes GROUP BY ALL
"""

DELIVERY_SCORES = f"""
{WITH_OUTCOMES},
loaded AS (
    SELECT content[2]::BIGINT AS id_client, content[4]::DATE AS date_achat,
           content[6]::DECIMAL(10,2) AS prix_total
    FROM outcomes WHERE entity = 'purchases' AND outcome = 'loaded')
{stored_scores_sql("loaded")}
"""
