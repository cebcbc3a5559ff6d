"""DuckDB reference queries for export metrics and report row counts."""

from comptoir.jobs.database_sql import LOAD_COUNTS
from comptoir.plans import reports_sql

EXPORT_METRICS = f"""
WITH texts(entity, text) AS (
    SELECT 'customers', unnest([statut_membre, pays]) FROM customers
    UNION ALL SELECT 'product_groups', unnest([nom_group, description]) FROM product_groups
    UNION ALL SELECT 'articles', unnest([nom, couleur, saison]) FROM articles
    UNION ALL SELECT 'articles', NULL FROM articles WHERE note_moyenne IS NULL
    UNION ALL SELECT 'purchases', canal FROM purchases),
measures AS (
    SELECT entity, count(*) - count(nullif(text, '')) AS blanks, sum(length(text)) AS letters
    FROM texts GROUP BY ALL)
SELECT entity, n_rows, coalesce(blanks, 0) AS n_nulls, coalesce(letters, 0)::BIGINT AS n_chars,
       amount
FROM ({LOAD_COUNTS}) NATURAL LEFT JOIN measures
"""

REPORT_ROW_COUNTS = f"""
SELECT 'priciest_articles' AS report, count(*) AS n_rows FROM ({reports_sql.PRICIEST_ARTICLES})
UNION ALL SELECT 'big_spenders', count(*) FROM ({reports_sql.BIG_SPENDERS})
UNION ALL SELECT 'latest_sales', count(*) FROM ({reports_sql.LATEST_SALES})
UNION ALL SELECT 'country_revenue', count(*) FROM ({reports_sql.COUNTRY_REVENUE})
UNION ALL SELECT 'above_season_average', count(*) FROM ({reports_sql.ABOVE_SEASON_AVERAGE})
UNION ALL SELECT 'channel_sales', count(*) FROM ({reports_sql.CHANNEL_SALES})
UNION ALL SELECT 'top_group_per_season', count(*) FROM ({reports_sql.TOP_GROUP_PER_SEASON})
UNION ALL SELECT 'season_sales_view', count(*) FROM ({reports_sql.SEASON_SALES})
"""
