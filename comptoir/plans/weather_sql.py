"""DuckDB reference queries that define the expected results of the weather analyses."""

from comptoir.plans.catalog_sql import ARTICLE_CATEGORIES
from comptoir.plans.dashboard_sql import MATCHED_SALES
from comptoir.plans.reports_sql import REVENUE

WITH_READINGS = r"""
WITH bodies AS (
    SELECT *, if(http_status < 400 AND json_valid(payload), payload, '{}')::JSON AS body,
           row_number() OVER (PARTITION BY station ORDER BY fetched_at DESC, id_response DESC) = 1
               AS is_latest
    FROM weather_responses),
arrays AS (
    SELECT id_response, station, pays, is_latest, body ->> '$.daily.time[*]' AS days,
           body ->> '$.daily.temperature_2m_mean[*]' AS degrees,
           json_type(body, '$.daily.temperature_2m_mean[*]') AS kinds
    FROM bodies
    WHERE json_type(body, '$.daily.time') = 'ARRAY'
      AND json_type(body, '$.daily.temperature_2m_mean') = 'ARRAY'),
good AS MATERIALIZED (
    FROM arrays
    WHERE len(days) = len(degrees) AND list_has_all(['NULL', 'DOUBLE', 'BIGINT', 'UBIGINT'], kinds)
      AND len(days) = len([day FOR day IN days IF regexp_full_match(day, '\d{4}-\d\d-\d\d')
                                              AND try_cast(day AS DATE) >= DATE '0001-01-01'])),
readings AS (
    SELECT id_response, station, pays, is_latest, generate_subscripts(days, 1)::INT AS rang,
           unnest(days)::DATE AS jour, unnest(degrees)::DECIMAL(4,1) AS temperature
    FROM good),
fallback AS (
    SELECT annee::INT AS annee, mois::INT AS mois,
           [3, 4, 8, 12, 17, 21, 23, 22, 18, 13, 7, 4][mois]::DECIMAL(4,1) AS temp_mois
    FROM range(2020, 2024) years(annee), range(1, 13) months(mois)),
measured AS (
    SELECT station, year(jour)::INT AS annee, month(jour)::INT AS mois,
           (round_even(sum((temperature * 10)::INT) / nullif(count(temperature), 0), 0)::INT
            * 0.1)::DECIMAL(4,1) AS temp_mois
    FROM readings WHERE is_latest GROUP BY ALL)
"""

DAILY_TEMPERATURES = f"""
{WITH_READINGS} SELECT id_response, rang, station, jour, temperature FROM readings
"""

MONTHLY_TEMPERATURES = f"""
{WITH_READINGS}
SELECT *, false AS is_fallback FROM measured
UNION ALL SELECT station, fallback.*, true
FROM (FROM bodies ANTI JOIN good USING (id_response) WHERE is_latest), fallback
"""

PURCHASES_WITH_TEMPERATURE = f"""
{WITH_READINGS},
home AS (
    SELECT annee, mois, temp_mois FROM measured WHERE station = 'home'
    UNION ALL FROM fallback WHERE NOT EXISTS (FROM good WHERE is_latest AND station = 'home'))
FROM (SELECT id_transaction, id_client, date_achat, prix_total, year(date_achat)::INT AS annee,
             month(date_achat)::INT AS mois FROM purchases) NATURAL LEFT JOIN home
"""

TEMPERATURE_BAND_SALES = f"""
{WITH_READINGS},
bands AS (
    SELECT pays, jour AS date_achat,
           (5 * floor(sum((temperature * 10)::INT) / (50 * count(*))))::INT AS tranche_temp
    FROM readings WHERE is_latest AND temperature IS NOT NULL GROUP BY ALL)
SELECT tranche_temp, saison, count(*) AS nb_ventes, sum(quantite)::BIGINT AS quantite,
       {REVENUE} AS ca_total
{MATCHED_SALES} NATURAL LEFT JOIN bands GROUP BY ALL
"""

CATEGORY_TEMPERATURE_SLOPE = f"""
WITH observed AS (
    FROM ({PURCHASES_WITH_TEMPERATURE}) NATURAL JOIN purchases WHERE temp_mois IS NOT NULL),
sold AS (FROM observed NATURAL JOIN ({ARTICLE_CATEGORIES})),
points AS (
    SELECT categorie, annee, mois, temp_mois::DOUBLE AS x, coalesce({REVENUE}, 0)::DOUBLE AS y
    FROM (FROM (SELECT DISTINCT categorie FROM sold),
               (SELECT DISTINCT annee, mois, temp_mois FROM observed))
    NATURAL LEFT JOIN sold GROUP BY ALL)
SELECT categorie, count(*)::INT AS nb_mois,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS pente,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS constante,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation
FROM points GROUP BY categorie
"""
