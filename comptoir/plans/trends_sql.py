"""DuckDB reference queries defining the expected time series."""

from comptoir.plans.reports_sql import REVENUE

CALENDAR = """
SELECT unnest(generate_series(min(date_achat), max(date_achat), INTERVAL 1 DAY))::DATE AS jour
FROM purchases
"""

MONTHLY_GROWTH = f"""
WITH grid AS (
    SELECT DISTINCT canal, strftime(jour, '%Y-%m') AS mois
    FROM ({CALENDAR}), (SELECT DISTINCT canal FROM purchases)),
series AS (
    SELECT canal, mois, coalesce({REVENUE}, 0) AS ca_total
    FROM grid NATURAL LEFT JOIN (SELECT *, strftime(date_achat, '%Y-%m') AS mois FROM purchases)
    GROUP BY ALL)
SELECT *, (sum(ca_total) OVER (PARTITION BY canal, mois[:4] ORDER BY mois))::DECIMAL(20,2)
              AS ca_cumul_annee,
       lag(ca_total, 12) OVER (PARTITION BY canal ORDER BY mois) AS ca_an_precedent,
       if(ca_an_precedent > 0, (ca_total - ca_an_precedent) / ca_an_precedent, NULL) AS croissance
FROM series
"""

ROLLING_ACTIVE_BUYERS = f"""
WITH visits AS (
    SELECT id_client, date_achat, sum(prix_total) AS prix_total,
           min(date_achat) OVER (PARTITION BY id_client) AS first_day
    FROM purchases GROUP BY id_client, date_achat)
SELECT jour, count(DISTINCT id_client) AS nb_clients, coalesce({REVENUE}, 0) AS ca_total,
       count(DISTINCT id_client) FILTER (first_day = jour) AS nb_nouveaux
FROM ({CALENDAR}) LEFT JOIN visits ON date_achat BETWEEN jour - 89 AND jour GROUP BY jour
"""
