"""DuckDB reference queries for each streaming job's expected output over the full feed."""

from comptoir.jobs.feeds_sql import (
    HAS_PARENTS,
    IS_COMPLETE,
    PURCHASE_COLUMNS,
    VALID_SALES,
    merged_purchases_sql,
)
from comptoir.plans.catalog_sql import ARTICLE_CATEGORIES
from comptoir.plans.reports_sql import MEAN_LINE, REVENUE

ACCEPTED_SALES = (
    f"SELECT id_message, {PURCHASE_COLUMNS} FROM ({VALID_SALES}) WHERE {HAS_PARENTS}"
)

MONTHLY_CHANNEL_REVENUE = f"""
SELECT strftime(date_achat, '%Y-%m') AS mois, canal, count(*) AS nb_ventes, {REVENUE} AS ca_total
FROM ({merged_purchases_sql("true")}) GROUP BY ALL
"""

CATEGORY_REVENUE = f"""
SELECT saison, categorie, count(*) AS nb_ventes, {REVENUE} AS ca_total
FROM ({VALID_SALES}) NATURAL JOIN articles NATURAL JOIN ({ARTICLE_CATEGORIES})
WHERE saison IS NOT NULL GROUP BY ALL
"""

RFM_METRICS = f"""
SELECT id_client, (DATE '2024-07-01' - max(date_achat))::INT AS recence, count(*) AS frequence,
       {REVENUE} AS montant,
       montant > 500 AND sum(if(id_message IS NULL, prix_total, 0)) <= 500 AS nouveau_gros_client
FROM (FROM purchases UNION ALL BY NAME ({VALID_SALES}))
GROUP BY id_client HAVING count(id_message) > 0
"""

SLIDING_KPIS = f"""
SELECT time_bucket(INTERVAL 6 HOUR, make_timestamp(epoch_us(sent_at))) - to_hours(earlier) AS debut,
       count(*) AS nb_ventes, {REVENUE} AS ca_total, count(DISTINCT id_client) AS nb_clients,
       {MEAN_LINE} AS panier_moyen
FROM ({VALID_SALES}), range(0, 24, 6) shifts(earlier) GROUP BY ALL
"""

BASKET_SESSIONS = f"""
WITH sales AS (
    SELECT *, make_timestamp(epoch_us(sent_at)) AS moment,
           moment > lag(moment) OVER (PARTITION BY id_client ORDER BY moment) + INTERVAL 30 MINUTE
               AS opens
    FROM ({VALID_SALES})),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id_client ORDER BY moment) AS session
    FROM sales)
SELECT id_client, min(moment) AS debut, max(moment) AS fin, count(*) AS nb_lignes,
       sum(quantite)::BIGINT AS quantite, {REVENUE} AS montant
FROM numbered GROUP BY id_client, session
"""

DAILY_SALES = f"""
SELECT date_achat AS jour, count(*) AS nb_ventes, {REVENUE} AS ca_total
FROM ({VALID_SALES}) GROUP BY ALL
"""

DAILY_CLOSE = f"""
WITH arrivals AS (
    SELECT *, make_timestamp(epoch_us(arrived_at))::DATE AS arrived_on,
           make_timestamp(epoch_us(sent_at))::DATE AS sent_on, arrived_on > date_achat + 3 AS late
    FROM purchase_arrivals WHERE event_kind = 'sale' AND {IS_COMPLETE} AND quantite > 0),
sales AS (
    FROM arrivals
    QUALIFY row_number() OVER (PARTITION BY id_message ORDER BY arrived_at, id_arrival) = 1)
SELECT date_achat AS jour,
       date_achat + 3 < (SELECT max(least(arrived_on, sent_on)) FROM arrivals) AS cloture,
       count(*) FILTER (NOT late) AS nb_ventes,
       sum(if(late, 0, prix_total))::DECIMAL(20,2) AS ca_total,
       count(*) FILTER (late) AS nb_ajustements,
       sum(if(late, prix_total, 0))::DECIMAL(20,2) AS ca_ajustements
FROM sales GROUP BY date_achat
"""
