"""DuckDB reference queries that define the expected results of the customer analyses."""

from comptoir.plans.catalog_sql import ARTICLE_CATEGORIES
from comptoir.plans.dashboard_sql import MATCHED_SALES
from comptoir.plans.reports_sql import REVENUE
from comptoir.plans.rfm_sql import BUYER_SEGMENTS, RFM_SEGMENTATION

CUSTOMER_PROFILES = f"""
WITH history AS (
    SELECT id_client, min(date_achat) AS premier_achat, max(date_achat) AS dernier_achat,
           count(id_transaction) AS nb_achats, count(DISTINCT id_article) AS nb_articles,
           coalesce({REVENUE}, 0) AS depense_totale
    FROM customers LEFT JOIN purchases USING (id_client) GROUP BY ALL),
channels AS (
    SELECT DISTINCT ON (id_client) id_client, canal AS canal_prefere
    FROM purchases GROUP BY id_client, canal ORDER BY count(*) DESC, canal),
categories AS (
    SELECT DISTINCT ON (id_client) id_client, categorie AS categorie_preferee
    FROM purchases NATURAL JOIN ({ARTICLE_CATEGORIES})
    GROUP BY id_client, categorie ORDER BY count(*) DESC, categorie)
FROM history NATURAL LEFT JOIN channels NATURAL LEFT JOIN categories
     NATURAL LEFT JOIN ({BUYER_SEGMENTS})
"""

SEGMENT_PROFILE = f"""
SELECT segment, statut_membre, count(*) AS nb_clients, sum(montant)::DECIMAL(20,2) AS ca_total,
       avg(age) AS age_moyen, avg(recence) AS recence_moyenne, avg(frequence) AS frequence_moyenne
FROM ({RFM_SEGMENTATION}) JOIN customers USING (id_client) GROUP BY ALL
"""

SEGMENT_CATEGORY_AFFINITY = f"""
SELECT *, (nb_ventes / sum(nb_ventes) OVER (PARTITION BY segment))
          / (sum(nb_ventes) OVER (PARTITION BY categorie) / sum(nb_ventes) OVER ()) AS lift
FROM (SELECT segment, categorie, count(*) AS nb_ventes, {REVENUE} AS ca_total
      FROM purchases NATURAL JOIN ({ARTICLE_CATEGORIES}) NATURAL JOIN ({BUYER_SEGMENTS})
      GROUP BY ALL)
"""

PROFILE_TOP_CATEGORIES = f"""
SELECT pays, statut_membre, tranche_age, saison,
       (row_number() OVER (PARTITION BY pays, statut_membre, tranche_age, saison
                           ORDER BY ca_total DESC, categorie))::INT AS rang,
       categorie, ca_total, nb_ventes, nb_clients
FROM (SELECT pays, statut_membre, (floor(age / 10) * 10)::INT AS tranche_age, saison, categorie,
             {REVENUE} AS ca_total, count(*) AS nb_ventes, count(DISTINCT id_client) AS nb_clients
      {MATCHED_SALES} NATURAL JOIN ({ARTICLE_CATEGORIES}) GROUP BY ALL)
QUALIFY rang <= 3
"""

REPURCHASE_INTERVALS = """
WITH days AS (
    SELECT *, date_achat - lag(date_achat) OVER (PARTITION BY id_client ORDER BY date_achat) AS gap
    FROM (SELECT DISTINCT id_client, date_achat FROM purchases))
SELECT id_client, count(*) AS nb_jours, max(gap)::INT AS ecart_max,
       median(gap)::DECIMAL(10,1) AS ecart_median,
       DATE '2024-01-01' - max(date_achat) > 2 * median(gap) AS en_retard
FROM days GROUP BY id_client HAVING count(*) >= 2
"""

SIGNUP_COHORTS = f"""
WITH members AS (
    SELECT *, strftime(date_inscription, '%Y-%m') AS cohorte,
           count(*) OVER (PARTITION BY cohorte) AS nb_inscrits FROM customers)
SELECT *, nb_actifs / nb_inscrits AS taux
FROM (SELECT cohorte, date_diff('month', date_inscription, date_achat)::INT AS anciennete,
             nb_inscrits, count(DISTINCT id_client) AS nb_actifs, {REVENUE} AS ca_total
      FROM members JOIN purchases USING (id_client) GROUP BY ALL)
"""
