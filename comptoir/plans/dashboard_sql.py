"""DuckDB reference queries that define the expected dashboard results on the same tables."""

from comptoir.functions.money_sql import mean_sql
from comptoir.plans.reports_sql import REVENUE
from comptoir.plans.rfm_sql import BUYER_SEGMENTS

MATCHED_SALES = "FROM purchases NATURAL JOIN customers NATURAL JOIN articles"

SALES_WIDE = f"""
{MATCHED_SALES} NATURAL LEFT JOIN article_product_groups NATURAL LEFT JOIN product_groups
SELECT id_transaction, id_client, date_achat, prix_total, quantite, canal, nom AS article, saison,
       couleur, prix AS prix_unitaire, nom_group AS categorie, pays, statut_membre, age
"""

SALES_SLICE = f"""
FROM ({SALES_WIDE}) JOIN ({BUYER_SEGMENTS}) USING (id_client) SELECT * EXCLUDE (segment)
WHERE saison = 'Hiver' AND canal IN ('online', 'appli') AND pays = 'France'
  AND segment IN ('Champion', 'Fidèle')
"""

LINES_BY_GRAIN = f"""
SELECT 'category' AS grain, * EXCLUDE (categorie) FROM ({SALES_WIDE})
UNION ALL SELECT DISTINCT 'transaction', * EXCLUDE (categorie) FROM ({SALES_WIDE})
"""

DASHBOARD_KPIS = f"""
WITH cards AS (
    SELECT grain, coalesce({REVENUE}, 0) AS ca_total, count(id_transaction) AS nb_lignes,
           count(DISTINCT id_transaction) AS nb_transactions,
           count(DISTINCT id_client) AS nb_clients,
           coalesce({mean_sql("ca_total", "nb_lignes")}, 0) AS panier_moyen,
           coalesce({mean_sql("sum(prix_unitaire)", "nb_lignes")}, 0) AS prix_unitaire_moyen
    FROM (VALUES ('category'), ('transaction')) grains(grain)
    LEFT JOIN ({LINES_BY_GRAIN}) USING (grain) GROUP BY grain)
SELECT *, format('{{:,}} €', round_even(ca_total, 0)::BIGINT) AS ca_texte,
       format('{{:,.2f}} €', panier_moyen::DOUBLE) AS panier_texte,
       format('{{:,.2f}} €', prix_unitaire_moyen::DOUBLE) AS prix_texte,
       format('{{:,}}', nb_clients) AS clients_texte
FROM cards
"""

CHANNEL_SHARE = f"""
WITH channels AS (
    SELECT grain, canal, {REVENUE} AS prix_total,
           (sum(sum(prix_total)) OVER (PARTITION BY grain) * 100)::HUGEINT AS all_cents
    FROM ({LINES_BY_GRAIN}) GROUP BY grain, canal)
SELECT grain, canal, prix_total, {mean_sql("prix_total * 10000", "all_cents")} AS part_pct
FROM channels
"""

MONTHLY_REVENUE = f"""
SELECT grain, strftime(date_achat, '%Y-%m') AS mois, {REVENUE} AS prix_total
FROM ({LINES_BY_GRAIN}) GROUP BY ALL
"""

SEASON_CATEGORY_REVENUE = f"""
SELECT saison, categorie, {REVENUE} AS prix_total FROM ({SALES_WIDE})
WHERE saison IS NOT NULL AND categorie IS NOT NULL GROUP BY ALL
"""

TOP_CATEGORIES = f"""
SELECT categorie, {REVENUE} AS prix_total FROM ({SALES_WIDE})
WHERE categorie IS NOT NULL GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10
"""

SEGMENT_COUNTS = f"""
SELECT segment, count(*) AS nb_clients,
       CASE segment WHEN 'Champion' THEN '#a78bfa' WHEN 'Fidèle' THEN '#60a5fa'
            WHEN 'Potentiel' THEN '#34d399' WHEN 'À risque' THEN '#f59e0b'
            WHEN 'Inactif' THEN '#f87171' END AS couleur
FROM ({BUYER_SEGMENTS}) GROUP BY segment
"""

FACET_VALUES = f"""
WITH sales AS ({MATCHED_SALES}),
offered(facet, valeur) AS (
    SELECT 'saison', saison FROM sales UNION SELECT 'canal', canal FROM sales
    UNION SELECT 'pays', pays FROM sales UNION SELECT 'segment', segment FROM ({BUYER_SEGMENTS}))
SELECT *, (row_number() OVER (PARTITION BY facet ORDER BY valeur))::INT AS rang
FROM offered WHERE valeur IS NOT NULL
"""

REVENUE_RECONCILIATION = f"""
WITH shown AS (SELECT id_transaction, count(*) AS times FROM ({SALES_WIDE}) GROUP BY ALL),
lines AS (
    SELECT strftime(date_achat, '%Y-%m') AS mois, prix_total, coalesce(times, 0) AS times,
           id_article IN (SELECT id_article FROM article_product_groups) AS linked
    FROM purchases LEFT JOIN shown USING (id_transaction))
SELECT mois, {REVENUE} AS ca_total,
       sum(if(times = 0, prix_total, 0))::DECIMAL(20,2) AS ca_orphelin,
       sum(if(times > 0 AND NOT linked, prix_total, 0))::DECIMAL(20,2) AS ca_sans_groupe,
       sum(prix_total * greatest(times - 1, 0))::DECIMAL(20,2) AS ca_en_double,
       sum(prix_total * times)::DECIMAL(20,2) AS ca_dashboard
FROM lines GROUP BY mois
"""
