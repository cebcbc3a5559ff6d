"""DuckDB reference queries defining the expected dashboard snapshot and sales cube."""

from comptoir.functions.money_sql import mean_sql
from comptoir.plans.dashboard_sql import MATCHED_SALES, SALES_WIDE
from comptoir.plans.reports_sql import MEAN_LINE, REVENUE
from comptoir.plans.rfm_sql import BUYER_SEGMENTS

DASHBOARD_SNAPSHOT = f"""
WITH scored AS ({BUYER_SEGMENTS}),
wide AS (FROM ({SALES_WIDE}) JOIN scored USING (id_client)),
chosen AS (
    SELECT id_filter, wide.* FROM dashboard_filters f, wide
    WHERE (coalesce(f.saison, 'Toutes') = 'Toutes' OR f.saison = wide.saison)
      AND (coalesce(f.pays, 'Tous') = 'Tous' OR f.pays = wide.pays)
      AND (coalesce(len(canaux), 0) = 0 OR list_contains(canaux, canal))
      AND (coalesce(len(segments), 0) = 0 OR list_contains(segments, segment))),
cards AS (
    SELECT id_filter, {REVENUE} AS ca, count(id_client) AS n, count(DISTINCT id_client) AS buyers,
           sum(prix_unitaire) AS prices
    FROM dashboard_filters LEFT JOIN chosen USING (id_filter) GROUP BY ALL),
figures(id_filter, figure, label_1, label_2, valeur) AS (
    SELECT id_filter, 'saison_categorie', saison, categorie, {REVENUE} FROM chosen
    WHERE saison IS NOT NULL AND categorie IS NOT NULL GROUP BY ALL
    UNION ALL SELECT id_filter, 'canal', canal, NULL, {REVENUE} FROM chosen GROUP BY ALL
    UNION ALL SELECT id_filter, 'mois', strftime(date_achat, '%Y-%m'), NULL, {REVENUE}
              FROM chosen GROUP BY ALL
    UNION ALL SELECT id_filter, 'top_categories', categorie, NULL, {REVENUE} AS ca FROM chosen
              WHERE categorie IS NOT NULL GROUP BY id_filter, categorie
              QUALIFY row_number() OVER (PARTITION BY id_filter ORDER BY ca DESC, categorie) <= 10
    UNION ALL SELECT id_filter, 'segments', segment, NULL, count(*) FROM dashboard_filters, scored
              WHERE coalesce(len(segments), 0) = 0 OR list_contains(segments, segment) GROUP BY ALL
    UNION ALL SELECT id_filter, 'ca_total', NULL, NULL, ca FROM cards
    UNION ALL SELECT id_filter, 'nb_lignes', NULL, NULL, n FROM cards
    UNION ALL SELECT id_filter, 'nb_clients', NULL, NULL, buyers FROM cards
    UNION ALL SELECT id_filter, 'panier_moyen', NULL, NULL, {mean_sql("ca", "n")} FROM cards
    UNION ALL SELECT id_filter, 'prix_unitaire_moyen', NULL, NULL, {mean_sql("prices", "n")}
              FROM cards)
SELECT * REPLACE (coalesce(valeur, 0)::DECIMAL(20,2) AS valeur) FROM figures
"""

SALES_CUBE = f"""
SELECT grouping(saison, canal, pays, segment)::INT AS niveau, saison, canal, pays, segment,
       count(*) AS nb_ventes, {REVENUE} AS ca_total, count(DISTINCT id_client) AS nb_clients,
       {MEAN_LINE} AS panier_moyen
{MATCHED_SALES} JOIN ({BUYER_SEGMENTS}) USING (id_client)
GROUP BY CUBE (saison, canal, pays, segment) HAVING count(*) > 0
"""
