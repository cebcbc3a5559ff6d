"""DuckDB reference queries defining the expected results of the standard reports."""

from comptoir.functions.money_sql import mean_sql
from comptoir.plans.catalog_sql import ARTICLE_CATEGORIES

REVENUE = "sum(prix_total)::DECIMAL(20,2)"
MEAN_LINE = mean_sql("sum(prix_total)", "count(*)")

PRICIEST_ARTICLES = """
FROM articles SELECT * EXCLUDE (saison, note_moyenne) WHERE saison = 'Été'
QUALIFY row_number() OVER (ORDER BY prix DESC, id_article) <= 10
"""

BIG_SPENDERS = f"""
FROM (SELECT id_client, count(*) AS nb_achats, {REVENUE} AS depense_totale
      FROM purchases GROUP BY ALL)
WHERE depense_totale > 500
"""

TOP_CUSTOMERS = f"""
FROM (SELECT id_client, pays, statut_membre, {REVENUE} AS depense_totale, count(*) AS nb_achats
      FROM customers JOIN purchases USING (id_client) GROUP BY ALL)
WHERE pays = 'France' QUALIFY row_number() OVER (ORDER BY depense_totale DESC, id_client) <= 10
"""

LATEST_SALES = f"""
FROM purchases NATURAL JOIN customers NATURAL JOIN articles NATURAL JOIN ({ARTICLE_CATEGORIES})
SELECT id_transaction, id_client, pays, nom AS article, saison, categorie, date_achat, prix_total,
       canal
QUALIFY row_number() OVER (ORDER BY date_achat DESC, id_transaction, id_group) <= 50
"""

COUNTRY_REVENUE = f"""
SELECT pays, count(*) AS nb_transactions, {REVENUE} AS ca_total,
       count(DISTINCT id_client) AS nb_clients,
       {mean_sql("ca_total", "nb_clients")} AS ca_par_client
FROM customers JOIN purchases USING (id_client) GROUP BY ALL
"""

ABOVE_SEASON_AVERAGE = f"""
SELECT id_article, nom, saison, prix, {mean_sql("prices", "n")}::DECIMAL(8,2) AS prix_moyen_saison
FROM (SELECT *, sum(prix) OVER season AS prices, count(*) OVER season AS n
      FROM articles WHERE saison IS NOT NULL WINDOW season AS (PARTITION BY saison))
WHERE prix * n > prices
"""

CHANNEL_SALES = f"""
SELECT canal, count(*) AS nb_commandes, {REVENUE} AS ca_total, {MEAN_LINE} AS panier_moyen
FROM purchases GROUP BY ALL
"""

SEASON_GROUP_SALES = f"""
SELECT saison, categorie AS nom_group, {REVENUE} AS ca_total, count(*) AS nb_ventes
FROM purchases NATURAL JOIN articles NATURAL JOIN ({ARTICLE_CATEGORIES}) GROUP BY ALL
"""

TOP_GROUP_PER_SEASON = f"""
SELECT DISTINCT ON (saison) * FROM ({SEASON_GROUP_SALES}) ORDER BY saison, ca_total DESC, nom_group
"""


def season_sales_sql(source: str) -> str:
    return f"""
    SELECT saison, count(*) AS nb_ventes, {REVENUE} AS chiffre_affaires, {MEAN_LINE} AS panier_moyen
    FROM {source} JOIN articles USING (id_article) GROUP BY ALL"""


SEASON_SALES = season_sales_sql("purchases")

ARTICLE_SALES = f"""
SELECT id_article, nom, saison, nom_group, count(*) AS nb_ventes, {REVENUE} AS ca_total
FROM purchases NATURAL JOIN articles
     NATURAL LEFT JOIN article_product_groups NATURAL LEFT JOIN product_groups
GROUP BY ALL
"""
