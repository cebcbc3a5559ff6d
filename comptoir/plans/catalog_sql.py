"""DuckDB reference queries that define the expected results of the catalogue analyses."""

ARTICLE_CATEGORIES = """
SELECT id_article, id_group, nom_group AS categorie
FROM article_product_groups JOIN product_groups USING (id_group)
"""

ARTICLE_PRICE_QUINTILES = """
WITH sorted AS (SELECT list(prix ORDER BY prix) AS prices, count(*) AS n FROM articles),
edges AS (
    SELECT k, 1 + k * (n - 1) // 5 AS below,
           prices[below] + (prices[least(below + 1, n)] - prices[below])
                           * (k * (n - 1) % 5)::INT * 0.2 AS edge
    FROM sorted, range(6) numbers(k)),
banded AS (
    SELECT id_article, prix, min(k)::INT AS quintile
    FROM articles JOIN edges ON k >= 1 AND edge >= prix GROUP BY ALL)
SELECT banded.*, low.edge::DECIMAL(10,3) AS borne_basse, high.edge::DECIMAL(10,3) AS borne_haute
FROM banded JOIN edges low ON low.k = quintile - 1 JOIN edges high ON high.k = quintile
"""

ARTICLE_ABC = """
WITH revenue AS (
    SELECT id_article, coalesce(sum(prix_total), 0)::DECIMAL(20,2) AS ca_total
    FROM articles LEFT JOIN purchases USING (id_article) GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER best AS rang, (sum(ca_total) OVER best)::DECIMAL(20,2) AS ca_cumule,
           sum(greatest(ca_total, 0)) OVER () AS earned
    FROM revenue WINDOW best AS (ORDER BY ca_total DESC, id_article))
SELECT * EXCLUDE (earned),
       CASE WHEN ca_total <= 0 THEN 'D' WHEN ca_cumule - ca_total < 0.8 * earned THEN 'A'
            WHEN ca_cumule - ca_total < 0.95 * earned THEN 'B' ELSE 'C' END AS classe
FROM ranked
"""

PRICE_LINES = """
SELECT DISTINCT id_message, id_article, quantite, prix AS prix_unitaire,
       (prix::DECIMAL(20,2) * quantite)::DECIMAL(20,2) AS prix_catalogue,
       (prix_total - prix_catalogue)::DECIMAL(20,2) AS ecart
FROM purchase_feed JOIN articles USING (id_article) WHERE event_kind = 'sale' AND quantite > 0
"""
