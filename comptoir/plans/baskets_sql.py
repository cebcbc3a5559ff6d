"""DuckDB reference queries that define the expected results of the basket analyses."""

from comptoir.plans.catalog_sql import ARTICLE_CATEGORIES

WITH_PAIRS = """
WITH RECURSIVE items AS (SELECT DISTINCT id_client, date_achat, id_article FROM purchases),
counts AS (SELECT id_article, count(*) AS n FROM items GROUP BY ALL),
pairs AS MATERIALIZED (
    SELECT x.id_article AS a, y.id_article AS b, count(*) AS together, of_a.n AS n_a, of_b.n AS n_b
    FROM items x JOIN items y USING (id_client, date_achat)
    JOIN counts of_a ON of_a.id_article = x.id_article
    JOIN counts of_b ON of_b.id_article = y.id_article
    WHERE x.id_article <> y.id_article GROUP BY ALL)
"""

BASKET_PAIRS = f"""
{WITH_PAIRS}
SELECT a AS article_a, b AS article_b, together AS nb_paniers, together / n_a AS confiance_ab,
       together / n_b AS confiance_ba,
       together * (SELECT count(DISTINCT (id_client, date_achat)) FROM items) / (n_a * n_b) AS lift
FROM pairs WHERE a < b AND together >= 3
"""

ARTICLE_FAMILIES = f"""
{WITH_PAIRS},
ties AS MATERIALIZED (FROM pairs WHERE together >= 2 AND 20 * together >= n_a + n_b - together),
reached(id_article, origin) AS (
    SELECT id_article, id_article FROM counts
    UNION SELECT b, origin FROM reached JOIN ties ON a = id_article WHERE origin < b)
SELECT *, count(*) OVER (PARTITION BY id_famille) AS taille
FROM (SELECT id_article, min(origin) AS id_famille FROM reached GROUP BY ALL)
"""

ARTICLE_CENTRALITY = f"""
{WITH_PAIRS},
edges AS MATERIALIZED (
    SELECT a, b, together / sum(together) OVER (PARTITION BY a) AS share,
           count(DISTINCT a) OVER () AS n
    FROM pairs WHERE together >= 2),
scores(step, id_article, nb_voisins, score) AS (
    SELECT 0, a, count(*), 1 / any_value(n) FROM edges GROUP BY a
    UNION ALL
    SELECT step + 1, b, count(*), 0.15 / any_value(n) + 0.85 * sum(score * share)
    FROM scores JOIN edges ON a = id_article WHERE step < 20 GROUP BY step, b)
SELECT id_article, nb_voisins, score FROM scores WHERE step = 20
"""

FREQUENT_CATEGORY_SETS = f"""
WITH RECURSIVE items AS MATERIALIZED (
    SELECT DISTINCT dense_rank() OVER (ORDER BY id_client, date_achat) AS basket, categorie
    FROM purchases NATURAL JOIN ({ARTICLE_CATEGORIES})),
held(basket, categories) AS (
    SELECT DISTINCT basket, []::VARCHAR[] FROM items
    UNION ALL
    SELECT basket, list_append(categories, categorie) AS larger FROM held JOIN items USING (basket)
    WHERE len(categories) = 0 OR categorie > categories[-1]
    QUALIFY 200 * count(*) OVER (PARTITION BY larger) >= (SELECT max(basket) FROM items))
SELECT categories, len(categories)::INT AS taille, count(*) AS nb_paniers,
       count(*) / (SELECT max(basket) FROM items) AS support
FROM held WHERE len(categories) > 0 GROUP BY categories
"""
