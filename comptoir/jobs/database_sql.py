"""DuckDB reference queries for load counts and constraint violations in the stored tables."""

LOAD_COUNTS = """
SELECT entity, n_rows, coalesce(amount, 0)::DECIMAL(20,2) AS amount
FROM (SELECT 'customers' AS entity, count(*) AS n_rows, 0 AS amount FROM customers
      UNION ALL SELECT 'product_groups', count(*), 0 FROM product_groups
      UNION ALL SELECT 'articles', count(*), sum(prix) FROM articles
      UNION ALL SELECT 'article_product_groups', count(*), 0 FROM article_product_groups
      UNION ALL SELECT 'purchases', count(*), sum(prix_total) FROM purchases)
"""

TABLE_AUDIT = """
SELECT 'customers' AS entity, count(*) AS n_records,
       count(*) FILTER (age NOT BETWEEN 0 AND 120) AS n_faulty FROM customers
UNION ALL SELECT 'product_groups', count(*), count(*) FILTER (namesakes > 1)
          FROM (SELECT count(*) OVER (PARTITION BY nom_group) AS namesakes FROM product_groups)
UNION ALL SELECT 'articles', count(*), count(*) FILTER (prix <= 0) FROM articles
UNION ALL SELECT 'article_product_groups', count(*),
                 count(*) - count(nom || nom_group) FILTER (copies = 1)
          FROM (SELECT *, count(*) OVER (PARTITION BY id_article, id_group) AS copies
                FROM article_product_groups)
          NATURAL LEFT JOIN articles NATURAL LEFT JOIN product_groups
UNION ALL SELECT 'purchases', count(*), count(*) - count(nom || pays) FILTER (quantite > 0)
          FROM purchases NATURAL LEFT JOIN articles NATURAL LEFT JOIN customers
"""
