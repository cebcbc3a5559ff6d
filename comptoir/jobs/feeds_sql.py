"""DuckDB reference queries for the results of applying change feeds and delete requests."""

from comptoir.plans.reports_sql import season_sales_sql
from comptoir.plans.rfm_sql import stored_scores_sql

PURCHASE_COLUMNS = (
    "id_transaction, id_client, id_article, date_achat, quantite, prix_total, canal"
)
IS_COMPLETE = " AND ".join(
    f"{name} IS NOT NULL" for name in PURCHASE_COLUMNS.split(", ")
)
HAS_PARENTS = """id_client IN (SELECT id_client FROM customers)
    AND id_article IN (SELECT id_article FROM articles)"""

VALID_SALES = f"""
SELECT DISTINCT * FROM purchase_feed WHERE event_kind = 'sale' AND {IS_COMPLETE} AND quantite > 0
"""


def merged_purchases_sql(condition: str, feed: str = "purchase_feed") -> str:
    return f"""
    WITH deciding AS (
        FROM {feed}
        WHERE event_kind = 'cancel' AND id_transaction IS NOT NULL
           OR event_kind IN ('sale', 'correction') AND {IS_COMPLETE} AND quantite > 0
              AND {condition}
        QUALIFY row_number() OVER (PARTITION BY id_transaction ORDER BY id_message DESC) = 1)
    SELECT *, 'kept' AS origin FROM purchases ANTI JOIN deciding USING (id_transaction)
    UNION ALL
    SELECT {PURCHASE_COLUMNS},
           if(id_transaction IN (SELECT id_transaction FROM purchases), 'updated', 'inserted')
    FROM deciding WHERE event_kind <> 'cancel'"""


MERGED_PURCHASES = merged_purchases_sql(HAS_PARENTS)

UPDATED_SEASON_SALES = season_sales_sql(f"({MERGED_PURCHASES})")

UPDATED_SCORES = stored_scores_sql(
    f"(FROM purchases UNION ALL SELECT {PURCHASE_COLUMNS} FROM ({VALID_SALES}))",
    as_of="DATE '2024-07-01'",
)

APPEND_OUTCOMES = f"""
WITH checked AS (
    SELECT DISTINCT id_message, id_transaction,
           CASE WHEN NOT ({IS_COMPLETE}) THEN 'missing' WHEN quantite <= 0 THEN 'out_of_range'
                WHEN NOT ({HAS_PARENTS}) THEN 'orphan'
                WHEN id_transaction IN (SELECT id_transaction FROM purchases) THEN 'already_stored'
           END AS fault
    FROM purchase_feed WHERE event_kind = 'sale')
SELECT id_message, id_transaction,
       coalesce(fault, if(id_message = min(id_message) OVER (PARTITION BY id_transaction, fault),
                          'appended', 'repeat')) AS outcome
FROM checked
"""

ASSIGNED_KEYS = """
SELECT id_message,
       greatest(0, (SELECT max(id_transaction) FROM purchases),
                (SELECT max(id_transaction) FROM purchase_feed))
       + row_number() OVER (ORDER BY id_message) AS id_transaction
FROM (SELECT DISTINCT id_message FROM purchase_feed
      WHERE event_kind = 'sale' AND id_transaction IS NULL)
"""

UPSERTED_ARTICLES = """
WITH deciding AS (
    FROM catalog_feed WHERE id_article IS NOT NULL AND nom_base IS NOT NULL AND prix > 0
    QUALIFY row_number() OVER (PARTITION BY id_article ORDER BY id_change DESC) = 1)
SELECT *, 'kept' AS origin FROM articles ANTI JOIN deciding USING (id_article)
UNION ALL
SELECT id_article, nom_base || coalesce(' ' || couleur, ''), couleur, prix, saison, note_moyenne,
       if(id_article IN (SELECT id_article FROM articles), 'updated', 'inserted')
FROM deciding
"""

DISTINCT_LINKS = """
SELECT DISTINCT id_article, id_group FROM catalog_feed, unnest(group_list) listed(id_group)
WHERE id_article IS NOT NULL AND id_group IS NOT NULL
"""

DELETE_OUTCOMES = """
WITH targets(entity, target_id, known, in_use, links) AS (
    SELECT 'customers', id_client, id_client IN (SELECT id_client FROM customers),
           id_client IN (SELECT id_client FROM purchases), 0
    FROM delete_requests
    UNION
    SELECT 'articles', id_article, id_article IN (SELECT id_article FROM articles),
           id_article IN (SELECT id_article FROM purchases),
           (SELECT count(*) FROM article_product_groups link WHERE link.id_article = r.id_article)
    FROM delete_requests r
    UNION
    SELECT 'product_groups', id_group, id_group IN (SELECT id_group FROM product_groups), false,
           (SELECT count(*) FROM article_product_groups link WHERE link.id_group = r.id_group)
    FROM delete_requests r)
SELECT entity, target_id,
       CASE WHEN NOT known THEN 'unknown' WHEN in_use THEN 'refused' ELSE 'deleted' END AS outcome,
       if(outcome = 'deleted', links, 0) AS links_removed
FROM targets WHERE target_id IS NOT NULL
"""
