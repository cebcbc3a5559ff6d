"""DuckDB reference queries for the maintenance jobs' expected output, over the same tables."""

from comptoir.jobs.feeds_sql import (
    ASSIGNED_KEYS,
    PURCHASE_COLUMNS,
    VALID_SALES,
    UPSERTED_ARTICLES,
    merged_purchases_sql,
)
from comptoir.jobs.load_sql import WITH_OUTCOMES
from comptoir.model import ARTICLE_PRODUCT_GROUPS
from comptoir.plans.rfm_sql import stored_scores_sql

_VALID_CHANGES = """
    FROM catalog_feed WHERE id_article IS NOT NULL AND nom_base IS NOT NULL AND prix > 0"""

PRICE_HISTORY = f"""
WITH prices AS (
    SELECT id_article, prix, sent_at AS debut {_VALID_CHANGES}
    QUALIFY row_number() OVER (PARTITION BY id_article, sent_at ORDER BY id_change DESC) = 1
    UNION ALL SELECT id_article, prix, NULL FROM articles),
starts AS (
    FROM prices WINDOW w AS (PARTITION BY id_article ORDER BY debut NULLS FIRST)
    QUALIFY prix IS DISTINCT FROM lag(prix) OVER w),
periods AS (
    SELECT id_article, row_number() OVER w AS rang, prix, debut, lead(debut) OVER w AS fin
    FROM starts WINDOW w AS (PARTITION BY id_article ORDER BY debut NULLS FIRST))
SELECT periods.id_article, rang, prix,
       make_timestamp(epoch_us(debut)) AS debut, make_timestamp(epoch_us(fin)) AS fin,
       count(id_message) AS nb_ventes, coalesce(sum(quantite), 0)::BIGINT AS quantite,
       coalesce(sum(prix_total), 0)::DECIMAL(20,2) AS ca_total
FROM periods LEFT JOIN ({VALID_SALES}) sales ON sales.id_article = periods.id_article
     AND sent_at >= coalesce(debut, '-infinity') AND sent_at < coalesce(fin, 'infinity')
GROUP BY ALL
"""

LABEL_MAPPING = """
WITH cells(column_name, valeur) AS (
    SELECT 'pays', pays FROM customers UNION ALL SELECT 'saison', saison FROM articles
    UNION ALL SELECT 'statut_membre', statut_membre FROM customers
    UNION ALL SELECT 'canal', canal FROM purchases)
SELECT *, first(valeur) OVER (PARTITION BY column_name, nfc_normalize(lower(trim(valeur, ' ')))
                              ORDER BY n_rows DESC, valeur) AS valeur_retenue
FROM (SELECT *, count(*) AS n_rows FROM cells WHERE valeur IS NOT NULL GROUP BY ALL)
"""

IMPORTED_IDS = f"""
{WITH_OUTCOMES},
loaded AS MATERIALIZED (
    SELECT entity, content[1]::BIGINT AS source_id,
           try_cast(content[2] AS BIGINT) AS second_id, try_cast(content[3] AS BIGINT) AS third_id,
           (SELECT min(id_group) FROM product_groups
            WHERE entity = 'product_groups' AND nom_group = content[2]) AS namesake
    FROM outcomes WHERE outcome = 'loaded'),
marks(entity, mark) AS (
    SELECT 'customers', max(id_client) FROM customers
    UNION ALL SELECT 'product_groups', max(id_group) FROM product_groups
    UNION ALL SELECT 'articles', max(id_article) FROM articles
    UNION ALL SELECT 'purchases', max(id_transaction) FROM purchases),
ids(kind, old_id, new_id) AS MATERIALIZED (
    SELECT entity, source_id, coalesce(namesake, greatest(mark, 0)
           + row_number() OVER (PARTITION BY entity, namesake ORDER BY source_id))
    FROM loaded JOIN marks USING (entity))
SELECT entity, source_id, if(namesake IS NULL, 'inserted', 'matched') AS outcome,
       c.new_id AS id_client, g.new_id AS id_group, a.new_id AS id_article,
       p.new_id AS id_transaction
FROM loaded
LEFT JOIN ids c ON c.kind = 'customers'
     AND c.old_id = CASE entity WHEN 'customers' THEN source_id WHEN 'purchases' THEN second_id END
LEFT JOIN ids g ON g.kind = 'product_groups'
     AND g.old_id = CASE entity WHEN 'product_groups' THEN source_id
                                WHEN 'article_product_groups' THEN second_id END
LEFT JOIN ids a ON a.kind = 'articles'
     AND a.old_id = CASE WHEN entity LIKE 'article%' THEN source_id
                         WHEN entity = 'purchases' THEN third_id END
LEFT JOIN ids p ON p.kind = 'purchases' AND p.old_id = if(entity = 'purchases', source_id, NULL)
"""


def _changes_sql(
    entity: str, key: str, old: str, new: str, amount: str = "NULL"
) -> str:
    row_id, _, id_group = key.partition(", ")
    segment = "segment" if entity == "rfm_scores" else "NULL"
    return f"""
    SELECT '{entity}' AS entity, {row_id} AS row_id, {id_group or "NULL"} AS id_group,
           if(({key}) IN (SELECT ({key}) FROM {old}), 'updated', 'inserted') AS outcome,
           {amount}::DECIMAL(20,2) AS amount, {segment} AS segment
    FROM (FROM {new} EXCEPT FROM {old})
    UNION ALL
    SELECT DISTINCT '{entity}', {row_id}, {id_group or "NULL"}, 'deleted', NULL, NULL::VARCHAR
    FROM {old} ANTI JOIN {new} USING ({key})"""


_HAS_PARENTS = """id_client IN (SELECT id_client FROM customers)
    AND id_article IN (SELECT id_article FROM upserted)"""
_CUSTOMER_SEMI_JOIN = "(FROM {} SEMI JOIN customers USING (id_client))"

DATABASE_CHANGES = f"""
WITH upserted AS (SELECT * EXCLUDE origin FROM ({UPSERTED_ARTICLES})),
relisted AS (
    {_VALID_CHANGES} QUALIFY group_list IS NOT NULL
    AND row_number() OVER (PARTITION BY id_article ORDER BY id_change DESC) = 1),
relinked AS (
    FROM article_product_groups ANTI JOIN relisted USING (id_article)
    UNION SELECT id_article, id_group FROM relisted JOIN product_groups ON id_group IN group_list),
keyed AS (
    SELECT feed.* REPLACE (coalesce(feed.id_transaction, ids.id_transaction) AS id_transaction)
    FROM purchase_feed feed LEFT JOIN ({ASSIGNED_KEYS}) ids USING (id_message)),
merged AS MATERIALIZED (
    SELECT {PURCHASE_COLUMNS} FROM ({merged_purchases_sql(_HAS_PARENTS, "keyed")})),
old_scores AS ({stored_scores_sql(_CUSTOMER_SEMI_JOIN.format("purchases"))}),
new_scores AS ({stored_scores_sql(_CUSTOMER_SEMI_JOIN.format("merged"), "DATE '2024-07-01'")}),
new_customers AS (
    FROM customers
    ANTI JOIN (FROM delete_requests ANTI JOIN merged USING (id_client)) USING (id_client)),
new_articles AS (
    FROM upserted
    ANTI JOIN (FROM delete_requests ANTI JOIN merged USING (id_article)) USING (id_article)),
new_groups AS (FROM product_groups ANTI JOIN delete_requests USING (id_group)),
new_links AS (
    FROM relinked ANTI JOIN (FROM upserted EXCEPT FROM new_articles) USING (id_article)
    ANTI JOIN (FROM product_groups EXCEPT FROM new_groups) USING (id_group))
{_changes_sql("rfm_scores", "id_client", "old_scores", "new_scores", "montant")} UNION ALL
{_changes_sql("customers", "id_client", "customers", "new_customers")} UNION ALL
{_changes_sql("product_groups", "id_group", "product_groups", "new_groups")} UNION ALL
{_changes_sql("articles", "id_article", "articles", "new_articles", "prix")} UNION ALL
{_changes_sql("purchases", "id_transaction", "purchases", "merged", "prix_total")} UNION ALL
{_changes_sql(ARTICLE_PRODUCT_GROUPS.name, "id_article, id_group", ARTICLE_PRODUCT_GROUPS.name, "new_links")}
"""
