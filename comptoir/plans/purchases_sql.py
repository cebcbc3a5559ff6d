"""DuckDB reference queries that define the expected per-purchase results on the same tables."""

from comptoir.plans.rfm_sql import quintile_sql

PURCHASE_AMOUNT_RANK = f"""
SELECT *, {quintile_sql("rang", "count(*) OVER ()")} AS quintile
FROM (SELECT id_transaction, prix_total,
             row_number() OVER (ORDER BY prix_total, id_transaction) AS rang FROM purchases)
"""

DOUBLE_SCANS = """
SELECT * EXCLUDE (id_transaction), min(id_transaction) AS premiere_transaction,
       count(*) AS nb_lignes, (sum(prix_total) - min(prix_total))::DECIMAL(20,2) AS ca_en_trop
FROM purchases GROUP BY ALL HAVING count(*) > 1
"""
