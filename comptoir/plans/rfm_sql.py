"""DuckDB reference queries defining the expected RFM scores."""

SEGMENT_CASE = """CASE WHEN score_rfm >= 13 THEN 'Champion' WHEN score_rfm >= 10 THEN 'Fidèle'
    WHEN score_rfm >= 7 THEN 'Potentiel' WHEN score_rfm >= 5 THEN 'À risque' ELSE 'Inactif' END"""


def quintile_sql(position: str, count: str) -> str:
    return f"greatest(1, ceil(5 * ({position} - 1) / greatest({count} - 1, 1)))::INT"


def metrics_sql(source: str, as_of: str = "DATE '2024-01-01'", by: str = "") -> str:
    return f"""
    SELECT id_client, {by and by + ","} min({as_of} - date_achat)::INT AS recence,
           count(*) AS frequence, sum(prix_total)::DECIMAL(20,2) AS montant
    FROM {source} GROUP BY ALL"""


def scores_sql(source: str, as_of: str = "DATE '2024-01-01'", by: str = "") -> str:
    partition = by and f"PARTITION BY {by}"
    count = f"count(*) OVER ({partition})"
    recency = quintile_sql(f"rank() OVER ({partition} ORDER BY recence)", count)
    frequency = quintile_sql(
        f"row_number() OVER ({partition} ORDER BY frequence, id_client)", count
    )
    spend = quintile_sql(
        f"row_number() OVER ({partition} ORDER BY montant, id_client)", count
    )
    return f"""
    SELECT *, score_r + score_f + score_m AS score_rfm, {SEGMENT_CASE} AS segment
    FROM (SELECT *, 6 - {recency} AS score_r, {frequency} AS score_f, {spend} AS score_m
          FROM ({metrics_sql(source, as_of, by)}))"""


def stored_scores_sql(
    source: str, as_of: str = "DATE '2024-01-01'", by: str = ""
) -> str:
    return f"SELECT * EXCLUDE (score_r, score_f, score_m) FROM ({scores_sql(source, as_of, by)})"


RFM_METRICS = metrics_sql("purchases")

RFM_SEGMENTATION = scores_sql("purchases")

BUYER_SEGMENTS = f"SELECT id_client, segment FROM ({RFM_SEGMENTATION})"

RFM_BY_COUNTRY = stored_scores_sql(
    "purchases JOIN customers USING (id_client)", by="pays"
)

SEGMENT_MIGRATION = f"""
WITH counted AS (FROM purchases JOIN range(2021, 2025) years(annee) ON year(date_achat) < annee),
scores AS ({scores_sql("counted", "make_date(annee, 1, 1)", by="annee")})
SELECT now.annee::INT AS annee, coalesce(earlier.segment, 'Nouveau') AS segment_avant,
       now.segment AS segment_apres, count(*) AS nb_clients
FROM scores now
LEFT JOIN scores earlier ON earlier.id_client = now.id_client AND earlier.annee = now.annee - 1
WHERE now.annee >= 2022 GROUP BY ALL
"""
