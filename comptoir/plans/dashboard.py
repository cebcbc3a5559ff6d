"""KPI cards, charts and filters for the sales dashboard.

The dashboard's denormalized table has one row per purchase and category, so a purchase of an
article in two categories is counted twice. Affected metrics are reported at two grains:
``category``, as shown on the dashboard, and ``transaction``, which counts each purchase once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    expr,
    format_number,
    inline,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from comptoir.functions.dates import month_label, month_number
from comptoir.functions.money import (
    format_euros,
    mean_amount,
    amount_or_zero,
    percent_of,
    total,
)
from comptoir.operators.joins import join_lookup
from comptoir.operators.partitions import partition_by
from comptoir.plans.catalog import article_totals, with_categories
from comptoir.plans.rfm import current_segments
from comptoir.sources.tables import Tables, open_tables

ALL_SEASONS = "Toutes"
ALL_COUNTRIES = "Tous"

# Chart colour for each customer segment, with a fallback for unknown labels.
SEGMENT_COLOURS = {
    "Champion": "#a78bfa",
    "Fidèle": "#60a5fa",
    "Potentiel": "#34d399",
    "À risque": "#f59e0b",
    "Inactif": "#f87171",
}
OTHER_COLOUR = "#9999cc"

# Rows per purchase at each grain, based on the article's number of category links.
LINE_COUNT_BY_GRAIN = {"category": "greatest(nb_liens, 1)", "transaction": "1"}

WIDE_COLUMNS = (
    "id_transaction",
    "id_client",
    "date_achat",
    "prix_total",
    "quantite",
    "canal",
    "article",
    "saison",
    "couleur",
    "prix_unitaire",
    "categorie",
    "pays",
    "statut_membre",
    "age",
)


@dataclass(frozen=True)
class Selection:
    """The four dashboard filters. None, an "all" sentinel or an empty list disables a filter."""

    season: str | None = ALL_SEASONS
    channels: Sequence[str] | None = ()
    country: str | None = ALL_COUNTRIES
    segments: Sequence[str] | None = ()

    def purchases(self, tables: Tables) -> DataFrame:
        return _filter_by_values(tables["purchases"], "canal", self.channels)

    def articles(self, tables: Tables) -> DataFrame:
        seasons = [] if self.season in (None, ALL_SEASONS) else [self.season]
        return _filter_by_values(tables["articles"], "saison", seasons)

    def customers(self, tables: Tables) -> DataFrame:
        """Filter customers by country and segment, ignoring segments if there are no scores."""
        countries = [] if self.country in (None, ALL_COUNTRIES) else [self.country]
        customers = _filter_by_values(tables["customers"], "pays", countries)
        if not self.segments:
            return customers
        scores = current_segments(tables)
        if scores.isEmpty():
            return customers
        segment_members = _filter_by_values(scores, "segment", self.segments)
        return customers.join(segment_members, "id_client", "left_semi")


NO_FILTERS = Selection()
LOYAL_FRENCH_WINTER = Selection(
    "Hiver", ("online", "appli"), "France", ("Champion", "Fidèle")
)


def _filter_by_values(
    df: DataFrame, column: str, values: Sequence[str] | None
) -> DataFrame:
    return df.filter(col(column).isin(list(values))) if values else df


def join_dimensions(
    purchases: DataFrame, customers: DataFrame, articles: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join purchases to the given customer and article dimensions."""
    sales = join_lookup(purchases, customers, "id_client", how)
    return join_lookup(sales, articles, "id_article", how, keys_from=purchases)


def sales_wide(tables: Tables, selection: Selection = NO_FILTERS) -> DataFrame:
    """Return one row per selected purchase and category link, or one if it has no link.

    Filters and category links are applied to the dimensions before the join to purchases.
    """
    articles = selection.articles(tables).selectExpr(
        "id_article", "nom AS article", "saison", "couleur", "prix AS prix_unitaire"
    )
    return join_dimensions(
        selection.purchases(tables),
        selection.customers(tables).select("id_client", "pays", "statut_membre", "age"),
        with_categories(articles, tables, "left").drop("id_group"),
    ).select(*WIDE_COLUMNS)


def _articles_with_link_counts(
    tables: Tables, selection: Selection, *columns: str
) -> DataFrame:
    """Return selected articles with ``columns`` and ``nb_liens``, avoiding join fan-out."""
    links = tables["article_product_groups"]
    link_counts = (
        partition_by(links, ["id_article"], links.count()).groupBy("id_article").count()
    )
    articles = selection.articles(tables).select("id_article", *columns)
    joined = join_lookup(articles, link_counts, "id_article", "left")
    return joined.select(*articles.columns, zeroifnull("count").alias("nb_liens"))


def _select_purchase_lines(
    tables: Tables, selection: Selection, *columns: Column | str
) -> DataFrame:
    keys = ("id_transaction", "id_client", "id_article")
    return selection.purchases(tables).select(*keys, "prix_total", *columns)


def _filter_by_customers(
    lines: DataFrame, tables: Tables, selection: Selection
) -> DataFrame:
    customer_ids = selection.customers(tables).select("id_client")
    return join_lookup(lines, customer_ids, "id_client", "left_semi")


def _aggregate_by_grain(measures: dict[str, list[Column]]) -> Column:
    """Build an array with one struct of aggregates per grain, to be expanded with ``inline``."""
    structs = (
        struct(lit(grain).alias("grain"), *aggs) for grain, aggs in measures.items()
    )
    return array(*structs).alias("grains")


def _revenue_per_grain(
    tables: Tables, selection: Selection, key: str, key_expr: Column
) -> DataFrame:
    """Aggregate revenue by ``key`` at both grains in a single pass over the joined lines."""
    lines = _select_purchase_lines(tables, selection, key_expr.alias(key))
    sales = _filter_by_customers(lines, tables, selection)
    joined = join_lookup(
        sales,
        _articles_with_link_counts(tables, selection),
        "id_article",
        keys_from=lines,
    )
    revenue_aggs = {
        grain: [total("prix_total", times=expr(count_sql)).alias("prix_total")]
        for grain, count_sql in LINE_COUNT_BY_GRAIN.items()
    }
    return (
        joined.groupBy(key)
        .agg(_aggregate_by_grain(revenue_aggs))
        .select(key, inline("grains"))
    )


def kpis(tables: Tables, selection: Selection = NO_FILTERS) -> DataFrame:
    """Compute KPIs and their display text per grain. All are 0 if no rows match the filters."""
    customer_aggs = [count("*").alias("achats")]
    grain_aggs = {}
    for grain, count_sql in LINE_COUNT_BY_GRAIN.items():
        customer_aggs += [
            total("prix_total", times=expr(count_sql)).alias(f"ca_{grain}"),
            F.sum(expr(count_sql)).alias(f"lignes_{grain}"),
            total("prix", times=expr(count_sql)).alias(f"prix_{grain}"),
        ]
        grain_aggs[grain] = [
            amount_or_zero(total(f"ca_{grain}")).alias("ca_total"),
            zeroifnull(F.sum(f"lignes_{grain}")).alias("nb_lignes"),
            total(f"prix_{grain}").alias("somme_prix"),
        ]
    articles = _articles_with_link_counts(tables, selection, "prix")
    totals = (
        join_lookup(_select_purchase_lines(tables, selection), articles, "id_article")
        .groupBy("id_client")
        .agg(*customer_aggs)
        .join(selection.customers(tables), "id_client", "left_semi")
        .agg(
            _aggregate_by_grain(grain_aggs),
            zeroifnull(F.sum("achats")).alias("nb_transactions"),
            count("*").alias("nb_clients"),
        )
    )
    metrics = totals.select("*", inline("grains")).select(
        "grain",
        "ca_total",
        "nb_lignes",
        "nb_transactions",
        "nb_clients",
        amount_or_zero(mean_amount("ca_total", "nb_lignes")).alias("panier_moyen"),
        amount_or_zero(mean_amount("somme_prix", "nb_lignes")).alias(
            "prix_unitaire_moyen"
        ),
    )
    return metrics.withColumns(
        {
            "ca_texte": format_euros("ca_total", 0),
            "panier_texte": format_euros("panier_moyen", 2),
            "prix_texte": format_euros("prix_unitaire_moyen", 2),
            "clients_texte": format_number("nb_clients", 0),
        }
    )


def channel_share(tables: Tables, selection: Selection = NO_FILTERS) -> DataFrame:
    """Compute each channel's revenue and percentage of the total, per grain."""
    revenue = _revenue_per_grain(tables, selection, "canal", col("canal"))
    share = percent_of(
        "prix_total", F.sum("prix_total").over(Window.partitionBy("grain"))
    )
    return revenue.select("grain", "canal", "prix_total", share.alias("part_pct"))


def monthly_revenue(tables: Tables, selection: Selection = NO_FILTERS) -> DataFrame:
    """Aggregate revenue by grain and month, omitting months with no purchases."""
    return (
        _revenue_per_grain(tables, selection, "mois", month_number("date_achat"))
        .select("grain", month_label(col("mois")).alias("mois"), "prix_total")
        .orderBy("mois", "grain")
    )


def _category_revenue(
    tables: Tables, selection: Selection, keys: Sequence[str]
) -> DataFrame:
    """Aggregate revenue by ``keys``, highest first. Null keys are dropped, as charts omit them."""
    article_sales = article_totals(
        _filter_by_customers(
            _select_purchase_lines(tables, selection), tables, selection
        )
    )
    seasons = selection.articles(tables).select("id_article", "saison")
    labels = (
        with_categories(seasons, tables).dropna(subset=keys).select("id_article", *keys)
    )
    return (
        join_lookup(article_sales, labels, "id_article", keys_from=tables["articles"])
        .groupBy(*keys)
        .agg(total("ca_total").alias("prix_total"))
        .orderBy(desc("prix_total"), *keys)
    )


def season_category_revenue(
    tables: Tables, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Aggregate revenue by season and category, counting a purchase in full in each category."""
    return _category_revenue(tables, selection, ["saison", "categorie"])


def top_categories(
    tables: Tables, selection: Selection = NO_FILTERS, limit: int = 10
) -> DataFrame:
    """Return the top categories by revenue, breaking ties by ascending name."""
    return _category_revenue(tables, selection, ["categorie"]).limit(limit)


def segment_counts(scores: DataFrame, segments: Sequence[str] | None = ()) -> DataFrame:
    """Count buyers per segment and add chart colours. Only the segment filter applies."""
    colours = (
        when(col("segment") == name, code) for name, code in SEGMENT_COLOURS.items()
    )
    return (
        _filter_by_values(scores, "segment", segments)
        .groupBy("segment")
        .agg(count("*").alias("nb_clients"))
        .withColumn("couleur", coalesce(*colours, lit(OTHER_COLOUR)))
        .orderBy("nb_clients", "segment")
    )


def facet_values(tables: Tables) -> DataFrame:
    """Return the distinct values for each filter, numbered in display order."""
    facets = ["saison", "canal", "pays"]
    sales = join_dimensions(
        tables["purchases"].select(
            "id_transaction", "id_client", "id_article", "canal"
        ),
        tables["customers"].select("id_client", "pays"),
        tables["articles"].select("id_article", "saison"),
    )
    sales_facets = (
        sales.select(*facets).distinct().unpivot([], facets, "facet", "valeur")
    )
    segment_facet = current_segments(tables).selectExpr(
        "'segment' AS facet", "segment AS valeur"
    )
    facet_window = Window.partitionBy("facet").orderBy("valeur")
    values = sales_facets.dropna().unionByName(segment_facet).distinct()
    return values.withColumn("rang", row_number().over(facet_window))


def revenue_reconciliation(tables: Tables) -> DataFrame:
    """Reconcile dashboard revenue with actual revenue for each month.

    ``ca_dashboard = ca_total - ca_orphelin + ca_en_double``. The category reports also
    exclude ``ca_sans_groupe``.
    """
    month = month_number("date_achat").alias("mois")
    lines = join_dimensions(
        _select_purchase_lines(tables, NO_FILTERS, month),
        tables["customers"].selectExpr("id_client", "true AS client_connu"),
        _articles_with_link_counts(tables, NO_FILTERS),
        "left",
    ).withColumn("nb_liens", when(col("client_connu"), col("nb_liens")))
    weights = {
        "ca_total": "1",
        "ca_orphelin": "int(nb_liens IS NULL)",
        "ca_sans_groupe": "int(nb_liens <=> 0)",
        "ca_en_double": "greatest(nb_liens - 1, 0)",
        "ca_dashboard": "if(nb_liens IS NULL, 0, greatest(nb_liens, 1))",
    }
    aggs = [
        total("prix_total", expr(weight)).alias(name)
        for name, weight in weights.items()
    ]
    return lines.groupBy("mois").agg(*aggs).withColumn("mois", month_label(col("mois")))


def run_sales_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the denormalized sales table with article, category and customer attributes."""
    return sales_wide(open_tables(spark, data_dir))


def run_sales_slice(
    spark: SparkSession, data_dir: str, selection: Selection = LOYAL_FRENCH_WINTER
) -> DataFrame:
    """Filter the denormalized sales table by season, channel, country and segment."""
    return sales_wide(open_tables(spark, data_dir), selection)


def run_dashboard_kpis(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Compute the four headline KPIs and their display text at both grains."""
    return kpis(open_tables(spark, data_dir), selection)


def run_channel_share(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Compute each channel's revenue and share of the total at both grains."""
    return channel_share(open_tables(spark, data_dir), selection)


def run_monthly_revenue(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Aggregate revenue by calendar month at both grains."""
    return monthly_revenue(open_tables(spark, data_dir), selection)


def run_season_category_revenue(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Aggregate revenue by season and category."""
    return season_category_revenue(open_tables(spark, data_dir), selection)


def run_top_categories(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = NO_FILTERS,
    limit: int = 10,
) -> DataFrame:
    """Return the top categories by revenue."""
    return top_categories(open_tables(spark, data_dir), selection, limit)


def run_segment_counts(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Count buyers per segment and add chart colours."""
    return segment_counts(
        current_segments(open_tables(spark, data_dir)), selection.segments
    )


def run_facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available values for the four dashboard filters."""
    return facet_values(open_tables(spark, data_dir))


def run_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the dashboard and category reports with actual revenue for each month."""
    return revenue_reconciliation(open_tables(spark, data_dir))
