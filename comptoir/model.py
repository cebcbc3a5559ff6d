"""The retail data model: table schemas and the constraints a load must satisfy.

Column names are French, matching the source files from shops. In result tables ``ca`` and
``chiffre_affaires`` mean revenue, ``nb_*`` a count and ``panier_moyen`` the mean line amount.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class Table:
    """A table's schema and declared constraints.

    ``keys`` lists the unique keys, primary key first. ``ranges`` maps a column to its SQL check
    constraint. ``parents`` maps a foreign key column to the table where it is the primary key.
    ``defaults`` apply only when a column is missing from a file, never to null values.
    """

    name: str
    fields: tuple[StructField, ...]
    keys: tuple[tuple[str, ...], ...] = ()
    ranges: Mapping[str, str] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType(list(self.fields))

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def required(self) -> list[str]:
        return [column.name for column in self.fields if not column.nullable]


def _required(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def _optional(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=True)


CUSTOMERS = Table(
    "customers",
    (
        _required("id_client", LongType()),
        _required("age", IntegerType()),
        _required("statut_membre", StringType()),
        _required("pays", StringType()),
        _required("date_inscription", DateType()),
    ),
    keys=(("id_client",),),
    ranges={"age": "age BETWEEN 0 AND 120"},
    defaults={"statut_membre": "Active"},
)

PRODUCT_GROUPS = Table(
    "product_groups",
    (
        _required("id_group", LongType()),
        _required("nom_group", StringType()),
        _optional("description", StringType()),
    ),
    keys=(("id_group",), ("nom_group",)),
)

ARTICLES = Table(
    "articles",
    (
        _required("id_article", LongType()),
        _required("nom", StringType()),
        _optional("couleur", StringType()),
        _required("prix", DecimalType(8, 2)),
        _optional("saison", StringType()),
        _optional("note_moyenne", DecimalType(3, 1)),
    ),
    keys=(("id_article",),),
    ranges={"prix": "prix > 0"},
)

ARTICLE_PRODUCT_GROUPS = Table(
    "article_product_groups",
    (_required("id_article", LongType()), _required("id_group", LongType())),
    keys=(("id_article", "id_group"),),
    parents={"id_article": "articles", "id_group": "product_groups"},
)

PURCHASES = Table(
    "purchases",
    (
        _required("id_transaction", LongType()),
        _required("id_client", LongType()),
        _required("id_article", LongType()),
        _required("date_achat", DateType()),
        _required("quantite", IntegerType()),
        _required("prix_total", DecimalType(10, 2)),
        _required("canal", StringType()),
    ),
    keys=(("id_transaction",),),
    ranges={"quantite": "quantite > 0"},
    parents={"id_client": "customers", "id_article": "articles"},
    defaults={"canal": "online"},
)

RFM_SCORES = Table(
    "rfm_scores",
    (
        _required("id_client", LongType()),
        _optional("recence", IntegerType()),
        _optional("frequence", LongType()),
        _optional("montant", DecimalType(20, 2)),
        _optional("score_rfm", IntegerType()),
        _optional("segment", StringType()),
    ),
    keys=(("id_client",),),
    parents={"id_client": "customers"},
)

CSV_LINES = Table(
    "csv_lines",
    (
        _required("id_file", LongType()),
        _required("line_no", LongType()),
        _required("entity", StringType()),
        _required("raw_line", StringType()),
    ),
)

WEATHER_RESPONSES = Table(
    "weather_responses",
    (
        _required("id_response", LongType()),
        _required("station", StringType()),
        _required("pays", StringType()),
        _required("fetched_at", TimestampType()),
        _optional("http_status", IntegerType()),
        _optional("payload", StringType()),
    ),
)

PURCHASE_FEED = Table(
    "purchase_feed",
    (
        _required("id_message", LongType()),
        _required("event_kind", StringType()),
        _required("sent_at", TimestampType()),
        *(_optional(column.name, column.dataType) for column in PURCHASES.fields),
    ),
)

PURCHASE_ARRIVALS = Table(
    "purchase_arrivals",
    (
        _required("id_arrival", LongType()),
        _required("arrived_at", TimestampType()),
        *PURCHASE_FEED.fields,
    ),
)

CATALOG_FEED = Table(
    "catalog_feed",
    (
        _required("id_change", LongType()),
        _required("sent_at", TimestampType()),
        _optional("id_article", LongType()),
        _optional("nom_base", StringType()),
        _optional("couleur", StringType()),
        _optional("prix", DecimalType(8, 2)),
        _optional("saison", StringType()),
        _optional("note_moyenne", DecimalType(3, 1)),
        _optional("group_list", ArrayType(LongType())),
    ),
)

DELETE_REQUESTS = Table(
    "delete_requests",
    (
        _required("id_request", LongType()),
        _optional("id_client", LongType()),
        _optional("id_article", LongType()),
        _optional("id_group", LongType()),
    ),
)

DASHBOARD_FILTERS = Table(
    "dashboard_filters",
    (
        _required("id_filter", LongType()),
        _optional("saison", StringType()),
        _optional("canaux", ArrayType(StringType())),
        _optional("segments", ArrayType(StringType())),
        _optional("pays", StringType()),
    ),
)

# Tables loaded from source files, in dependency order (parents before children).
SOURCE_TABLES = (CUSTOMERS, PRODUCT_GROUPS, ARTICLES, ARTICLE_PRODUCT_GROUPS, PURCHASES)
DATABASE_TABLES = (*SOURCE_TABLES, RFM_SCORES)
RAW_INPUTS = (
    CSV_LINES,
    WEATHER_RESPONSES,
    PURCHASE_FEED,
    PURCHASE_ARRIVALS,
    CATALOG_FEED,
    DELETE_REQUESTS,
    DASHBOARD_FILTERS,
)
TABLES = {table.name: table for table in (*DATABASE_TABLES, *RAW_INPUTS)}

# Table names used by existing CSV files and SQL scripts.
LEGACY_TABLE_NAMES = {"purchases": "transactions"}
