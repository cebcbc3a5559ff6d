"""Small shop datasets for tests. All rows, including the malformed ones, are synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from comptoir.model import TABLES

day = date.fromisoformat
BASE_TIMESTAMP = datetime(2024, 1, 10, 12, tzinfo=UTC)


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    table = TABLES[name]
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, schema=to_arrow_schema(table.schema))


def write_shop(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet, using an empty table for any not provided."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES.keys() - {"rfm_scores"} | tables.keys():
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_purchase(
    transaction_id,
    customer_id,
    article_id,
    purchase_date,
    amount,
    quantity=1,
    channel="online",
) -> tuple:
    return (
        transaction_id,
        customer_id,
        article_id,
        day(purchase_date),
        quantity,
        Decimal(amount),
        channel,
    )


def message(message_id, message_type, payload=(None,) * 7, minutes=0) -> tuple:
    """Build a point-of-sale message sent ``minutes`` after noon on 10 January 2024."""
    return (
        message_id,
        message_type,
        BASE_TIMESTAMP + timedelta(minutes=minutes),
        *payload,
    )


def make_received_message(arrival_id, sent_message, minutes=0) -> tuple:
    """Build an arrival record for a message received ``minutes`` after noon on 10 January 2024."""
    return arrival_id, BASE_TIMESTAMP + timedelta(minutes=minutes), *sent_message


def make_cancellation(message_id, transaction_id, minutes=0) -> tuple:
    return message(message_id, "cancel", (transaction_id, *[None] * 6), minutes)


def make_weather_body(readings: list[tuple]) -> str:
    days = [row[0] for row in readings]
    temperatures = [row[1] for row in readings]
    return json.dumps({"daily": {"time": days, "temperature_2m_mean": temperatures}})


def csv_lines(*files: tuple[str, str]) -> list[tuple]:
    """Build numbered CSV line records from one ``(entity, text)`` pair per file."""
    return [
        (file_id, line_no, entity, line)
        for file_id, (entity, text) in enumerate(files, start=1)
        for line_no, line in enumerate(text.split("\n"), start=1)
    ]


def make_small_shop() -> dict[str, list[tuple]]:
    """Build a dataset small enough to compute expected results by hand.

    Customer 8 has no purchases, group 3 is unused, article 2 is in two groups, and article 5 has
    neither a group nor a season.
    """
    january_readings = [("2022-01-01", 2.0), ("2022-01-02", 2.5), ("2022-01-03", None)]
    return {
        "customers": [
            (1, 25, "Active", "France", day("2019-01-10")),
            (2, 40, "Active", "France", day("2020-05-01")),
            (3, 33, "Pre-Active", "Suède", day("2018-03-15")),
            (4, 58, "Left Club", "Italie", day("2021-07-20")),
            (5, 18, "Active", "France", day("2022-12-31")),
            (6, 75, "Active", "Suède", day("2019-11-11")),
            (7, 47, "Pre-Active", "Italie", day("2020-02-29")),
            (8, 29, "Active", "Espagne", day("2022-06-01")),
        ],
        "product_groups": [
            (1, "Tops", "Shirts, polos"),
            (2, "Robes", None),
            (3, "Kids", "Unused"),
        ],
        "articles": [
            (1, "Polo Bleu", "Bleu", Decimal("10.00"), "Été", Decimal("4.0")),
            (2, "Kimono Rouge", "Rouge", Decimal("50.00"), "Été", Decimal("3.5")),
            (3, "Anorak Noir", "Noir", Decimal("125.00"), "Hiver", Decimal("4.8")),
            (4, "Cardigan Gris", "Gris", Decimal("125.00"), "Hiver", None),
            (5, "Body", None, Decimal("20.00"), None, Decimal("2.5")),
        ],
        "article_product_groups": [(1, 1), (2, 1), (2, 2), (3, 1), (4, 2)],
        "purchases": [
            make_purchase(1, 1, 3, "2023-12-31", 500, 4),
            make_purchase(2, 1, 2, "2023-06-15", 50, 1, "magasin"),
            make_purchase(3, 1, 1, "2022-01-10", 20, 2),
            make_purchase(4, 2, 4, "2023-01-01", 500, 4, "application"),
            make_purchase(5, 3, 2, "2023-10-01", 100, 2),
            make_purchase(6, 3, 5, "2022-01-20", 20, 1, "magasin"),
            make_purchase(7, 4, 1, "2022-02-14", 10, 1, "magasin"),
            make_purchase(8, 5, 2, "2020-02-29", 50, 1),
            make_purchase(9, 6, 5, "2023-06-15", 60, 3, "application"),
            make_purchase(10, 6, 5, "2021-03-01", 60, 3),
            make_purchase(11, 7, 1, "2023-12-01", 30, 3),
        ],
        "weather_responses": [
            (
                1,
                "home",
                "France",
                BASE_TIMESTAMP,
                200,
                make_weather_body([*january_readings, ("2022-02-01", -1.0)]),
            )
        ],
    }


SEASONS = [
    "Été",
    "E\u0301te\u0301",
    "Hiver",
    "Hiver",
    "Automne",
    "Printemps",
    "",
    "Toutes",
    None,
]
CHANNELS = ["online", "online", "appli", "Online", "online ", "😀", "\uff21"]
COUNTRIES = ["France", "France", "france", "Côte d'Orlune", 'Le "Cap"', ""]


def make_edge_case_shop() -> dict[str, list[tuple]]:
    """Build a dataset of edge cases that the schemas allow but clean data does not contain.

    Includes unknown customers, articles and groups, a duplicate article-group link, ties, refunds
    and negative IDs. The data is skewed: article 1 and customer 1 each account for a third of the
    purchases, with customer 1's concentrated in a few very large baskets.
    """
    rng = random.Random(7)
    choice = rng.choice

    def generate_date() -> date:
        return day("2019-11-20") + timedelta(days=rng.randrange(1530))

    def generate_purchase(transaction_id: int) -> tuple:
        customer_id = rng.randrange(-2, 64)
        article_id = rng.randrange(1, 165)
        purchase_date = generate_date()
        if rng.random() < 0.35:
            customer_id = 1
            purchase_date = day("2022-05-01") + timedelta(
                days=choice([0, 0, 1, 1, 2, 3, 4])
            )
        elif rng.random() < 0.5:
            article_id = 1
        amount = Decimal(
            choice(["19.99", "19.99", "0.01", "0", "-19.99", "-250", "120.50", "500"])
        )
        return (
            transaction_id,
            customer_id,
            article_id,
            purchase_date,
            choice([1, 1, 2, 9]),
            amount,
            choice(CHANNELS),
        )

    def generate_message(message_id: int) -> tuple:
        payload = list(generate_purchase(rng.randrange(1900, 2150)))
        payload[4] = choice([1, 1, 1, 1, 2, 3, 0, -1])
        if rng.random() < 0.2:
            payload[choice([0, 0, *range(7)])] = None
        message_type = choice(
            ["sale"] * 6 + ["correction", "correction", "cancel", "Sale", "refund"]
        )
        return message(
            message_id, message_type, payload, minutes=10 * rng.randrange(400)
        )

    def generate_catalog_change(change_id: int) -> tuple:
        return (
            change_id,
            BASE_TIMESTAMP,
            choice([None, *range(150, 175)]),
            choice(["Gilet", " Gilet ", "", None]),
            choice(["Vert", "", None]),
            choice([Decimal("9.90"), Decimal("35"), Decimal("0"), Decimal("-1"), None]),
            choice(SEASONS),
            choice([Decimal("4.5"), None]),
            choice([None, [], [None], [1, 1, 2], [3, None, 99]]),
        )

    ages = [-1, 0, 19, 20, 120]
    group_names = ["Tops", "tops", "Été", 'A, "b"', "😀", "\uff21", "Vide"]
    prices = [
        Decimal(price)
        for price in ("9.99", "19.99", "19.99", "19.99", "45.01", "999999.99")
    ]
    article_names = [
        "Pull",
        'Robe "été"',
        "Sac, grand",
        "C:\\jupe\\",
        "Deux\nlignes",
        " ",
        "😀" * 900,
    ]
    messages = [generate_message(message_id) for message_id in range(500)]
    changes = [generate_catalog_change(change_id) for change_id in range(80)]
    messages += rng.choices(messages, k=60) + messages[7:8] * 200
    changes += rng.choices(changes, k=20)
    rng.shuffle(messages)
    return {
        "customers": [
            (
                customer_id,
                choice(ages),
                choice(["Active", "active"]),
                choice(COUNTRIES),
                generate_date(),
            )
            for customer_id in (*range(-2, 60), 2**40)
        ],
        "product_groups": [
            (group_id, name, choice([None, "", "Un\r\ndeux"]))
            for group_id, name in enumerate(group_names, start=1)
        ],
        "articles": [
            (
                article_id,
                choice(article_names),
                choice(["Bleu", "", None]),
                choice(prices),
                choice(SEASONS),
                None,
            )
            for article_id in (*range(1, 160), 900, 901)
        ],
        "article_product_groups": [
            (article_id, group_id)
            for article_id in (*range(1, 163), 900)
            for group_id in rng.sample(
                [1, 2, 3, 4, 5, 6, 98, 99], choice([0, 1, 1, 2, 4])
            )
        ]
        + [(2, 5), (2, 5)],
        "purchases": [
            generate_purchase(transaction_id) for transaction_id in range(-3, 2000)
        ],
        "purchase_feed": messages,
        "purchase_arrivals": [
            make_received_message(n, row, n * 7919 % 20_000)
            for n, row in enumerate(messages)
        ],
        "catalog_feed": changes,
        "delete_requests": [
            (1, 1, 1, 1),
            (2, 2**40, 900, 7),
            (3, 2**40, 901, 98),
            (4, 62, 161, None),
            (5, None, None, None),
            (6, 777, 777, 1),
        ],
        "dashboard_filters": [
            (1, "Toutes", [], [], "Tous"),
            (2, None, None, None, None),
            (
                3,
                "",
                ["online", "online", None],
                ["Champion", "Fidèle", "Champion"],
                "France",
            ),
            (4, "Hiver", [None], [], None),
            (5, "Été", ["😀", "Online"], [None], "Tous"),
            (6, "Hiver", None, ["À risque", "absent"], ""),
            (7, "Tous", [], [], "Toutes"),
        ],
        "weather_responses": _make_edge_case_weather(rng),
        "csv_lines": csv_lines(*EDGE_CASE_DELIVERY),
    }


def _make_edge_case_weather(rng: random.Random) -> list[tuple]:
    def generate_body() -> str:
        days = [
            day("2020-03-01") + timedelta(days=rng.randrange(900)) for _ in range(700)
        ]
        temperatures = [None, -0.1, 0, 4.9, 5, 25.5, -7.4]
        readings = [
            (str(reading_date), rng.choice(temperatures)) for reading_date in days
        ]
        return make_weather_body([*readings, ("2023-07-01", None)])

    valid_body = make_weather_body([("2022-05-01", 1.5)])
    malformed_bodies = [
        None,
        "",
        "null",
        valid_body[:-1],
        valid_body + "}",
        valid_body + " trailing",
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
        valid_body.replace("1.5", '"1.5"'),
        valid_body.replace("1.5", "true"),
        make_weather_body(
            [("2022-05-01", 1), ("2022-05-02", "n/a"), ("2022-05-03", [1, 2, 3])]
        ),
        valid_body.replace("1.5", "1.5, 2"),
        valid_body.replace("05-01", "02-30"),
        valid_body.replace("05-01", "5-1"),
        valid_body.replace("05-01", "05-01T00:00"),
        make_weather_body([(None, 1.5)]),
        '{"daily": {"time": []}}',
    ]
    later_timestamp = BASE_TIMESTAMP + timedelta(seconds=1)
    responses = [
        ("home", "France", BASE_TIMESTAMP, 200, generate_body()),
        ("home", "France", later_timestamp, 200, generate_body()),
        ("home", "France", later_timestamp, 399, generate_body()),
        ("Home", "France", BASE_TIMESTAMP, 200, generate_body().replace(", ", ",\n ")),
        ("cap", 'Le "Cap"', BASE_TIMESTAMP, 200, generate_body()),
        ("down", "france", BASE_TIMESTAMP, 200, generate_body()),
        ("down", "france", later_timestamp, 400, valid_body),
        ("silent", "france", BASE_TIMESTAMP, None, valid_body),
        ("no days", "france", BASE_TIMESTAMP, 200, make_weather_body([])),
        *(
            (f"broken {n}", "France", BASE_TIMESTAMP, 200, body)
            for n, body in enumerate(malformed_bodies)
        ),
    ]
    return [(response_id, *response) for response_id, response in enumerate(responses)]


# Deliberately malformed CSV files covering every error type the loader must distinguish.
EDGE_CASE_DELIVERY = (
    (
        "customers",
        "id_client,age,statut_membre,pays,date_inscription\n"
        "1,0,Active,France,2020-02-29\n"
        '001,0,"Active",France,2020-02-29,surplus\n'
        "2,120,Active, ,2020-01-01\n"
        "3,121,Active,France,2020-01-01\n"
        "3,30,Active,NULL,2020-01-01\n"
        "4,-1,,France,2020-01-01\n"
        "5,30,Active,France,2020-01-01\n"
        "5,31,Active,France,2020-01-01\n"
        "6,abc,Active,France,2023-02-30\n"
        "\n"
        " \n"
        '7, 30,"",France,2020-1-1\n'
        "8,2147483648,Active,France,0000-01-01\n"
        "9223372036854775808,+3,Active,France,2020-01-01 \n"
        "٣,30",
    ),
    (
        "customers",
        '"pays",note,"id_client",age,date_inscription,Statut_Membre\n'
        '"A, ""b""",x,9,44,2021-01-01,y',
    ),
    (
        "product_groups",
        "id_group,nom_group,description\n"
        '1,Tops,\n1,Tops,""\n2,tops,a\\\n'
        "3,Sacs,a\n4,Sacs,a\n5,Pulls,a\n5,Gilets,a\n"
        "6,,a\n,Tops,a",
    ),
    (
        "articles",
        "prix,nom,id_article,note_moyenne\n"
        '9.9,"Pull ""doux"", gris",1,4.5\n'
        '9.90,"Pull ""doux"", gris",1,4.5\n'
        '999999.99,"C:\\",2,\n'
        "1000000,Sac,3,\n"
        "0.00,Sac,4,\n"
        '"12,50",Sac,5,\n'
        "1.234,Sac,6,\n"
        "5.,Sac,7,\n"
        ".5,Sac,8,\n"
        "1e2,Sac,9,\n"
        "5,Sac,10,4.55\n"
        "5,Sac,11,100",
    ),
    (
        "article_product_groups",
        "id_group,id_article\n1,1\n1,1\n2,1\n3,1\n1,3\n1,77\n88,77\nx,1\n1",
    ),
    (
        "purchases",
        "id_transaction,id_client,id_article,date_achat,quantite,prix_total,canal\n"
        "1,1,1,2023-01-01,1,-5,appli\n"
        "id_transaction,id_client,id_article,date_achat,quantite,prix_total,canal\n"
        "2,2,2,2023-01-02,1,27.9,\n"
        "3,2,2,2023-01-03,0,1,appli\n"
        "3,2,2,2023-01-03,1,1,appli\n"
        "4,5,1,2023-01-04,1,1,appli\n"
        "4,5,1,2023-01-04,1,1,appli\n"
        "5,99,98,2023-01-05,1.5,8.90 €,appli\n"
        "6,3,4,2023-01-06,1,1,appli\n" + "-7,9,1,2024-01-05,2,0,online \n" * 40,
    ),
    (
        "purchases",
        "prix_total,quantite,date_achat,id_article,id_client,id_transaction\n3,1,2022-01-01,2,3,8",
    ),
    ("purchases", "canal"),
    ("purchases", "\n1,2,3"),
    ("suppliers", "id_client\n99"),
)
