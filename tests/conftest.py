import csv
import itertools
import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from comptoir.model import SOURCE_TABLES, LEGACY_TABLE_NAMES
from comptoir.session import create_local_session
from comptoir.sources.ranges import AffectedRanges
from comptoir.sources.tables import open_tables, open_warehouse
from tests import shops


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_local_session(
        os.cpu_count(),
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory) -> str:
    return shops.write_shop(tmp_path_factory.mktemp("small"), shops.make_small_shop())


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return shops.write_shop(tmp_path_factory.mktemp("odd"), shops.make_edge_case_shop())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return shops.write_shop(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def small(spark, small_dir):
    return open_tables(spark, small_dir)


@pytest.fixture
def shop_with(spark, tmp_path):
    """Return a factory that builds a new warehouse from the small shop with table overrides."""
    counter = itertools.count()

    def make_warehouse(**overrides):
        shop_dir = tmp_path / f"shop{next(counter)}"
        return open_warehouse(
            spark, shops.write_shop(shop_dir, shops.make_small_shop() | overrides), None
        )

    return make_warehouse


@pytest.fixture
def without_broadcast(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def touched_rows(monkeypatch) -> dict:
    """Capture the rows of the most recently created ``AffectedRanges`` for each table."""
    rows_by_table = {}
    original_init = AffectedRanges.__init__

    def init_spy(self, warehouse, name, *args):
        original_init(self, warehouse, name, *args)
        rows_by_table[name] = self.rows

    monkeypatch.setattr(AffectedRanges, "__init__", init_spy)
    return rows_by_table


@pytest.fixture
def passes_over(spark, monkeypatch):
    """Return a function counting the test's Spark actions that read a path containing a substring."""
    input_files_per_action = []

    def spy_on_action(cls, method_name, get_df=lambda df: df):
        original_action = getattr(cls, method_name)

        def action_spy(self, *args):
            input_files_per_action.append(get_df(self).inputFiles())
            return original_action(self, *args)

        monkeypatch.setattr(cls, method_name, action_spy)

    for method_name in ("collect", "count", "isEmpty"):
        spy_on_action(type(spark.range(0)), method_name)
    spy_on_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    return lambda substring: sum(
        any(substring in file for file in files) for files in input_files_per_action
    )


@pytest.fixture
def csv_dir(tmp_path) -> Path:
    """Write the small shop as five CSV files, using the legacy name for the purchases table."""
    output_dir = tmp_path / "csv"
    output_dir.mkdir()
    for table in SOURCE_TABLES:
        path = output_dir / f"{LEGACY_TABLE_NAMES.get(table.name, table.name)}.csv"
        with open(path, "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows(
                [table.columns, *shops.make_small_shop()[table.name]]
            )
    return output_dir
