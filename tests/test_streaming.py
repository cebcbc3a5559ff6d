"""Test streaming jobs one input file at a time, restarting the job before each file."""

import itertools
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from comptoir.sources import ranges
from comptoir.sources.tables import open_warehouse
from comptoir.sources.warehouse import Warehouse
from comptoir.streaming import results_sql
from comptoir.streaming.closing import (
    CLOSED_DAYS,
    OPEN_DAYS,
    DailyClose,
    run_stream_daily_close,
)
from comptoir.streaming.ingest import PurchaseIngest
from comptoir.streaming.job import read_feed
from comptoir.streaming.revenue import CategoryRevenue, MonthlyRevenue, SlidingKpis
from comptoir.streaming.shoppers import BasketSessions, RfmMetrics
from tests.compare import assert_equals_sql, collect_column, collect_tuples
from tests.shops import (
    make_received_message,
    make_arrow_table,
    make_cancellation,
    day,
    message,
    make_purchase,
)

MINUTES_PER_DAY = 24 * 60


def sale(message_id, minutes=0, amount=10, client=1, when="2024-01-10"):
    return message(
        message_id,
        "sale",
        make_purchase(100 + message_id, client, 2, when, amount),
        minutes,
    )


@pytest.fixture
def deliver(spark, small_dir, tmp_path):
    """Return a function that writes any given messages to the input directory and runs a job.

    Each call starts a new job instance and waits for it to process all available input.
    """
    input_dir = tmp_path / "inbox"
    file_ids = itertools.count()
    input_dir.mkdir()

    def run_job(job_type, *messages):
        if messages:
            path = input_dir / f"{next(file_ids)}.parquet"
            pq.write_table(make_arrow_table(job_type.source.name, messages), path)
        job = job_type(open_warehouse(spark, small_dir, str(tmp_path / "warehouse")))
        job.start(read_feed(spark, str(input_dir), job_type.source)).awaitTermination()
        return job

    return run_job


@pytest.mark.parametrize("published", [False, True])
def test_ingest_is_exactly_once_on_failure_before_or_after_publish(deliver, published):
    class FailingIngest(PurchaseIngest):
        def publish(self, batch, notes):
            if published:
                super().publish(batch, notes)
            raise ConnectionError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        deliver(FailingIngest, sale(1), sale(2, client=99))
    job = deliver(PurchaseIngest, sale(1), sale(2, client=99), sale(3))
    assert sorted(collect_column(job.result(), "id_message")) == [1, 3]
    assert collect_tuples(
        job.warehouse["rejected_sales"].select("id_message", "reason")
    ) == [(2, "orphan")]


def test_totals_update_after_each_batch_and_spark_conf_is_unchanged(spark, deliver):
    original_conf = spark.conf.getAll
    assert collect_column(deliver(CategoryRevenue, sale(1)).result(), "ca_total") == [
        10,
        10,
    ]
    assert collect_column(
        deliver(CategoryRevenue, sale(1), sale(2)).result(), "ca_total"
    ) == [20, 20]
    assert spark.conf.getAll == original_conf


def test_running_stream_processes_new_files(spark, small_dir, tmp_path):
    input_dir = tmp_path / "live"
    input_dir.mkdir()
    job = PurchaseIngest(open_warehouse(spark, small_dir, None))
    query = job.start(read_feed(spark, str(input_dir)), every="100 milliseconds")
    try:
        for n in (1, 2):
            pq.write_table(
                make_arrow_table("purchase_feed", [sale(1), sale(n)]),
                input_dir / ".part",
            )
            (input_dir / ".part").rename(input_dir / f"{n}.parquet")
            while job.last_batch < n - 1:
                query.processAllAvailable()
            assert job.result().count() == n
    finally:
        query.stop()


def test_missing_checkpoint_fails_job_instead_of_skipping_batches(
    spark, deliver, tmp_path
):
    Warehouse(spark, str(tmp_path / "warehouse")).publish(
        notes={"accepted_sales_batch": 5}
    )
    with pytest.raises(StreamingQueryException, match="older than the job's tables"):
        deliver(PurchaseIngest, sale(1))


def test_out_of_order_cancellation_removes_sale(deliver):
    correction = message(
        9, "correction", make_purchase(8, 5, 2, "2024-03-01", 45, 1, "appli")
    )
    deliver(MonthlyRevenue, make_cancellation(5, 101), correction)
    monthly_revenue = deliver(MonthlyRevenue, sale(1), correction).result()
    affected_months = monthly_revenue.filter("mois >= '2024' OR mois = '2020-02'")
    assert collect_tuples(affected_months) == [("2024-03", "appli", 1, 45)]


def test_window_is_end_exclusive_and_counts_distinct_buyers_across_batches(deliver):
    deliver(SlidingKpis, sale(1))
    windows = sorted(
        collect_tuples(deliver(SlidingKpis, sale(2, minutes=6 * 60)).result())
    )
    assert windows[0][0] == datetime(2024, 1, 9, 18)
    assert [(row[1], row[3]) for row in windows] == [
        (1, 1),
        (2, 1),
        (2, 1),
        (2, 1),
        (1, 1),
    ]


def test_only_changed_buyers_are_published_and_refund_clears_big_spender_flag(deliver):
    initial = deliver(RfmMetrics, sale(1, client=2), sale(2, client=1)).result()
    assert dict(initial.select("id_client", "nouveau_gros_client").collect()) == {
        1: False,
        2: True,
    }
    job = deliver(RfmMetrics, sale(3, amount=-10, client=2))
    assert sorted(collect_tuples(job.result())) == [
        (1, 173, 4, 580, False),
        (2, 173, 3, 500, False),
    ]
    assert job.warehouse[job.name].count() == 3


def test_late_sale_merges_two_sessions(deliver):
    initial_job = deliver(
        BasketSessions, sale(1, 0), sale(2, 60), sale(3, 91), sale(4, 60, client=2)
    )
    assert initial_job.result().count() == 4
    merged = (
        deliver(BasketSessions, sale(5, 30), sale(1, 0))
        .result()
        .filter("id_client = 1")
    )
    assert sorted(collect_tuples(merged)) == [
        (1, datetime(2024, 1, 10, 12), datetime(2024, 1, 10, 13), 3, 3, 30),
        (1, datetime(2024, 1, 10, 13, 31), datetime(2024, 1, 10, 13, 31), 1, 1, 10),
    ]


def test_session_spans_midnight(deliver):
    deliver(BasketSessions, sale(1, 12 * 60 - 30), sale(2, 12 * 60 + 30))
    assert collect_column(
        deliver(BasketSessions, sale(3, 12 * 60)).result(), "nb_lignes"
    ) == [3]


@pytest.mark.parametrize(
    ("job_type", "log", "counted", "times"),
    [
        (BasketSessions, BasketSessions.name, "nb_lignes", 1),
        (SlidingKpis, SlidingKpis.buyers, "nb_ventes", 4),
    ],
)
def test_very_late_sale_is_counted_and_reads_only_nearby_days(
    deliver, touched_rows, monkeypatch, job_type, log, counted, times
):
    monkeypatch.setattr(ranges, "RANGE_ROWS", 2 * times)
    deliver(job_type, *(sale(n, n * 60, client=n) for n in range(1000)))
    job = deliver(job_type, sale(2000, 3 * MINUTES_PER_DAY))
    assert 0 < touched_rows[log].count() < job.warehouse[log].count() / 6
    assert sum(collect_column(job.result(), counted)) == 1001 * times


def test_closed_day_is_immutable_and_late_sales_become_adjustments(deliver):
    def deliver_on_day(day_offset, *sales):
        return deliver(
            DailyClose,
            *(
                make_received_message(
                    10 * day_offset + row[0], row, day_offset * MINUTES_PER_DAY
                )
                for row in sales
            ),
        )

    on_time_sale = sale(1)
    day_3_sale = sale(2, 3 * MINUTES_PER_DAY, when="2024-01-13")
    assert (
        deliver_on_day(3, on_time_sale, day_3_sale, sale(3, amount=5))
        .warehouse[CLOSED_DAYS]
        .isEmpty()
    )
    deliver_on_day(4, sale(4, 4 * MINUTES_PER_DAY, when="2024-01-14"))
    job = deliver_on_day(
        5,
        on_time_sale,
        sale(5, amount=7),
        sale(6, 4 * MINUTES_PER_DAY, when="2023-01-01"),
    )

    assert collect_tuples(job.warehouse[CLOSED_DAYS]) == [(day("2024-01-10"), 2, 15)]
    assert job.warehouse[OPEN_DAYS].count() == 2
    assert sorted(collect_tuples(job.result())) == [
        (day("2023-01-01"), True, 0, 0, 1, 10),
        (day("2024-01-10"), True, 2, 15, 1, 7),
        (day("2024-01-13"), False, 1, 10, 0, 0),
        (day("2024-01-14"), False, 1, 10, 0, 0),
    ]


@pytest.mark.parametrize(
    ("sent", "arrived"), [(365 * MINUTES_PER_DAY, 0), (0, 365 * MINUTES_PER_DAY)]
)
def test_one_year_clock_skew_does_not_close_days(deliver, sent, arrived):
    deliver(
        DailyClose, make_received_message(1, sale(1, sent, when="2025-01-09"), arrived)
    )
    job = deliver(
        DailyClose,
        make_received_message(
            2, sale(2, MINUTES_PER_DAY, when="2024-01-11"), MINUTES_PER_DAY
        ),
    )
    assert job.result().filter("cloture OR nb_ajustements > 0").isEmpty()


@pytest.mark.parametrize("deliveries", [1, 3, 10])
def test_daily_close_result_and_state_size_are_independent_of_batch_count(
    shop_with, deliveries
):
    sales = [
        sale(n, n // 10 * MINUTES_PER_DAY, when=f"2024-01-{10 + n // 10}")
        for n in range(200)
    ]
    delays = [
        0,
        0,
        0,
        3 * MINUTES_PER_DAY + 719,
        3 * MINUTES_PER_DAY + 720,
        9 * MINUTES_PER_DAY,
        0,
    ]
    indexed_sales = enumerate(sales + sales[::3])
    arrivals = [
        make_received_message(n, row, row[0] // 10 * MINUTES_PER_DAY + delays[n % 7])
        for n, row in indexed_sales
    ]
    warehouse = shop_with(purchase_arrivals=arrivals[::-1])
    result = DailyClose(warehouse).replay(warehouse["purchase_arrivals"], deliveries)
    assert_equals_sql(result, results_sql.DAILY_CLOSE, warehouse.base.folder)
    assert (
        sum(collect_column(result, "nb_ajustements")) > 20
        and warehouse[OPEN_DAYS].count() == 4
    )
    assert not any(Path(warehouse.root).glob("_streams/*/checkpoint/state"))


def test_daily_close_counts_every_sale_exactly_once(spark, odd_dir):
    daily_totals = run_stream_daily_close(spark, odd_dir).selectExpr(
        "jour",
        "nb_ventes + nb_ajustements AS nb_ventes",
        "ca_total + ca_ajustements AS ca_total",
    )
    assert_equals_sql(daily_totals, results_sql.DAILY_SALES, odd_dir)
