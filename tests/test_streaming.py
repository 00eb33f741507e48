"""Test that streaming jobs match batch results regardless of micro-batch boundaries or interruptions."""

import random
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from larder.sources import schemas
from larder.streaming import ingest
from larder.streaming.feed import read_sales_stream
from larder.streaming.ingest import SalesIngest
from larder.streaming.totals import DailySeries, HourlySales, QualityMonitor
from larder.streaming.usage import OveruseAlerts, SlidingUsage
from tests.builders import (
    make_date,
    line,
    get_month_partition,
    make_noon_timestamp,
    partitions_read,
    plans_written,
    raw_sales,
    recipes,
    rows,
    write_parquet,
)


class FileStreamSource:
    """A directory-backed streaming source that writes one Parquet file of sales lines per micro-batch."""

    def __init__(self, spark, source_dir):
        self.spark = spark
        self.folder = source_dir
        self.deliveries = 0

    def deliver(self, lines):
        self.deliveries += 1
        write_parquet(
            self.folder / f"{self.deliveries}.parquet", lines, schemas.SALES_SCHEMA
        )
        return read_sales_stream(self.spark, str(self.folder), max_files_per_batch=1)


@pytest.fixture
def till(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "feed")


def stop_before_commit(job, stream_df):
    """Simulate a failure after the job writes a micro-batch but before Spark commits it."""
    original_store = job.store

    def store_and_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise RuntimeError("job stopped")

    job.store = store_and_fail
    with pytest.raises(StreamingQueryException, match="job stopped"):
        job.catch_up(stream_df)


@pytest.mark.parametrize(
    ("job", "needs_recipes"),
    [
        (SalesIngest, False),
        (DailySeries, False),
        (SlidingUsage, True),
        (OveruseAlerts, True),
    ],
)
def test_single_day_batch_reads_only_its_month_partition(
    spark, folder, job, needs_recipes
):
    job = (
        job(spark, folder, recipes(spark, [("a", "Salt", 10)]))
        if needs_recipes
        else job(spark, folder)
    )
    job.store(
        job.transform(raw_sales(spark, [line("a", day) for day in range(100)])), 0
    )
    with partitions_read() as scanned_partitions:
        job.store(job.transform(raw_sales(spark, [line("a", 45, 9)])), 1)
    assert {partition for _, partition in scanned_partitions} == {
        get_month_partition(45)
    }


def test_row_is_late_from_second_day_after_sale(spark, folder):
    lines = [
        line(on=day, received_at=make_noon_timestamp(5)) for day in (6, 5, 4, 3)
    ] + [line(on=0, quantity=0, received_at=make_noon_timestamp(5))]
    counts_df = QualityMonitor(spark, folder).transform(
        raw_sales(spark, [*lines, line(on=9, order_date="soon")])
    )
    assert rows(counts_df, "received_date", "late_rows", "max_delay_days") == [
        (make_date(5), 1, 2),
        (make_date(9), 0, None),
    ]


def test_ingest_drops_only_exact_duplicates_and_quarantines_each_row_once(
    spark, till, folder
):
    SalesIngest(spark, folder).catch_up(
        till.deliver([line(unit_price="5"), line(quantity=0)])
    )
    duplicate_line = line(unit_price="5", received_at=make_noon_timestamp(400))
    distinct_lines = [
        line(unit_price="5.0"),
        line(total_price="5"),
        line(order_date="soon"),
    ]
    stream_df = till.deliver([duplicate_line, *distinct_lines])
    stop_before_commit(SalesIngest(spark, folder), stream_df)
    job = SalesIngest(spark, folder)
    assert rows(job.catch_up(stream_df), "unit_price", "total_price") == [
        (None, 5),
        (5, None),
        (5, None),
    ]
    assert rows(job.quarantine(), "finding", "batch_id") == [
        ("bad_date", 1),
        ("bad_quantity", 0),
    ]


def test_ingest_shuffles_once_per_batch(spark, till, folder):
    job = SalesIngest(spark, folder)
    with plans_written() as plans:
        job.catch_up(till.deliver([line(on=day) for day in (0, 40, 0)]))
        result_df = job.catch_up(till.deliver([line(on=day) for day in (40, 80, 80)]))
    assert rows(result_df, "order_date") == [
        (make_date(0),),
        (make_date(40),),
        (make_date(80),),
    ]
    assert [plan.count("- Exchange ") for plan in plans["clean_sales"]] == [1, 1]


def test_ingest_scans_first_batch_only_twice(spark, till, folder, monkeypatch):
    monkeypatch.setattr(ingest, "_LINES_PER_TASK", 10)
    query = SalesIngest(spark, folder).start(
        till.deliver([line(on=day) for day in range(40)])
    )
    query.awaitTermination()
    assert query.lastProgress.numInputRows == 2 * 40


def test_ingest_splits_skewed_day_evenly_and_still_deduplicates(
    spark, till, folder, monkeypatch
):
    monkeypatch.setattr(ingest, "_LINES_PER_TASK", 200)
    lines = [line(order_id=order_id) for order_id in range(400)] + [
        line(None, day, line_id=None) for day in range(1, 91)
    ]
    job = SalesIngest(spark, folder)
    result_df = job.catch_up(till.deliver([*lines, line(order_date=None)] * 2))
    assert result_df.count() == result_df.distinct().count() == len(lines)
    assert rows(job.quarantine(), "finding") == [("bad_date",)] * 2
    file_row_counts = [
        pq.read_metadata(file).num_rows for file in result_df.inputFiles()
    ]
    assert len(file_row_counts) <= 7 and max(file_row_counts) <= 130


@pytest.mark.parametrize(
    "lines", [[], [{}, line(order_date="soon")]], ids=["empty", "undated"]
)
def test_ingest_handles_batch_without_valid_order_dates(spark, till, folder, lines):
    job = SalesIngest(spark, folder)
    assert rows(job.catch_up(till.deliver(lines))) == []
    assert rows(job.catch_up(till.deliver([line()])), "order_date") == [(make_date(0),)]
    assert rows(job.quarantine(), "finding", "batch_id") == [("bad_date", 0)] * len(
        lines
    )


def test_hourly_lateness_cutoff_is_exactly_48_hours_after_each_sale(
    spark, till, folder
):
    arrival_times = [
        make_noon_timestamp(-1),
        make_noon_timestamp(2),
        datetime(2024, 1, 3, 12, 0, 0, 1),
    ]
    stream_df = till.deliver(
        [
            *(line(received_at=ts, total_price="4") for ts in arrival_times),
            line(order_time="noon"),
        ]
    )
    assert rows(HourlySales(spark, folder).catch_up(stream_df)) == [
        (make_date(0), 12, "Garden", 2, 2, 8, 1)
    ]


def test_late_data_updates_and_retracts_alert(spark, till, folder):
    job = OveruseAlerts(spark, folder, recipes(spark, [("a", "Salt", 10)]))
    alerts_df = job.catch_up(
        till.deliver([line("a", 0, 10), line("a", 8, 11), line("a", 10, 1)])
    )
    assert rows(alerts_df) == [("Salt", make_date(13), 110, make_date(10), 120)]
    assert rows(job.catch_up(till.deliver([line("a", 7, 2)]))) == [
        ("Salt", make_date(13), 110, make_date(8), 130)
    ]
    assert rows(job.catch_up(till.deliver([line("a", 3, 5)]))) == []


def test_aggregated_usage_shuffles_once_for_write_and_once_for_alerts(
    spark, till, folder
):
    job = OveruseAlerts(spark, folder, recipes(spark, [("a", "Salt", 10)]))
    with plans_written() as plans:
        alerts_df = job.catch_up(till.deliver([line("a", 0), line("a", 7, 2)]))
    assert rows(alerts_df) == [("Salt", make_date(13), 11, make_date(7), 20)]
    (usage_plan,), (alerts_plan,) = plans["daily_usage"], plans["alerts"]
    assert re.findall(r"Exchange \w+\((\w+)", usage_plan) == ["_part"]
    assert re.findall(r"Exchange \w+\((\w+)", alerts_plan) == ["_part", "ingredient"]
    assert "Join" not in alerts_plan


def test_batch_preserves_alerts_for_other_ingredients_and_weeks(spark, till, folder):
    # Synthetic edge cases: duplicate and incomplete recipe rows, duplicate lines, and lines with no ingredient usage.
    recipes_df = recipes(
        spark, [("a", "Salt", 5), ("a", "Salt", 5), ("a", None, 1), ("b", "Figs", 10)]
    )
    lines = [
        line(sku, day)
        for sku in "ab"
        for day, line_count in ((20, 1), (27, 2), (34, 4), (41, 8))
        for _ in range(line_count)
    ]
    no_usage_lines = [
        {},
        line(None, 27, pizza_name=None),
        line("c", 27),
        line("a", 27, None),
    ]
    job = OveruseAlerts(spark, folder, recipes_df)
    assert rows(job.catch_up(till.deliver([]))) == []
    expected_alerts = [
        (ingredient, make_date(day))
        for ingredient in ("Figs", "Salt")
        for day in (27, 34, 41)
    ]
    assert (
        rows(job.catch_up(till.deliver(lines)), "ingredient", "week_end")
        == expected_alerts
    )
    assert (
        rows(job.catch_up(till.deliver(no_usage_lines)), "ingredient", "week_end")
        == expected_alerts
    )
    assert (
        rows(job.catch_up(till.deliver([line("a", 28, 4)])), "ingredient", "week_end")
        == expected_alerts[:-1]
    )


def test_reports_sold_skus_without_recipe(spark, till, folder, caplog):
    job = SlidingUsage(spark, folder, recipes(spark, [("a", "Salt", 10)]))
    usage_df = job.catch_up(till.deliver([line("a"), line("A", 0, 2), line("A", 1, 3)]))
    assert rows(usage_df) == [
        ("Salt", make_date(window_end), 10) for window_end in range(7)
    ]
    assert rows(job.unmatched.read()) == [("A", 5)]
    assert "1 sold SKU(s) have no recipe" in caplog.text


@pytest.mark.parametrize("file", ["sales.parquet", "sales.parquet/part-0.parquet"])
def test_read_sales_stream_accepts_file_or_directory(spark, tmp_path, folder, file):
    write_parquet(tmp_path / file, [line()], schemas.SALES_SCHEMA)
    assert (
        DailySeries(spark, folder)
        .catch_up(read_sales_stream(spark, f"{tmp_path}/sales.parquet"))
        .count()
        == 1
    )


def test_read_sales_stream_raises_on_missing_column(spark, tmp_path):
    write_parquet(tmp_path / "1.parquet", [line()], schemas.SALES_SHEET_SCHEMA)
    with pytest.raises(schemas.MissingColumnsError, match="received_at"):
        read_sales_stream(spark, str(tmp_path))


def test_uses_rocksdb_state_store_without_changing_session_conf(spark, till, folder):
    original_conf = spark.conf.getAll
    query = QualityMonitor(spark, folder).start(till.deliver([line()]))
    query.awaitTermination()
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.getAll == original_conf
