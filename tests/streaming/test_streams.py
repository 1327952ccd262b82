import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tarnhouse.sources.raw import (
    FEED_RECORDS,
    ORDER_HISTORY,
    WEATHER_RESPONSES,
    WEB_SESSIONS,
)
from tarnhouse.sources.tables import Table
from tarnhouse.streaming import (
    expected_sql,
    flights,
    sales,
    sessions,
    transfers,
    weather,
)
from tests.comparing import assert_matches_sql, values
from tests.landing import corrupt_files

# Each stream with the table it reads and the columns whose values do not depend on the order of reading.
STREAMS = {
    weather.stream_weather_fact_upsert: (WEATHER_RESPONSES, ["*"]),
    weather.stream_weather_daily_windows: (WEATHER_RESPONSES, ["*"]),
    flights.stream_flight_dedup: (FEED_RECORDS, ["icao24", "snapshot_timestamp"]),
    sessions.stream_session_windows: (WEB_SESSIONS, ["*"]),
    sales.stream_daily_sales: (ORDER_HISTORY, ["*"]),
    transfers.stream_transfer_alerts: (FEED_RECORDS, ["*"]),
}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    """Every batch commits files for each partition of its state, and these tests run many batches."""
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", partitions)


def name_of(job):
    return job.__name__


def add_weather_response(landing, day, *hours, temperature=1.0):
    hourly = {"time": list(hours), "temperature_2m": [temperature] * len(hours)}
    call = {"response_id": day, "hourly": hourly, "ingested_at": datetime(2026, 6, day)}
    landing.add(WEATHER_RESPONSES, call, feed="weather", point_id="p")


@pytest.mark.parametrize("job", STREAMS, ids=name_of)
def test_a_shuffled_stream_that_is_stopped_mid_batch_loses_and_doubles_nothing(
    spark, landing, small_tables, lake, monkeypatch, job
):
    table, columns = STREAMS[job]
    rows = pq.read_table(table.path(small_tables))
    order = random.Random(0).sample(range(len(rows)), len(rows))
    landing.add_file(table, rows.take(order[0::3]))
    job(spark, landing.dir, lake.root)

    commit = Table._commit

    def stop_after_one_write(*arguments):
        commit(*arguments)
        raise InterruptedError

    landing.add_file(table, rows.take(order[1::3]))
    landing.add_file(table, rows.take(order[2::3]))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "_commit", stop_after_one_write)
        job(spark, landing.dir, lake.root, files_per_batch=1)

    result = job(spark, landing.dir, lake.root, files_per_batch=1)
    sql = f"SELECT {', '.join(columns)} FROM ({getattr(expected_sql, job.__name__.upper())})"
    assert_matches_sql(result.select(*columns), sql, small_tables)


@pytest.mark.parametrize("job", STREAMS, ids=name_of)
def test_a_stream_without_files_is_empty(spark, landing, job):
    assert job(spark, landing.dir).isEmpty()


def test_dates_without_newer_weather_keep_their_files(spark, landing, lake):
    add_weather_response(landing, 10, "2026-06-08T00:00", "2026-06-09T00:00")
    before = set(
        weather.stream_weather_fact_upsert(spark, landing.dir, lake.root).inputFiles()
    )
    add_weather_response(landing, 9, "2026-06-08T00:00")
    add_weather_response(landing, 11, "2026-06-09T00:00")
    fact = weather.stream_weather_fact_upsert(spark, landing.dir, lake.root)
    (kept,) = before.intersection(fact.inputFiles())
    assert "2026-06-08" in kept and values(fact, "response_id") == [10, 11]


def test_the_daily_outlook_counts_revisions_however_late_but_not_repeats(
    spark, landing
):
    add_weather_response(landing, 1, "2026-06-01T23:00")
    add_weather_response(landing, 2, "2026-06-01T23:00")
    add_weather_response(landing, 3, "2026-06-01T23:00", temperature=5.0)
    add_weather_response(landing, 20, "2026-06-20T00:00")
    add_weather_response(landing, 21, "2026-06-20T00:00")
    add_weather_response(
        landing, 22, "2026-06-01T23:00", "1969-12-31T00:00", temperature=99.0
    )
    days = weather.stream_weather_daily_windows(spark, landing.dir, files_per_batch=1)
    assert values(days, "observation_date", "readings", "max_temperature_c") == [
        (date(1969, 12, 31), 1, 99.0),
        (date(2026, 6, 1), 3, 99.0),
        (date(2026, 6, 20), 1, 1.0),
    ]


def test_a_snapshot_is_late_only_by_its_own_arrival(spark, landing, lake):
    def snapshot(aircraft, seconds):
        return {"time": int(seconds), "states": [[aircraft]]}

    four_days_before = datetime(2026, 6, 6, 12, tzinfo=UTC).timestamp()
    landing.add_feed(
        "air_states",
        snapshot("wrong clock", datetime(2031, 1, 1, tzinfo=UTC).timestamp()),
        day=9,
    )
    landing.add_feed("air_states", day=9)
    edges = snapshot("just in time", four_days_before), snapshot(
        "late", four_days_before - 1
    )
    landing.add_feed("air_states", *edges, "", day=10)
    positions = flights.stream_flight_dedup(
        spark, landing.dir, lake.root, files_per_batch=1
    )
    assert values(positions, "icao24") == ["just in time", "wrong clock"]
    counts = lake.latest_manifest("flight_positions")
    assert (counts["late_records"], counts["unreadable_air_states"]) == (1, 1)


def test_a_visit_falls_in_four_windows_unless_it_is_untimed_or_late(
    spark, landing, lake
):
    times = [datetime(2026, 6, 6, 6), datetime(2026, 6, 5, 23, 59), None, None]
    landing.add(
        WEB_SESSIONS,
        *[{"session_timestamp": at} for at in times],
        brand="Acme",
        ingest_date=date(2026, 6, 10),
    )
    windows = sessions.stream_session_windows(spark, landing.dir, lake.root)
    starts = [
        datetime(2026, 6, day, hour) for day, hour in [(5, 12), (5, 18), (6, 0), (6, 6)]
    ]
    assert values(windows, "window_start", "sessions", "revenue") == [
        (start, 1, 0) for start in starts
    ]
    counts = lake.latest_manifest("session_windows")
    assert (counts["skipped_rows"], counts["late_rows"]) == (2, 1)


def test_a_new_version_takes_back_what_its_order_contributed(spark, landing):
    def version(loaded, ordered, amount):
        order = {
            "order_id": None,
            "order_timestamp": f"2026-05-0{ordered}",
            "total_amount": amount,
        }
        landing.add_history(ORDER_HISTORY, order, day=loaded)

    version(loaded=2, ordered=1, amount=Decimal(10))
    version(loaded=3, ordered=2, amount=Decimal(20))
    version(loaded=4, ordered=2, amount=None)
    version(loaded=1, ordered=3, amount=Decimal(30))
    totals = sales.stream_daily_sales(spark, landing.dir, files_per_batch=1)
    assert totals.collect() == [(date(2026, 5, 2), "Acme", 1, None, None)]


def test_an_alert_is_raised_by_a_late_first_event_and_withdrawn_by_a_later_one(
    spark, landing, lake
):
    def alerts_after(seq, status, **terms):
        landing.add_feed(
            "transfers", {"invoice_id": "i", "seq": seq, "status": status, **terms}
        )
        return transfers.stream_transfer_alerts(spark, landing.dir, lake.root).count()

    assert alerts_after(2, "FAILED") == 0
    assert alerts_after(1, "INVOICED", max_retry=1) == 1
    assert alerts_after(3, "COMPLETED") == 0


def test_a_small_batch_of_orders_reads_no_other_months_and_keeps_its_own_partitions(
    spark, landing, lake, tmp_path
):
    landing.add_history(
        ORDER_HISTORY, {"order_id": "1", "order_timestamp": "2026-01-05"}
    )
    sales.stream_daily_sales(spark, landing.dir, lake.root, state_partitions=3)
    corrupt_files(lake.table(sales.CONTRIBUTIONS).read().inputFiles())
    landing.add_history(
        ORDER_HISTORY, {"order_id": "2", "order_timestamp": "2026-06-05"}
    )
    assert values(
        sales.stream_daily_sales(spark, landing.dir, lake.root), "order_count"
    ) == [1, 1]
    assert len(list(tmp_path.rglob("state/0/[0-9]"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_a_small_batch_of_events_neither_reads_nor_rewrites_other_months(
    spark, landing, lake, tmp_path
):
    def alerts_after_failure_in(month):
        failure = (
            f'{{"invoice_id": "{month}", "seq": 1, "status": "FAILED", "max_retry": 1}}'
        )
        record = {
            "record_id": month,
            "payload": failure,
            "ingested_at": datetime(2026, month, 1),
        }
        landing.add(FEED_RECORDS, record, feed="transfers")
        return transfers.stream_transfer_alerts(spark, landing.dir, lake.root)

    of_january = set(alerts_after_failure_in(1).inputFiles())
    corrupt_files(tmp_path.rglob("transfer_event_log/month=*/*.parquet"))
    standing = alerts_after_failure_in(6)
    assert values(standing, "invoice_id") == ["1", "6"] and of_january < set(
        standing.inputFiles()
    )


def test_a_small_batch_of_visits_rewrites_no_other_months(spark, landing, lake):
    def files_after_visit_in(month):
        visit = {
            "session_timestamp": datetime(2026, month, 9),
            "ingest_date": date(2026, month, 9),
        }
        landing.add(WEB_SESSIONS, visit, brand="Acme")
        return set(
            sessions.stream_session_windows(spark, landing.dir, lake.root).inputFiles()
        )

    assert set() < files_after_visit_in(1) < files_after_visit_in(6)
