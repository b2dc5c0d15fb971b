import itertools

import pytest
from pyspark.errors import StreamingQueryException

from factorloom.sources.landing import RAW_BAR_SCHEMA, RESPONSE_SCHEMA
from factorloom.streaming.bars import (
    MinuteBars,
    SectorActivity,
    SelectionRefresh,
    SymbolFactors,
)
from factorloom.streaming.base import read_parquet_stream
from factorloom.streaming.responses import CandleIngest, CollectionMonitor
from tests.landing import (
    FEATURE_SETTINGS,
    SELECTION_SETTINGS,
    make_response,
    make_timestamp,
    payload,
    make_raw_bar,
    write_rows,
)
from tests.tables import column, day, table

TWO_CANDLE_PAYLOAD = payload([(day(0), 1), (day(1), 2)])


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a function that adds a Parquet file to the source directory and returns a stream over all its files."""
    file_ids = itertools.count()

    def append_file(schema, *rows):
        write_rows(tmp_path / "feed" / f"{next(file_ids)}.parquet", schema, rows)
        return read_parquet_stream(spark, str(tmp_path / "feed"), schema)

    return append_file


def stop_after_publishing(job, stream):
    """Simulate a failure after the tables are updated but before Spark commits the micro-batch."""
    original_publish = job.publish

    def publish_then_fail(batch):
        original_publish(batch)
        raise OSError("stopped")

    job.publish = publish_then_fail
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.drain(stream)


def test_ingest_stores_responses_exactly_once_across_restart_and_redelivery(
    spark, feed, tmp_path
):
    # The malformed payload is synthetic.
    first_batch = [
        make_response(1, "A", day(1), TWO_CANDLE_PAYLOAD),
        make_response(2, "B", day(1), "oops"),
    ]
    stop_after_publishing(
        CandleIngest(spark, str(tmp_path)), feed(RESPONSE_SCHEMA, *first_batch)
    )
    job = CandleIngest(spark, str(tmp_path))
    candles = job.drain(
        feed(
            RESPONSE_SCHEMA,
            *first_batch,
            make_response(3, "C", day(0), TWO_CANDLE_PAYLOAD),
        )
    )
    assert column(candles, "response_id") == [1, 1, 3, 3]
    assert [(row.status, row.payload) for row in job.quarantine.read().collect()] == [
        ("bad_json", "oops")
    ]


def test_monitor_counts_late_responses_in_their_event_time_window(
    spark, feed, tmp_path
):
    first_batch = [
        make_response(1, "A", day(0), TWO_CANDLE_PAYLOAD),
        make_response(2, "B", day(30), "{}"),
    ]
    stop_after_publishing(
        CollectionMonitor(spark, str(tmp_path)), feed(RESPONSE_SCHEMA, *first_batch)
    )
    late_response = make_response(3, "C", day(0), TWO_CANDLE_PAYLOAD, hours=8.1)
    counts = CollectionMonitor(spark, str(tmp_path)).drain(
        feed(RESPONSE_SCHEMA, first_batch[0], late_response)
    )
    assert sorted(row[1:] for row in counts.collect()) == [
        ("no_output", 1, 0),
        ("ok", 2, 4),
    ]


def test_monitor_deduplicates_without_stateful_operators(spark, feed, tmp_path):
    job = CollectionMonitor(spark, str(tmp_path))
    query = job.start(
        feed(RESPONSE_SCHEMA, *[make_response(1, "A", day(0), "{}")] * 5000)
    )
    query.awaitTermination()
    assert job.events.read().count() == 1 and job.result().first().n_responses == 1
    assert not query.lastProgress["stateOperators"]


def test_minute_bars_order_polls_by_fetch_time_not_arrival(spark, feed, tmp_path):
    def make_poll(bar_id, seconds, close):
        return make_raw_bar(
            bar_id, "A", day(1), close, make_timestamp(day(1), seconds / 3600)
        )

    stream = feed(
        RAW_BAR_SCHEMA,
        make_poll(1, 30, 5),
        make_poll(2, 59, 7),
        make_poll(3, 6.5 * 3600, 1),
        make_poll(4, 10, None),
    )
    stop_after_publishing(MinuteBars(spark, str(tmp_path)), stream)
    job = MinuteBars(spark, str(tmp_path))
    minute_bars_df = job.drain(
        feed(
            RAW_BAR_SCHEMA, make_poll(1, 30, 5), make_poll(5, 0, 6), make_poll(6, 60, 8)
        )
    )
    bars = (
        minute_bars_df.orderBy("minute_start")
        .select("open", "high", "low", "close", "n_polls")
        .collect()
    )
    assert [tuple(bar) for bar in bars] == [(6, 7, 5, 7, 3), (8, 8, 8, 8, 1)]


def test_correction_replaces_original_bar_in_sector_totals(spark, feed, tmp_path):
    master = table(spark, "symbol string, sector string", ("A", "IT"), ("B", None))
    first_batch = [
        make_raw_bar(n, symbol, day(0), 10) for n, symbol in enumerate("ABC")
    ] + [make_raw_bar(3, "A", day(40), 1)]
    stop_after_publishing(
        SectorActivity(spark, str(tmp_path), master), feed(RAW_BAR_SCHEMA, *first_batch)
    )
    late_batch = [
        make_raw_bar(4, "A", day(0), 70, make_timestamp(day(50))),
        make_raw_bar(5, "B", day(0), 99, make_timestamp(day(0), 1)),
    ]
    totals = SectorActivity(spark, str(tmp_path), master).drain(
        feed(RAW_BAR_SCHEMA, *late_batch)
    )
    assert {
        (row.date, row.sector): (row.n_symbols, row.total_value)
        for row in totals.collect()
    } == {
        (day(0), "IT"): (1, 70),
        (day(0), None): (2, 20),
        (day(40), "IT"): (1, 1),
    }


def test_historical_correction_updates_latest_factors(spark, feed, tmp_path):
    job = SymbolFactors(spark, str(tmp_path))
    assert job.drain(feed(RAW_BAR_SCHEMA)).isEmpty()
    assert (
        job.drain(
            feed(
                RAW_BAR_SCHEMA, *(make_raw_bar(n, "A", day(n), 100) for n in range(61))
            )
        )
        .first()
        .ret_60d
        == 0
    )
    stop_after_publishing(
        job,
        feed(
            RAW_BAR_SCHEMA, make_raw_bar(99, "A", day(0), 50, make_timestamp(day(70)))
        ),
    )
    latest_factors = (
        SymbolFactors(spark, str(tmp_path)).drain(feed(RAW_BAR_SCHEMA)).collect()
    )
    assert [(row.date, row.n_bars, row.ret_60d) for row in latest_factors] == [
        (day(60), 61, 1)
    ]


def test_selection_resumes_and_recomputes_only_changed_symbols(spark, feed, tmp_path):
    def make_job():
        master = table(spark, "symbol string, sector string", ("A", "IT"), ("B", "IT"))
        return SelectionRefresh(
            spark, str(tmp_path), master, FEATURE_SETTINGS, SELECTION_SETTINGS
        )

    bars = [
        make_raw_bar(n, symbol, day(n), price)
        for symbol, price in (("A", 10), ("B", 20))
        for n in range(25)
    ]
    stop_after_publishing(make_job(), feed(RAW_BAR_SCHEMA, *bars[:-1]))
    assert column(make_job().result(), "symbol", "rank") == ["A"]
    assert column(
        make_job().drain(feed(RAW_BAR_SCHEMA, bars[-1])), "symbol", "rank"
    ) == ["B", "A"]
    assert make_job().factors.read_versions().count() == len(bars)
