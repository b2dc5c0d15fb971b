from functools import partial

from factorloom.operators.factors import add_factors
from factorloom.settings import FeatureSettings
from factorloom.sources.files import Location
from factorloom.sources.landing import RAW_BAR_SCHEMA
from factorloom.stores.bar_history import BarHistory, PerBarTable
from factorloom.stores.warehouse import Warehouse
from tests.costs import count_shuffles
from tests.landing import make_timestamp, make_raw_bar
from tests.tables import assert_same_rows, day, table


def fetched(spark, fetch_day, *bars):
    rows = (
        make_raw_bar(n, symbol, day(bar_day), close, make_timestamp(day(fetch_day)))
        for n, (symbol, bar_day, close) in enumerate(bars)
    )
    return table(spark, RAW_BAR_SCHEMA, *rows)


def test_incremental_refresh_writes_only_from_bar_before_first_change(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    history = warehouse.bar_history()
    factors = warehouse.factor_store()
    bar_counts = {
        "extended": 130,
        "corrected": 130,
        "late": 130,
        "confirmed": 130,
        "young": 119,
    }
    history.merge(
        fetched(
            spark,
            300,
            *((s, 2 * n, 100 + n % 7) for s in bar_counts for n in range(bar_counts[s]))
        )
    )
    factors.refresh(history)
    updates = (
        ("extended", 290, 5),
        ("corrected", 250, 5),
        ("late", 253, 5),
        ("confirmed", 0, 100),
        ("young", 260, 5),
    )
    history.merge(fetched(spark, 301, *updates))
    factors.refresh(history)
    rows_written = dict(
        factors.read_versions()
        .filter("revision = 2")
        .groupBy("symbol")
        .count()
        .collect()
    )
    assert rows_written == {"extended": 2, "corrected": 6, "late": 5, "young": 120}
    assert count_shuffles(factors.read(), "ema_20") == 0
    assert_same_rows(factors.read(), add_factors(history.read()))


def test_overlapping_refreshes_read_the_same_before_and_after_compaction(
    spark, tmp_path
):
    root = Location(spark, str(tmp_path))
    compute_factors = partial(add_factors, settings=FeatureSettings(min_bars=2))
    history = BarHistory(root / "bars")
    factors = PerBarTable(root / "factors", compute_factors)
    for fetch_day, bar_days in enumerate([range(10), [7], [3], [10]], start=20):
        history.merge(
            fetched(spark, fetch_day, *(("A", n, fetch_day + n) for n in bar_days))
        )
        factors.refresh(history)
    expected = compute_factors(history.read()).toArrow()
    assert_same_rows(factors.read(), expected)
    factors.compact(fully=True)
    assert_same_rows(factors.read(), expected)
