from factorloom.operators.bars import clean_bars, clean_histories
from factorloom.operators.factors import with_factors
from factorloom.sources.landing import RAW_BAR_SCHEMA
from tests.costs import get_plan, count_shuffles
from tests.landing import make_timestamp, make_raw_bar
from tests.tables import assert_same_rows, day, table


def make_polled_bars(spark):
    hot_key_bars = [
        make_raw_bar(n, "hot", day(n % 2), n, make_timestamp(day(n % 5)))
        for n in range(20)
    ]
    other_bars = [
        make_raw_bar(20, "A", day(0), 1),
        make_raw_bar(21, "A", day(0), None),
        make_raw_bar(22, None, day(0), 2),
    ]
    return table(spark, RAW_BAR_SCHEMA, *hot_key_bars, *other_bars, *other_bars)


def test_clean_histories_matches_clean_bars(spark, any_group_size):
    for raw in (
        make_polled_bars(spark),
        make_polled_bars(spark).drop("bar_id", "fetched_at"),
    ):
        assert_same_rows(clean_histories(raw), clean_bars(raw))


def test_cleaning_and_factors_share_one_shuffle(spark):
    assert (
        count_shuffles(with_factors(clean_histories(make_polled_bars(spark))), "close")
        == 1
    )


def test_hot_key_is_deduplicated_before_partitioning_by_symbol(spark, large_groups):
    histories = clean_histories(make_polled_bars(spark))
    assert count_shuffles(histories, "close") == 2
    assert "row_number(), 1, Partial" in get_plan(histories)
