from factorloom.operators import candles
from factorloom.operators.splits import estimate_response_scales
from factorloom.session import configured
from factorloom.sources.landing import RAW_BAR_SCHEMA, RESPONSE_SCHEMA
from tests.costs import NO_AUTOMATIC_BROADCASTS
from tests.landing import make_response, payload, make_raw_bar
from tests.tables import assert_same_rows, column, day, table


def test_deduplication_shuffles_only_redelivered_responses(spark, monkeypatch):
    originals = [
        make_response(n, "A", day(1), payload([(day(0), n)])) for n in range(30)
    ]
    duplicates = [
        originals[0],
        make_response(1, "A", day(1), payload([(day(0), 99)]), hours=9),
        *[make_response(None, "B", day(1), None)] * 2,
    ]
    responses = table(spark, RESPONSE_SCHEMA, *originals, *duplicates)
    shuffled_counts = []
    dedup = candles.distinct_responses
    monkeypatch.setattr(
        candles,
        "distinct_responses",
        lambda df: shuffled_counts.append(df.count()) or dedup(df),
    )
    assert_same_rows(
        candles.deduplicate_responses_low_shuffle(responses), dedup(responses)
    )
    assert shuffled_counts == [6]


def test_scale_estimate_uses_only_last_candle_per_day(spark):
    raw_bars = table(
        spark, RAW_BAR_SCHEMA, *(make_raw_bar(n, "A", day(n), 100) for n in range(20))
    )
    corrected = payload((day(n % 20), 100 if n < 20 else 50) for n in range(40))
    too_few_days = payload((day(n % 19), 25) for n in range(40))
    responses = table(
        spark,
        RESPONSE_SCHEMA,
        make_response(1, "A", day(30), corrected),
        make_response(2, "A", day(30), too_few_days),
    )
    with configured(spark, NO_AUTOMATIC_BROADCASTS):
        scales = estimate_response_scales(
            candles.decode_candles(candles.classify_responses(responses)), raw_bars
        )
        assert column(scales, "price_ratio") == [0.5]
