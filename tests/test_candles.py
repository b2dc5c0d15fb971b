from datetime import date

from factorloom.operators import candles
from factorloom.sources.landing import RESPONSE_SCHEMA
from tests.landing import make_response, make_timestamp, payload
from tests.tables import column, day, table

VALID_PAYLOAD = payload([(day(0), 100)])

# Synthetic response bodies, most of them deliberately malformed.
EXPECTED_STATUS_BY_BODY = {
    VALID_PAYLOAD: "ok",
    f" \n{VALID_PAYLOAD}\t": "ok",
    '{"output2": [{}, {"stck_bsop_date": " "}, {"stck_bsop_date": 20240101, "stck_clpr": [1]}]}': "ok",
    None: "bad_json",
    "": "bad_json",
    "<html>busy</html>": "bad_json",
    "null": "bad_json",
    "7": "bad_json",
    VALID_PAYLOAD[:-1]: "bad_json",
    f"[{VALID_PAYLOAD}]": "bad_json",
    f"{VALID_PAYLOAD} trailing": "bad_json",
    f"{VALID_PAYLOAD}}}": "bad_json",
    f"{VALID_PAYLOAD}]}}": "bad_json",
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}": "bad_json",
    VALID_PAYLOAD + ',{"end_of_payload":true}]} junk': "bad_json",
    VALID_PAYLOAD[:-1] + ', "end_of_payload": "Y", "damage": 1, "parts": 2}': "ok",
    VALID_PAYLOAD + VALID_PAYLOAD: "bad_json",
    VALID_PAYLOAD.replace('"', "'"): "bad_json",
    '{"output2": [{"stck_clpr": NaN}]}': "bad_json",
    '{"output2": [{},]}': "bad_json",
    '{"output2": "none"}': "bad_json",
    '{"output2": ""}': "bad_json",
    '{"output2": {}}': "bad_json",
    '{"output2": 0}': "bad_json",
    '{"output2": [{}, 1]}': "bad_json",
    '{"output2": [[]]}': "bad_json",
    '{"output2": [null]}': "bad_json",
    "{}": "no_output",
    '{"output2": null}': "no_output",
    '{"OUTPUT2": [{}], "output1": {"output2": [{}]}}': "no_output",
    '{"output2": []}': "empty",
    '{"output2": [{"stck_bsop_date": "20240101"}, {"stck_bsop_date": "20240230"}]}': "bad_date",
    '{"output2": [{"stck_bsop_date": 20240101.0}]}': "bad_date",
}


def responses(spark, *rows):
    return table(spark, RESPONSE_SCHEMA, *rows)


def test_classifies_response_bodies(spark):
    df = responses(
        spark,
        *(
            make_response(n, "A", day(0), body)
            for n, body in enumerate(EXPECTED_STATUS_BY_BODY)
        ),
    )
    statuses = column(candles.classify_responses(df), "status", "response_id")
    assert (
        dict(zip(EXPECTED_STATUS_BY_BODY, statuses, strict=True))
        == EXPECTED_STATUS_BY_BODY
    )


def test_http_errors_take_precedence_over_body(spark):
    codes = (None, 399, 400)
    df = responses(
        spark,
        *(
            (n, "A", day(0), make_timestamp(day(0)), code, VALID_PAYLOAD)
            for n, code in enumerate(codes)
        ),
    )
    classified_df = candles.classify_responses(df)
    assert column(classified_df, "status", "response_id") == [
        "http_error",
        "ok",
        "http_error",
    ]
    assert column(candles.decode_candles(classified_df), "response_id") == [1]


def test_decoding_preserves_order_and_parses_mixed_number_formats(spark):
    body = """{"output2": [
        {"stck_bsop_date": "2024-01-02", "stck_oprc": "1,200", "stck_hgpr": 1.5e3, "stck_lwpr": "-", "acml_vol": 7},
        {"stck_bsop_date": "", "stck_clpr": true, "acml_tr_pbmn": " 9 "}]}"""
    df = responses(
        spark, make_response(1, "A", day(1), body), make_response(1, "A", day(1), body)
    )
    decoded_df = candles.decode_candles(
        candles.classify_responses(candles.distinct_responses(df))
    )
    assert sorted(
        map(
            tuple,
            decoded_df.drop(
                "response_id", "symbol", "run_date", "fetched_at"
            ).collect(),
        )
    ) == [
        (1, date(2024, 1, 2), 1200.0, 1500.0, None, None, 7.0, None),
        (2, None, None, None, None, None, None, 9.0),
    ]


def test_collection_outcomes_use_latest_attempt_per_listed_symbol(spark):
    df = responses(
        spark,
        make_response(1, "A", day(0), VALID_PAYLOAD, hours=8),
        make_response(0, "A", day(0), "{}", hours=9),
        make_response(2, "B", day(0), "{}"),
        *[make_response(3, "B", day(0), VALID_PAYLOAD)] * 2,
        make_response(4, "unlisted", day(0), VALID_PAYLOAD),
    )
    master = table(spark, "symbol string", ("A",), ("B",), ("C",))
    outcomes = candles.collection_outcomes(
        df, candles.get_latest_listed_responses(df, master), master
    )
    assert sorted(map(tuple, outcomes.collect())) == [
        ("A", "no_output", 0, 2, 0),
        ("B", "ok", 3, 2, 1),
        ("C", "no_response", None, 0, 0),
    ]


def test_lookback_window_bounds_are_inclusive(spark):
    df = responses(
        spark,
        make_response(
            1, "A", day(365), payload((day(n), 1) for n in (-1, 0, 365, 366))
        ),
    )
    filtered_df = candles.filter_to_lookback(
        candles.decode_candles(candles.classify_responses(df))
    )
    assert column(filtered_df, "date", "position") == [day(0), day(365)]
