"""Parse the broker's JSON responses into typed candles. A malformed response never affects other responses."""

import secrets

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, desc, expr, from_json, inline

from factorloom.functions.dates import in_trailing_window
from factorloom.functions.text import has_text, parse_day, parse_number
from factorloom.operators.columns import require_columns, with_sql
from factorloom.operators.groups import fits_broadcast, join_null_safe
from factorloom.operators.ranking import first_per_key
from factorloom.schema import BAR_NUMERIC_COLUMNS
from factorloom.scratch import pin
from factorloom.settings import LOOKBACK_DAYS

# The broker's field for each bar column, and the field that holds the array of candles.
CANDLE_FIELDS = {
    "date": "stck_bsop_date",
    "open": "stck_oprc",
    "high": "stck_hgpr",
    "low": "stck_lwpr",
    "close": "stck_clpr",
    "volume": "acml_vol",
    "value": "acml_tr_pbmn",
}
CANDLE_ARRAY = "output2"

# ``from_json`` stops after the first value and ignores trailing content. The payload is therefore
# parsed inside a wrapper whose end sentinel is reached only if the payload is exactly one JSON value.
# The sentinel's name is random so that no payload can spoof it.
_END_SENTINEL = f"end_{secrets.token_hex(16)}"
_WRAPPED_PAYLOAD = (
    f"""concat('{{"parts":[', payload, ',{{"{_END_SENTINEL}":true}}]}}')"""
)
_CANDLE_TYPE = (
    f"struct<{', '.join(f'{field}: string' for field in CANDLE_FIELDS.values())}>"
)
_WRAPPER_SCHEMA = f"parts array<struct<{CANDLE_ARRAY}: array<{_CANDLE_TYPE}>, {_END_SENTINEL}: boolean>>, damage string"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

_DAY_TEXT = f"candle.{CANDLE_FIELDS['date']}"
_CANDLES = f"get(parts, 0).{CANDLE_ARRAY}"
_WELL_FORMED = f"damage IS NULL AND size(parts) = 2 AND get(parts, 0) IS NOT NULL AND get(parts, 1).{_END_SENTINEL}"
_STATUS = f"""
    CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
         WHEN ({_WELL_FORMED}) IS NOT TRUE OR exists({_CANDLES}, candle -> candle IS NULL) THEN 'bad_json'
         WHEN {_CANDLES} IS NULL THEN 'no_output'
         WHEN size({_CANDLES}) = 0 THEN 'empty'
         WHEN exists({_CANDLES}, candle -> {parse_day(_DAY_TEXT)} IS NULL AND {has_text(_DAY_TEXT)})
             THEN 'bad_date'
         ELSE 'ok' END
"""


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by ``response_id``, keeping the earliest fetch."""
    return first_per_key(responses, ["response_id"], ["fetched_at"])


def deduplicate_responses_low_shuffle(responses: DataFrame) -> DataFrame:
    """Deduplicate like ``distinct_responses``, shuffling only duplicated responses if their IDs fit in a broadcast."""
    duplicate_ids = pin(
        responses.groupBy("response_id")
        .count()
        .filter("count > 1")
        .select("response_id")
    )
    if not fits_broadcast(duplicate_ids, duplicate_ids.count()):
        return distinct_responses(responses)
    ids = broadcast(duplicate_ids)
    unique, duplicates = (
        join_null_safe(responses, ids, ["response_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return unique.union(distinct_responses(duplicates))


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return each symbol's latest response from a single run, even if it failed and an earlier one succeeded."""
    return first_per_key(
        responses, ["symbol"], [desc("fetched_at"), desc("response_id")]
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``status``, the undecoded ``candles`` of each valid response, and ``n_candles``.

    The status is the first match among ``http_error``, ``bad_json``, ``no_output``, ``empty``,
    ``bad_date`` and ``ok``. One invalid date fails the whole response, while a blank date or an
    unparseable number is treated as missing. Also supports streaming DataFrames.
    """
    require_columns(responses, ["http_status", "payload"], "the broker's answers")
    # Generators block predicate pushdown, which would otherwise parse each payload again.
    wrapper = from_json(expr(_WRAPPED_PAYLOAD), _WRAPPER_SCHEMA, _STRICT_JSON)
    parsed = responses.select("*", inline(array(wrapper))).selectExpr(
        "*", f"explode(array({_STATUS})) AS status"
    )
    candle_exprs = {
        "candles": f"if(status = 'ok', {_CANDLES}, NULL)",
        "n_candles": f"bigint(if(status = 'ok', size({_CANDLES}), 0))",
    }
    return with_sql(parsed, candle_exprs).drop("parts", "damage")


def decode_candles(classified: DataFrame) -> DataFrame:
    """Explode valid responses into one typed row per candle. ``position`` is 1-based, in payload order."""
    metadata_columns = ["symbol", "run_date", "fetched_at"]
    return classified.selectExpr(
        "response_id", *metadata_columns, "posexplode(candles) AS (place, candle)"
    ).selectExpr(
        "response_id",
        "bigint(place + 1) AS position",
        *metadata_columns,
        f"{parse_day(_DAY_TEXT)} AS date",
        *(
            f"{parse_number(f'candle.{CANDLE_FIELDS[name]}')} AS {name}"
            for name in BAR_NUMERIC_COLUMNS
        ),
    )


def filter_to_lookback(candles: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Keep candles dated within the lookback window of their own ``run_date``."""
    return candles.filter(in_trailing_window("date", "run_date", days))


def get_latest_listed_responses(responses: DataFrame, master: DataFrame) -> DataFrame:
    """Return the classified latest response for each symbol in the master, given one run's responses."""
    # Avoid a semi-join: Spark would push it below the deduplication and shuffle every attempt of a hot symbol.
    return classify_responses(
        get_latest_responses(responses).join(master.select("symbol"), "symbol")
    )


def collection_outcomes(
    responses: DataFrame, answers: DataFrame, master: DataFrame
) -> DataFrame:
    """Return one run's status, attempt count and candle count for every symbol in the master.

    ``answers`` is the output of ``get_latest_listed_responses`` for the run's ``responses``.
    """
    attempt_counts = responses.groupBy("symbol").agg(
        expr("count(DISTINCT response_id) AS n_attempts")
    )
    latest_responses = answers.select("symbol", "status", "response_id", "n_candles")
    return (
        master.select("symbol")
        .join(latest_responses, "symbol", "left")
        .join(attempt_counts, "symbol", "left")
        .selectExpr(
            "symbol",
            "coalesce(status, 'no_response') AS status",
            "response_id",
            "coalesce(n_attempts, 0) AS n_attempts",
            "coalesce(n_candles, 0) AS n_candles",
        )
    )
