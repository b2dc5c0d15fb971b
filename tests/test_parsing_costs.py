import math
import re

import pytest

from factorloom.functions.numeric import safe_divide
from factorloom.operators.bars import clean_bars
from factorloom.operators.candles import (
    classify_responses,
    decode_candles,
    filter_to_lookback,
)
from factorloom.session import configured
from factorloom.sources.landing import LandingReader
from tests.landing import write_landing_data
from tests.tables import column, table

# Methods with more bytes of bytecode than this are interpreted by the JVM instead of JIT-compiled.
MAX_COMPILED_METHOD_SIZE = 8000


def test_candle_decoding_codegen_stays_under_jit_method_size_limit(
    spark, tmp_path, capsys
):
    responses = LandingReader(spark, write_landing_data(tmp_path)).responses()
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        clean_bars(
            filter_to_lookback(decode_candles(classify_responses(responses)))
        ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < MAX_COMPILED_METHOD_SIZE
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_safe_divide_returns_exact_quotient_or_null(spark, ansi):
    valid_cases = [
        (1.0, 3.0),
        (0.0, -2.0),
        (1.7976931348623157e308, 1.0),
        (5e-324, 1.0),
    ]
    null_cases = [
        (1.0, 0.0),
        (1e300, 1e-300),
        (-1e300, 1e-300),
        (math.nan, 1.0),
        (None, 1.0),
    ]
    df = table(
        spark,
        "place int, a double, b double",
        *((n, *pair) for n, pair in enumerate(valid_cases + null_cases)),
    )
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = column(
            df.selectExpr("place", f"{safe_divide('a', 'b')} AS quotient"),
            "quotient",
            "place",
        )
    assert actual == [a / b for a, b in valid_cases] + [None] * len(null_cases)
