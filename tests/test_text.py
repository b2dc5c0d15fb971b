import math
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.functions.text import has_text, pad_code, parse_day, parse_number
from factorloom.operators.columns import coerce_day, coerce_numbers
from factorloom.session import configured
from tests.tables import column, table


def evaluate_expr(spark, build_expr, texts):
    df = table(spark, "place int, text string", *enumerate(texts))
    return column(
        df.selectExpr("place", f"{build_expr('text')} AS result"), "result", "place"
    )


def test_parse_number(spark):
    valid_cases = {
        "1,234": 1234,
        " 12 ": 12,
        "1e3": 1000,
        "\u3000-4.5\xa0\r\n": -4.5,
        "+.5": 0.5,
        "7.": 7,
        "007": 7,
    }
    valid_cases["9" * 30] = 1e30
    # Synthetic invalid inputs, including some that a plain cast would accept.
    invalid_cases = [
        "",
        " ",
        "-",
        "None",
        "nan",
        "inf",
        "-Infinity",
        "1d",
        "2f",
        "0x1p3",
        "1e999",
        "１２３",
        "1 2",
        "1.2.3",
        None,
    ]
    expected = [*valid_cases.values(), *[None] * len(invalid_cases)]
    assert (
        evaluate_expr(spark, parse_number, [*valid_cases, *invalid_cases]) == expected
    )
    with configured(spark, {"spark.sql.ansi.enabled": "false"}):
        assert (
            evaluate_expr(spark, parse_number, [*valid_cases, *invalid_cases])
            == expected
        )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.text("0123456789,.+-eEd \t\u3000", max_size=6), min_size=100, max_size=100
    )
)
def test_parse_number_matches_python_float(spark, texts):
    def parse_float(text):
        try:
            value = float(text.replace(",", ""))
        except ValueError:
            return None
        return value if math.isfinite(value) else None

    assert evaluate_expr(spark, parse_number, texts) == [
        parse_float(text) for text in texts
    ]


def test_parse_day(spark):
    valid_cases = ["20240229", "2024-02-29", "\u3000 20240229\r\n", "\t2024-02-29\xa0"]
    invalid_cases = [
        "20230229",
        "20241301",
        "2024-0229",
        "2024-2-9",
        "2024022",
        "00000101",
        "2024-02-29 10:00",
        "",
        "n/a",
        None,
    ]
    assert evaluate_expr(spark, parse_day, valid_cases + invalid_cases) == [
        date(2024, 2, 29)
    ] * len(valid_cases) + [None] * len(invalid_cases)


def test_pad_code_never_truncates(spark):
    assert evaluate_expr(spark, pad_code, ["123", "1234567", "", None]) == [
        "000123",
        "1234567",
        "000000",
        None,
    ]


def test_has_text_is_false_for_blank_or_null(spark):
    assert evaluate_expr(spark, has_text, [" a ", "", " \t\u3000\xa0", None]) == [
        True,
        False,
        False,
        False,
    ]


def test_coercion_accepts_typed_columns_and_nullifies_non_finite_values(spark):
    df = table(
        spark,
        "date int, a double, b bigint",
        (20240229, math.inf, 3),
        (1, math.nan, None),
    )
    coerced_df = coerce_numbers(coerce_day(df), ["a", "b", "absent"])
    assert [tuple(row) for row in coerced_df.collect()] == [
        (date(2024, 2, 29), None, 3.0),
        (None, None, None),
    ]
