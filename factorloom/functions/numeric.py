"""Numeric expressions that return NULL instead of NaN, infinity or an error."""

from collections.abc import Iterable


def double(value: float | None) -> str:
    """Build a DOUBLE literal. Spark would parse a bare ``0.2`` as DECIMAL."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"({float(value)!r}D)"


def double_array_literal(values: Iterable[float | None]) -> str:
    """Build an array of DOUBLE literals."""
    return f"array({', '.join(map(double, values))})"


def total(terms: Iterable[str]) -> str:
    """Return the parenthesized sum of the terms."""
    return f"({' + '.join(terms) or double(0)})"


def is_finite(value: str) -> str:
    """Check whether the value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"abs({value}) < double('inf')"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with NULL.

    Modulo infinity leaves finite values unchanged and turns the rest into NaN. Unlike a conditional,
    this references the value only once, so nested expressions don't double in size.
    """
    return f"nanvl(({value}) % double('inf'), NULL)"


def safe_divide(dividend: str, divisor: str) -> str:
    """Return the quotient, or NULL if the divisor is 0 or the quotient isn't finite.

    Relies on zero times infinity being NaN. Each bar needs many divisions, and this is much cheaper than
    the modulo in ``finite_or_null``.
    """
    quotient = f"try_divide({dividend}, {divisor})"
    return f"nanvl({quotient} + {quotient} * 0D, NULL)"


def growth(current: str, previous: str) -> str:
    """Return the relative change from ``previous`` to ``current``."""
    return f"({safe_divide(current, previous)} - 1)"


def clip(value: str, lower: str, upper: str) -> str:
    """Clip the value to the given bounds. Unlike ``least(greatest(...))``, this preserves NULL."""
    return f"CASE WHEN {value} < {lower} THEN {lower} WHEN {value} > {upper} THEN {upper} ELSE {value} END"


def quantile_of_sorted(values: str, probability: float) -> str:
    """Return the linearly interpolated quantile of an ascending array, or NULL if it is empty."""
    position = f"((size({values}) - 1) * {double(probability)})"
    lower = f"get({values}, int(floor({position})))"
    upper = f"get({values}, int(ceil({position})))"
    return f"({lower} + ({upper} - {lower}) * ({position} - floor({position})))"
