"""Parse numbers, dates and codes from vendor strings."""

from factorloom.functions.numeric import finite_or_null

CODE_WIDTH = 6

_SPACE = r"\p{IsWhite_Space}"
_DECIMAL_PATTERN = (
    rf"\A{_SPACE}*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?{_SPACE}*\z"
)
_DATE_PATTERN = (
    rf"\A{_SPACE}*((?!0000)[0-9]{{4}})(-?)([0-9]{{2}})\2([0-9]{{2}}){_SPACE}*\z"
)

# Fast path: nearly all values match one of these two formats, which need no regex cleanup before casting.
_PLAIN_INTEGER_PATTERN = r"\A[0-9]{1,18}\z"
_PLAIN_DATE_PATTERN = r"\A[1-9][0-9]{7}\z"


def is_blank(text: str) -> str:
    """Check whether the text is empty or contains only Unicode whitespace."""
    return rf"({text} RLIKE r'\A{_SPACE}*\z')"


def has_text(text: str) -> str:
    """Check whether the text is neither NULL nor blank."""
    return f"({is_blank(text)} IS FALSE)"


def parse_number(text: str) -> str:
    """Parse a finite ASCII decimal, ignoring commas and surrounding whitespace. Invalid input yields NULL.

    A plain cast is too permissive: it also accepts ``nan``, ``inf``, ``1d`` and ``0x1p3``.
    """
    parsed = finite_or_null(f"double(regexp_replace(cell, r'[,{_SPACE}]', ''))")
    # The lambda keeps the fallback out of codegen. Otherwise the code for a bar's six numbers is too large to compile.
    fallback = f"transform(array({text}), cell -> if(replace(cell, ',') RLIKE r'{_DECIMAL_PATTERN}', {parsed}, NULL))[0]"
    return f"if({text} RLIKE r'{_PLAIN_INTEGER_PATTERN}', double(bigint({text})), {fallback})"


def parse_day(text: str) -> str:
    """Parse a ``yyyyMMdd`` or ``yyyy-MM-dd`` date, ignoring surrounding whitespace. Invalid dates yield NULL."""
    iso_date = f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2))"
    return (
        f"try_cast(CASE WHEN {text} RLIKE r'{_PLAIN_DATE_PATTERN}' THEN {iso_date} "
        f"WHEN {text} RLIKE r'{_DATE_PATTERN}' THEN regexp_replace({text}, r'{_DATE_PATTERN}', '$1-$3-$4') END AS DATE)"
    )


def pad_code(code: str) -> str:
    """Zero-pad the code to ``CODE_WIDTH``. Unlike a plain ``lpad``, this doesn't truncate longer codes."""
    return f"lpad({code}, greatest(length({code}), {CODE_WIDTH}), '0')"
