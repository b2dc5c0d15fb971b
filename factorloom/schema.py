"""Canonical column names shared across pipeline stages."""

from collections.abc import Iterable

from pyspark.sql.types import StringType, StructField

BAR_KEY = ("symbol", "date")
PRICE_COLUMNS = ("open", "high", "low", "close")
AMOUNT_COLUMNS = ("volume", "value")
BAR_NUMERIC_COLUMNS = (*PRICE_COLUMNS, *AMOUNT_COLUMNS)
BAR_COLUMNS = (*BAR_KEY, *BAR_NUMERIC_COLUMNS)

MASTER_STRING_COLUMNS = ("name", "market", "sector", "industry")
MASTER_NUMERIC_COLUMNS = ("market_cap", "shares", "per", "pbr", "eps", "bps")
INDEX_FLAGS = ("is_kospi200", "is_kosdaq150")
MASTER_ATTRIBUTES = (*MASTER_STRING_COLUMNS, *MASTER_NUMERIC_COLUMNS, *INDEX_FLAGS)

# The prefix ``vol_`` means volume (shares traded) and ``val_`` means traded value (in currency).
RETURN_FACTORS = ("ret_1d", "ret_5d", "ret_20d", "ret_60d", "ret_120d")
TREND_FACTORS = ("ema_20", "ema_60", "ema_120", "momentum")
VOLATILITY_FACTORS = ("volatility_20d", "volatility_60d")
LIQUIDITY_FACTORS = ("val_ma20", "val_ma60", "value_traded")
VOLUME_FACTORS = ("vol_ma20", "vol_ma60", "volume_mean_ratio")
LABEL = "target_ret_1d"
TIME_SERIES_FACTORS = (
    *RETURN_FACTORS,
    *TREND_FACTORS,
    *VOLATILITY_FACTORS,
    *LIQUIDITY_FACTORS,
    *VOLUME_FACTORS,
    LABEL,
)

# Panel columns to winsorize.
CLIPPED_COLUMNS = (
    *RETURN_FACTORS,
    "momentum",
    *VOLATILITY_FACTORS,
    "volume_mean_ratio",
    "value_traded",
    LABEL,
    "log_mcap",
    "turnover",
    "per",
    "pbr",
    "eps",
    "bps",
)

# Column names and types of the published portfolio, in output order.
PORTFOLIO_COLUMNS = {
    "date": "date",
    **dict.fromkeys(["symbol", *MASTER_STRING_COLUMNS], "string"),
    "score": "double",
    "rank": "bigint",
    **dict.fromkeys(
        ["weight", "close", *AMOUNT_COLUMNS, "log_mcap", "turnover"], "double"
    ),
    **dict.fromkeys(
        ["ret_60d", "volatility_20d", "value_traded", "per", "pbr"], "double"
    ),
    "sector_key": "string",
}


def string_fields(names: Iterable[str]) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]
