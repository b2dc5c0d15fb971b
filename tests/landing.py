"""A small landing dataset for tests. All companies, prices and malformed responses are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorloom.operators.candles import CANDLE_ARRAY, CANDLE_FIELDS
from factorloom.settings import FeatureSettings, SelectionSettings
from factorloom.sources.landing import (
    INDEX_LIST_SCHEMA,
    LISTING_SCHEMA,
    RAW_BAR_SCHEMA,
    RESPONSE_SCHEMA,
)
from tests.tables import day

SYMBOLS = [f"00{i}000" for i in range(1, 7)]
RUN_DATES = [day(40), day(41)]
FEATURE_SETTINGS = FeatureSettings(min_bars=25)
SELECTION_SETTINGS = SelectionSettings(size=4, sector_quota=1, weight_cap=0.4)


def make_timestamp(base_date: date, hours: float = 8) -> datetime:
    return datetime.combine(base_date, time(tzinfo=UTC)) + timedelta(hours=hours)


def write_rows(path: Path, schema: StructType, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def make_raw_bar(
    bar_id: int,
    symbol: str,
    bar_date: date,
    close: object,
    fetched_at: datetime | None = None,
) -> tuple:
    price = None if close is None else str(close)
    return (
        bar_id,
        symbol,
        f"{bar_date:%Y%m%d}",
        price,
        price,
        price,
        price,
        "10",
        price,
        fetched_at or make_timestamp(bar_date),
    )


def payload(closes: Iterable[tuple[date, object]]) -> str:
    candles = [
        dict.fromkeys(CANDLE_FIELDS.values(), str(close))
        | {"stck_bsop_date": f"{bar_date:%Y%m%d}", "acml_vol": "10"}
        for bar_date, close in closes
    ]
    return json.dumps({CANDLE_ARRAY: candles})


def make_response(
    response_id: int, symbol: str, run_date: date, body: str | None, hours: float = 8
) -> tuple:
    return (response_id, symbol, run_date, make_timestamp(run_date, hours), 200, body)


def write_landing_data(landing_dir: Path) -> str:
    """Write six symbols with 35 raw bars each, and two runs of responses in which the last symbol fails."""
    rng = np.random.default_rng(3)
    closes = {
        symbol: np.round(1000 * np.exp(rng.normal(0, 0.02, 42).cumsum()))
        for symbol in SYMBOLS
    }
    listings, responses = [], []
    for run_idx, run_date in enumerate(RUN_DATES):
        for symbol_idx, symbol in enumerate(SYMBOLS):
            text_fields = (
                symbol,
                f'회사, "{symbol_idx}"',
                "KOSPI",
                f"sector {symbol_idx % 2}",
                "industry",
            )
            listings.append(
                (
                    len(listings),
                    run_date,
                    *text_fields,
                    "1,000,000",
                    "10",
                    str(5 + symbol_idx),
                    "1",
                    "2",
                    "3",
                )
            )
            body = payload(
                (day(day_idx), closes[symbol][day_idx])
                for day_idx in range(41 + run_idx)
            )
            responses.append(
                make_response(
                    len(responses),
                    symbol,
                    run_date,
                    "<p>busy</p>" if symbol == SYMBOLS[-1] else body,
                )
            )
    bars = [
        make_raw_bar(
            100 * symbol_idx + day_idx, symbol, day(day_idx), closes[symbol][day_idx]
        )
        for symbol_idx, symbol in enumerate(SYMBOLS)
        for day_idx in range(35)
    ]
    write_rows(landing_dir / "listings.parquet", LISTING_SCHEMA, listings)
    write_rows(
        landing_dir / "candle_responses.parquet" / "first.parquet",
        RESPONSE_SCHEMA,
        responses,
    )
    write_rows(landing_dir / "daily_bars.parquet", RAW_BAR_SCHEMA, bars)
    write_rows(
        landing_dir / "kospi200_members.parquet",
        INDEX_LIST_SCHEMA[:2],
        [(RUN_DATES[1], "1000")],
    )
    return str(landing_dir)
