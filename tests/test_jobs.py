import json
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest
from factorloom.jobs import daily
from factorloom.jobs.collect import collect_daily_bars
from factorloom.jobs.selection import publish_external_panel, publish_portfolio
from factorloom.jobs.training import train_model
from factorloom.operators.bars import clean_bars
from factorloom.sources.landing import RAW_BAR_SCHEMA, RESPONSE_SCHEMA
from factorloom.stores.warehouse import Warehouse
from tests.landing import (
    FEATURE_SETTINGS,
    RUN_DATES,
    SELECTION_SETTINGS,
    SYMBOLS,
    make_response,
    write_landing_data,
    payload,
    make_raw_bar,
    write_rows,
)
from tests.tables import column, day

RUN_DATE = RUN_DATES[-1]


@pytest.fixture
def landed(tmp_path):
    return write_landing_data(tmp_path / "landing")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "warehouse")


def stop(*_):
    raise OSError("stopped")


def test_insufficient_history_publishes_empty_portfolio(spark, landed, output):
    assert (
        daily.run_daily_pipeline(spark, RUN_DATE, landed, output)["outcome"] == "empty"
    )
    assert (
        len(
            Path(Warehouse(spark, output).portfolio_csv(RUN_DATE, 50).path)
            .read_text()
            .splitlines()
        )
        == 1
    )


def test_backfill_reports_failed_and_empty_dates_and_resumes(
    spark, landed, output, monkeypatch
):
    empty_responses = [
        make_response(n, SYMBOLS[0], run_date, "{}")
        for n, run_date in enumerate(RUN_DATES)
    ]
    write_rows(
        Path(landed, "candle_responses.parquet", "first.parquet"),
        RESPONSE_SCHEMA,
        empty_responses,
    )

    def fail_first_date(spark, run_date, *paths):
        return (stop if run_date == RUN_DATES[0] else collect_daily_bars)(
            spark, run_date, *paths
        )

    with monkeypatch.context() as patched:
        patched.setattr(daily, "collect_daily_bars", fail_first_date)
        runs = daily.backfill(spark, landed, output)
    assert [run["outcome"] for run in runs.values()] == ["failed", "empty"]
    assert Warehouse(spark, output).collected_bars.run_dates() == []
    resumed = daily.backfill(spark, landed, output)
    assert [run["skipped"] for run in resumed.values()] == [
        ["master"],
        ["master", "collect"],
    ]
    assert list(daily.backfill(spark, landed, output, first=RUN_DATE)) == [RUN_DATE]


def test_training_saves_results_and_never_overwrites_model(spark, landed, output):
    bars = [make_raw_bar(n, SYMBOLS[0], day(n), 100 + n % 7) for n in range(81)]
    write_rows(Path(landed, "daily_bars.parquet"), RAW_BAR_SCHEMA, bars)
    metrics = train_model(spark, "ridge", landed, output, FEATURE_SETTINGS)
    assert json.loads(Path(output, "metrics.json").read_text()) == metrics
    assert set(metrics) == {"test_error", "test_error_of_training_mean"}
    assert spark.read.parquet(f"{output}/predictions").count() == 5
    with pytest.raises(FileExistsError):
        train_model(spark, "ridge", landed, output)


def test_empty_rerun_clears_stale_holdings(spark, landed, output):
    def run(**options):
        return daily.run_daily_pipeline(
            spark,
            RUN_DATE,
            landed,
            output,
            FEATURE_SETTINGS,
            SELECTION_SETTINGS,
            diagnose=False,
            **options,
        )

    report = run(lookback_days=29)
    assert report["outcome"] == "published"
    assert report["stages"]["selection"]["panel"] == {
        "rows": 5 * 30,
        "columns": 40,
        "first_date": "2024-01-13",
        "last_date": "2024-02-11",
    }
    failed_responses = [
        make_response(100 + n, symbol, RUN_DATE, "{}", hours=9)
        for n, symbol in enumerate(SYMBOLS)
    ]
    write_rows(
        Path(landed, "candle_responses.parquet", "late.parquet"),
        RESPONSE_SCHEMA,
        failed_responses,
    )
    assert run(fresh=True)["outcome"] == "empty"
    warehouse = Warehouse(spark, output)
    assert not any(
        store.has(RUN_DATE)
        for store in (
            warehouse.collected_bars,
            warehouse.features,
            warehouse.selections(4),
        )
    )
    assert (
        len(Path(warehouse.portfolio_csv(RUN_DATE, 4).path).read_text().splitlines())
        == 1
    )
    assert Path(warehouse.symbol_list(RUN_DATE, 4).path).read_text() == ""


def test_external_panel_is_coerced_and_scored(spark, tmp_path, output):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        publish_external_panel(spark, str(tmp_path / "nowhere"), RUN_DATE, output)
    panel = {
        "date": ["20240102", " 2024-01-02", "2024-01-02", "n/a", "20240101"],
        "symbol": list("ABCDE"),
        "sector": "IT",
        "ret_60d": ["1", " 3e0 ", "9,000", "9", "9"],
        "volatility_20d": 2,
        "value_traded": 1.5,
    }
    pd.DataFrame(panel).to_parquet(tmp_path / "panel.parquet")
    report = publish_external_panel(
        spark, str(tmp_path / "panel.parquet"), RUN_DATE, output, diagnose=False
    )
    assert report["panel"] == {
        "rows": 5,
        "columns": 6,
        "first_date": "2024-01-01",
        "last_date": "2024-01-02",
    }
    assert [(row["symbol"], row["ret_60d"]) for row in report["top_ten"]] == [
        ("B", 3),
        ("C", None),
        ("A", 1),
    ]
    assert [row["score"] for row in report["top_ten"]] == pytest.approx([0.4, 0, -0.4])
