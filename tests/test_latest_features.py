from factorloom.operators.enrich import with_master
from factorloom.operators.universe import latest_cross_section
from factorloom.plans import features
from factorloom.scratch import materialize
from factorloom.settings import FeatureSettings
from tests.costs import make_parquet_bars
from tests.tables import assert_same_rows


def test_latest_date_is_clipped_to_pooled_bounds_without_materializing_full_panel(
    spark, tmp_path, monkeypatch
):
    factors = (
        make_parquet_bars(spark, tmp_path / "bars", 40, 10)
        .withColumnRenamed("open", "ret_60d")
        .filter("low < 108")
    )
    master = spark.range(35).selectExpr(
        "string(id) AS symbol", "1D + id * id AS market_cap", "double(id) AS per"
    )
    settings = FeatureSettings(tail=0.2)
    columns = ["ret_60d", "log_mcap", "turnover", "per", "pbr"]
    materialized = []
    expected = latest_cross_section(
        features.clip_panel(with_master(factors, master), settings, columns)
    )
    monkeypatch.setattr(
        features,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    assert_same_rows(
        features.build_latest_features(factors, master, settings, columns),
        expected,
        tolerance=0,
    )
    assert [df.count() for df in materialized if "ret_60d" in df.columns] == [
        expected.count()
    ]
