from factorloom.sources.files import Location
from factorloom.sources.parquet import parquet_writer


def test_prices_compress_to_under_three_bytes_each(spark, tmp_path):
    prices = spark.range(0, 100_000, 1, 1).selectExpr(
        "double(floor(10000 + 5000 * rand(0))) AS close"
    )
    parquet_writer(prices).parquet(str(tmp_path / "prices"))
    assert Location(spark, str(tmp_path / "prices")).size() < 3 * prices.count()
