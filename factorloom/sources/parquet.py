"""Parquet writer configuration."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, DataFrameWriter


def parquet_writer(
    df: DataFrame, dictionary_columns: Collection[str] = ()
) -> DataFrameWriter:
    """Return a Zstandard writer with dictionary encoding disabled for doubles not in ``dictionary_columns``.

    Most factors have high cardinality, so their dictionaries would be built and then discarded, which
    accounts for over a third of a panel's write time.
    """
    high_cardinality_columns = (
        name
        for name, dtype in df.dtypes
        if dtype == "double" and name not in dictionary_columns
    )
    encoding_options = {
        f"parquet.enable.dictionary#{name}": False for name in high_cardinality_columns
    }
    return df.write.options(compression="zstd", **encoding_options)


def partitioned_writer(
    df: DataFrame,
    column: str,
    rebalance: bool = True,
    sort_columns: Sequence[str] = (),
    dictionary_columns: Collection[str] = (),
) -> DataFrameWriter:
    """Return a writer that partitions by ``column`` and sorts each file by ``sort_columns``.

    With ``rebalance``, a shuffle reduces the number of files per partition, which helps when every task holds many
    partition values. It only applies with adaptive query execution (AQE), which splits skewed partitions.
    """
    aqe_enabled = (
        df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    output_df = df.hint("rebalance", column) if rebalance and aqe_enabled else df
    return parquet_writer(
        output_df.sortWithinPartitions(column, *sort_columns), dictionary_columns
    ).partitionBy(column)
