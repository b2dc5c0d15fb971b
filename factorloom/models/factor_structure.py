"""Daily factor returns and principal component analysis of standardized factors."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from factorloom.models.moments import Moments, product_sums
from factorloom.schema import LABEL
from factorloom.scratch import create_small_df


def factor_returns(
    standardized_df: DataFrame,
    z_columns: Sequence[str],
    penalty: float = 0.001,
    min_examples: int = 10,
) -> DataFrame:
    """Fit a cross-sectional ridge regression of the next return on the z-scores for each date.

    NULL z-scores are treated as 0. Rows are partially aggregated before the shuffle, so each date reduces to
    one small linear system regardless of its row count.
    """
    examples_df = standardized_df.where(f"{LABEL} IS NOT NULL").fillna(
        0.0, list(z_columns)
    )
    sums_df = examples_df.groupBy("date").agg(
        expr(f"{product_sums([*z_columns, LABEL])} AS sums")
    )

    def fit_regressions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for day, day_sums in batch.itertuples(index=False):
                moments = Moments.from_sums(day_sums)
                slopes = moments.ridge_slopes(penalty)
                terms = {"intercept": moments.mean[-1] - slopes @ moments.mean[:-1]}
                terms |= dict(zip(z_columns, slopes, strict=True))
                rows += [
                    (day, term, coefficient, moments.n)
                    for term, coefficient in terms.items()
                ]
            yield pd.DataFrame(rows, columns=["date", "term", "coefficient", "n"])

    eligible_df = sums_df.where(f"sums[0] >= {min_examples}")
    return eligible_df.mapInPandas(
        fit_regressions, "date date, term string, coefficient double, n bigint"
    )


def principal_components(
    standardized_df: DataFrame, z_columns: Sequence[str]
) -> DataFrame:
    """Return each principal component's loadings and explained variance ratio, in descending order of variance.

    NULL z-scores are treated as 0. Each component's sign is chosen so that its largest-magnitude loading is
    positive. The result is empty if the total variance is zero.
    """
    sums = (
        standardized_df.fillna(0.0, list(z_columns))
        .selectExpr(product_sums(z_columns))
        .first()[0]
    )
    rows = []
    if (
        sums[0]
        and sums[0] >= 2
        and (covariance := Moments.from_sums(sums).covariance).trace() > 0
    ):
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        shares = eigenvalues.clip(min=0) / covariance.trace()
        for component, (share, eigenvector) in enumerate(
            zip(shares[::-1], eigenvectors.T[::-1], strict=True), 1
        ):
            loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
            rows += [
                (component, name, loading, share)
                for name, loading in zip(z_columns, loadings, strict=True)
            ]
    schema = "component bigint, factor string, loading double, variance_share double"
    return create_small_df(standardized_df.sparkSession, rows, schema)
