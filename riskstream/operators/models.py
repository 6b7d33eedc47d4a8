"""Sampling, trend fitting and clustering over score pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskstream.storage import ensure_rdd_checkpoint_dir


def stratified_sample(
    df: DataFrame,
    stratum: str,
    per_stratum: int,
    identity: list[str],
    seed: int = 17,
) -> DataFrame:
    """Up to `per_stratum` rows per stratum, each row of a stratum equally likely.

    Rows are ordered within their stratum by a seeded 64-bit hash of their
    identity columns, a pseudo-random permutation that is the same on every
    re-execution (so a lost task recomputes the same sample). The row-number
    limit is planned as a per-task top-k before the shuffle, so a stratum
    holding most rows sends at most `per_stratum` rows per task to the final
    selection.
    """
    draw = F.xxhash64(F.lit(seed), *[F.col(c) for c in identity])
    ordered = Window.partitionBy(stratum).orderBy(draw, *[F.col(c) for c in identity])
    ranked = df.withColumn("_draw_rank", F.row_number().over(ordered))
    return ranked.where(F.col("_draw_rank") <= per_stratum).drop("_draw_rank")


def linear_trend(df: DataFrame, x: str, y: str) -> DataFrame:
    """Ordinary least squares y = intercept + slope * x: n, slope, intercept and r2.

    Uses Spark's regression aggregates, which merge numerically stable running
    moments across tasks instead of raw sums of squares.
    """
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    xs = F.col(x).cast("double")
    ys = F.col(y).cast("double")
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(ys, xs).alias("slope"),
        F.regr_intercept(ys, xs).alias("intercept"),
        F.regr_r2(ys, xs).alias("r2"),
    )


def cluster_customers(
    features: DataFrame,
    columns: list[str],
    k: int = 4,
    seed: int = 7,
    max_iter: int = 30,
) -> DataFrame:
    """K-means groups of customers over standardized feature columns.

    Standardizing keeps birth years (thousands) from outweighing score levels.
    Spark ML fits the model with distributed k-means|| seeding and Lloyd steps;
    only the k centers travel to the driver. The features are computed once and kept in the
    shared checkpoint folder, as scaling, each pass of the fit and the result all read them.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    ensure_rdd_checkpoint_dir(features.sparkSession)
    features = features.checkpoint()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=columns, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed, maxIter=max_iter),
        ]
    )
    model = pipeline.fit(features)
    return model.transform(features).drop("_raw", "_features")
