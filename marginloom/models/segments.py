"""Customer segmentation by volume, margin per square metre and regularity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    ln,
    stddev_pop,
)

from marginloom.plans.margins import load_customer_months, sum_margins
from marginloom.workspace import materialize

SEGMENTS = 4

# A standard deviation below this fraction of the mean is rounding noise, so the feature is treated as constant.
_ROUNDING_TOLERANCE = 1e-12


def customer_profiles(customer_months: DataFrame) -> DataFrame:
    """Aggregate each customer's month count, area and margin over months with a non-null margin per square metre."""
    valid_months = customer_months.filter(col("margin_per_m2").isNotNull())
    return sum_margins(valid_months, ["customer_id"], count("*").alias("months")).drop(
        "revenue", "margin"
    )


def cluster_customers(
    profiles: DataFrame, num_segments: int = SEGMENTS, seed: int = 0
) -> DataFrame:
    """Add a k-means ``segment`` from standardized features, numbered by descending margin per square metre.

    Area is log-transformed so that a few very large customers do not dominate the clustering.
    """
    profiles = materialize(profiles)
    features = [col("margin_per_m2"), col("months"), ln("m2")]
    row_count, *moments = profiles.agg(
        count("*"), *(array(avg(f), stddev_pop(f)) for f in features)
    ).first()
    if row_count < 2:
        return profiles.withColumn("segment", lit(0))

    def standardize(feature: Column, mean: float, stddev: float) -> Column:
        return (
            (feature - mean) / stddev
            if stddev > _ROUNDING_TOLERANCE * abs(mean)
            else lit(0.0)
        )

    scaled_features = array(
        *(standardize(feature, *stats) for feature, stats in zip(features, moments))
    )
    features_df = profiles.withColumn("features", array_to_vector(scaled_features))
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005).fit(features_df)
    centroids = model.clusterCenters()
    clusters_by_margin = sorted(
        range(len(centroids)), key=lambda cluster: -centroids[cluster][0]
    )
    segment = array_position(lit(clusters_by_margin), col("prediction")) - 1
    return model.transform(features_df).select(
        *profiles.columns, segment.cast("int").alias("segment")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments, to identify accounts to prioritize or renegotiate."""
    return cluster_customers(customer_profiles(load_customer_months(spark, data_dir)))
