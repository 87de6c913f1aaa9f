"""Churn risk model for active customers.

Customers are scored at a cutoff six months before the latest month, so the actual outcome can be reported with the
score. A logistic regression is trained on earlier cutoffs whose labels were all known by the scoring cutoff.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    explode,
    least,
    lit,
    ln,
    min_by,
    when,
)

from marginloom.functions.dates import month_index
from marginloom.plans.production import area_by_customer_month, conform_production
from marginloom.workspace import materialize

OUTCOME_MONTHS = 6
ACTIVE_MONTHS = 3
HISTORY_MONTHS = 12

# Number of monthly cutoffs in the training set. Twelve covers a full seasonal cycle.
TRAINING_MONTHS = 12


def build_feature_snapshots(
    active_months: DataFrame, cutoff: int, training_months: int
) -> DataFrame:
    """Build point-in-time ``features`` and a ``churned`` label per ``lag`` and customer active at that cutoff.

    Rows are repartitioned by customer before being exploded across cutoffs, so the exploded rows are not shuffled.
    """
    age = col("age")
    is_recent = age.between(0, ACTIVE_MONTHS - 1)
    in_history = age.between(0, HISTORY_MONTHS - 1)

    def mean_area(condition: Column) -> Column:
        return F.sum(when(condition, col("m2"))).cast("double") / count_if(condition)

    months_observed = least(F.max(age) + 1, lit(HISTORY_MONTHS))
    regularity = count_if(in_history) / months_observed
    inactive_months = F.min(when(is_recent, age))
    latest_area = min_by("m2", when(is_recent, age)).cast("double")
    features = [
        inactive_months,
        count_if(is_recent),
        regularity,
        inactive_months * regularity,
        months_observed,
        ln(mean_area(in_history)),
        ln(mean_area(is_recent) / mean_area(in_history)),
        ln(latest_area / mean_area(in_history)),
    ]
    feature_array = when(
        count_if(is_recent) > 0,
        array(*(feature.cast("double") for feature in features)),
    )
    return (
        active_months.repartition("customer_id")
        .withColumn(
            "lag",
            explode(lit([0, *range(OUTCOME_MONTHS, OUTCOME_MONTHS + training_months)])),
        )
        .withColumn("age", cutoff - col("lag") - month_index("period"))
        .filter(age >= -OUTCOME_MONTHS)
        .groupBy("customer_id", "lag")
        .agg(feature_array.alias("features"), (count_if(age < 0) == 0).alias("churned"))
        .filter(col("features").isNotNull())
    )


def score_churn(
    customer_areas: DataFrame, training_months: int = TRAINING_MONTHS
) -> DataFrame:
    """Return the predicted ``risk`` and actual ``churned`` label for each customer active at the cutoff."""
    areas = materialize(customer_areas)
    latest = areas.agg(F.max(month_index("period"))).first()[0] or 0
    snapshots = materialize(
        build_feature_snapshots(
            areas.filter(col("m2") > 0), latest - OUTCOME_MONTHS, training_months
        )
    )
    log_odds = _fit_log_odds(snapshots.filter(col("lag") > 0))
    risk = F.round(1 / (1 + exp(-log_odds)), 6)
    return snapshots.filter(col("lag") == 0).select(
        "customer_id", "churned", risk.alias("risk")
    )


def _fit_log_odds(training_df: DataFrame) -> Column:
    """Fit the model and return its log-odds expression over ``features``. Use the base rate if a class is missing."""
    num_retained, num_churned = training_df.agg(
        count_if(~col("churned")), count_if("churned")
    ).first()
    if not num_retained or not num_churned:
        return ln(lit((num_churned + 1) / (num_retained + 1)))
    labelled = training_df.select(
        array_to_vector(col("features")).alias("features"),
        col("churned").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.001, maxIter=50, tol=1e-5).fit(labelled)
    terms = (
        float(weight) * col("features")[index]
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))


def customer_churn_risk(
    spark: SparkSession, data_dir: str, training_months: int = TRAINING_MONTHS
) -> DataFrame:
    """Score active customers by churn risk, using the latest six months as the holdout period."""
    return score_churn(
        area_by_customer_month(conform_production(spark, data_dir)), training_months
    )
