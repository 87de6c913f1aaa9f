"""Product classifier trained on manual labels, covering chemicals and equipment that the keyword rules miss.

The model is multinomial naive Bayes over hashed character n-grams, which are robust to misspellings. It is a table of
counts built in one aggregation. Labelled products get leave-one-out predictions by subtracting their own counts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    concat,
    count,
    count_if,
    explode_outer,
    greatest,
    lit,
    log1p,
    pmod,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from marginloom.functions.keys import product_key
from marginloom.functions.numbers import null_to_zero, safe_divide
from marginloom.jobs.output import JobOutput
from marginloom.plans.supplier import (
    CATEGORIES,
    DEFAULT_CATEGORY,
    classify_supplier_lines,
    product_lines,
)
from marginloom.sources.tables import read_table

NGRAM_LENGTH = 4

# Smoothing probability for an n-gram not seen in a category. It is the same for all categories to avoid bias.
UNSEEN_PROBABILITY = 1e-4

# Caps the model's row count regardless of vocabulary size, so it can be broadcast.
FEATURE_BUCKETS = 2**18


def get_training_labels(labels: DataFrame) -> DataFrame:
    """Return the products that are manually labelled with exactly one known category."""
    return (
        labels.select(product_key(col("description")).alias("product"), "category")
        .filter(col("product").isNotNull() & col("category").isin(*CATEGORIES))
        .distinct()
        .groupBy("product")
        .agg(F.min("category").alias("label"), count("*").alias("categories"))
        .filter(col("categories") == 1)
        .drop("categories")
    )


def _with_features(products: DataFrame) -> DataFrame:
    """Explode each product's full text into one row per distinct hashed n-gram, with their count in ``features``."""
    padded_text = concat(
        lit(" "), regexp_replace("product", r"\p{IsWhite_Space}+", " "), lit(" ")
    )
    ngrams = regexp_extract_all(padded_text, lit(rf"(?s)(?=(.{{{NGRAM_LENGTH}}}))"))
    buckets = transform(
        ngrams, lambda ngram: pmod(xxhash64(ngram), lit(FEATURE_BUCKETS))
    )
    hashed = products.withColumn("buckets", array_distinct(buckets)).withColumn(
        "features", size("buckets")
    )
    return hashed.withColumn("feature", explode_outer("buckets")).drop("buckets")


def train(labelled_products: DataFrame) -> DataFrame:
    """Train the model by counting the products in each category that contain each ``feature``."""
    counts = (
        count_if(col("label") == category).alias(category) for category in CATEGORIES
    )
    return (
        _with_features(labelled_products)
        .filter(col("feature").isNotNull())
        .groupBy("feature")
        .agg(*counts)
    )


def predict(products: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted`` to distinct products. ``label`` must be the product's training label, or null for new ones.

    Products that share no features with any other labelled product get the default category.
    """
    totals = model.agg(
        *(null_to_zero(F.sum(category)).alias(category) for category in CATEGORIES)
    ).first()

    def score_category(category: str) -> Column:
        self_count = col("label").eqNullSafe(category).cast("int")
        probability = null_to_zero(
            safe_divide(
                col(category) - self_count,
                totals[category] - self_count * col("features"),
            )
        )
        score = F.sum(log1p(probability / UNSEEN_PROBABILITY))
        return struct(score.alias("score"), lit(category).alias("category"))

    best = greatest(*map(score_category, CATEGORIES))
    predicted = when(best["score"] > 0, best["category"]).otherwise(DEFAULT_CATEGORY)
    return (
        _with_features(products)
        .join(broadcast(model), "feature", "left")
        .groupBy(*products.columns)
        .agg(predicted.alias("predicted"))
    )


def learn_product_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the classifier and return each purchased product with its keyword category, manual label and prediction.

    The model is saved as the ``model`` table. Pass it to ``predict`` to classify new supplier lines.
    """
    labels = get_training_labels(read_table(spark, data_dir, "product_labels"))
    with JobOutput(spark, "learn_product_category", output_dir) as output:
        model = output.store("model", train(labels))
    products = (
        product_lines(classify_supplier_lines(spark, data_dir))
        .groupBy("product", col("category").alias("rule_category"))
        .agg(count("*").alias("line_count"))
        .join(labels, "product", "left")
    )
    return predict(
        products.select("product", "line_count", "rule_category", "label"), model
    )
