"""Customer entity resolution. Renamed or re-coded accounts would otherwise be ranked as separate customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from marginloom.functions.keys import customer_name_key
from marginloom.operators.components import connected_components
from marginloom.operators.skew import salted_join
from marginloom.plans.margins import load_customer_months, sum_margins
from marginloom.reports.customers import aggregate_customer_years, rank_customers
from marginloom.sources.tables import read_table
from marginloom.workspace import materialize


def group_aliases(df: DataFrame) -> DataFrame:
    """Group customer IDs that are transitively linked by shared names, using the lowest ID as the group ID.

    IDs that share a name are linked to their minimum ID rather than pairwise, so the edge count grows linearly.
    """
    raw_names = (
        df.filter(col("customer_id").isNotNull())
        .select("customer_id", "customer")
        .distinct()
    )
    names = materialize(
        raw_names.select(
            "customer_id", customer_name_key(col("customer")).alias("name")
        )
    )
    min_ids = names.groupBy("name").agg(F.min("customer_id").alias("b"))
    edges = salted_join(names, min_ids, ["name"], ["customer_id"]).select(
        col("customer_id").alias("a"), "b"
    )
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    members = materialize(
        names.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .withColumn("component", coalesce("component", "customer_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), count("*").alias("group_size")
    )
    return salted_join(members, groups, ["component"], ["customer_id"]).drop(
        "component"
    )


def rank_alias_groups(customer_years: DataFrame, groups: DataFrame) -> DataFrame:
    """Aggregate yearly margins under each alias group's lowest ID, count its ``accounts``, and rank the results."""
    group_keys = ["year", col("group_id").alias("customer_id")]
    return rank_customers(
        sum_margins(
            customer_years.join(groups, "customer_id"),
            group_keys,
            count("*").alias("accounts"),
        )
    )


def customer_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer ID to its alias group, based on shared names."""
    return group_aliases(read_table(spark, data_dir, "production_rows"))


def merged_customer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by margin per square metre for each year, merging renamed and re-coded accounts."""
    customer_years = aggregate_customer_years(load_customer_months(spark, data_dir))
    return rank_alias_groups(customer_years, customer_alias_groups(spark, data_dir))
