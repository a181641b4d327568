"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.money import money_total
from smeltery.functions.times import utc_date
from smeltery.models.orders import delivered_amount
from smeltery.reports.customers import customer_orders
from smeltery.session import materialize
from smeltery.tables.lake import Lake
from smeltery.tables.plain import Table

MEASURES = ("recency_days", "order_count", "revenue")

SEGMENTS = Table("gold", "customer_segments")
CENTRES = Table("gold", "customer_segment_centres")


def buying_habits(bronze: DataFrame, as_of_date: date) -> DataFrame:
    """Compute RFM metrics per customer from timestamped delivered orders with a positive amount."""
    days_since_last_order = F.date_diff(
        F.lit(as_of_date), utc_date(F.max("order_timestamp"))
    )
    return (
        customer_orders(bronze)
        .where((delivered_amount() > 0) & F.isnotnull("order_timestamp"))
        .groupBy("customer_email")
        .agg(
            F.greatest(days_since_last_order, F.lit(0)).alias("recency_days"),
            F.count("*").alias("order_count"),
            money_total("amount").alias("revenue"),
        )
    )


def segment_customers(
    lake: Lake, rfm_df: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Cluster customers with k-means and write the assignments, centroids and segment sizes.

    All three metrics are long-tailed, so they are log-transformed and standardized first.
    """
    rfm_df = materialize(rfm_df, "buying-habits")
    log_cols = [F.log1p(name) for name in MEASURES]
    num_customers, means, stddevs = rfm_df.agg(
        F.count("*"),
        F.array(*map(F.avg, log_cols)),
        F.array(*map(F.stddev_pop, log_cols)),
    ).first()
    scaled_cols = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, mean, stddev in zip(log_cols, means, stddevs)
    ]

    if num_customers:
        features_df = rfm_df.withColumn(
            "features", array_to_vector(F.array(*scaled_cols))
        )
        kmeans = KMeans(
            k=num_segments, predictionCol="segment", maxIter=100, tol=0.01, seed=1
        )
        assignments_df = kmeans.fit(features_df).transform(features_df).drop("features")
    else:
        assignments_df = rfm_df.withColumn("segment", F.lit(0))
    assignments_df = lake.replace(SEGMENTS, assignments_df)

    centroids_df = assignments_df.groupBy("segment").agg(
        F.count("*").alias("customers"),
        F.array(*map(F.avg, scaled_cols)).alias("centre"),
        *(
            F.expm1(F.avg(value)).alias(f"typical_{name}")
            for name, value in zip(MEASURES, log_cols)
        ),
    )
    lake.replace(CENTRES, centroids_df)
    return assignments_df
