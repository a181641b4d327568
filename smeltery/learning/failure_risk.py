"""Predict the probability that an order is cancelled or returned from order-time features."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.text import normalize_lower
from smeltery.models.orders import latest_orders
from smeltery.session import materialize, create_literal_df, generate_unique_name
from smeltery.tables.lake import Lake
from smeltery.tables.plain import Table

FAILED_STATUSES = ("CANCELLED", "RETURNED")
SUCCEEDED_STATUS = "COMPLETED"

SCORES = Table("gold", "order_failure_risk")
EVALUATION = Table("audit", "order_failure_model")

_FEATURES = ["category", "payment_method", "is_priced", "price_level"]
# Feature hashing bounds the model size and handles values not seen in training.
_NUM_HASH_FEATURES = 2**14
# L2 regularization strength, in units of orders. Prevents overfitting to rare values.
_PRIOR_STRENGTH = 4.0
_PROBABILITY_EPSILON = 1e-6


def labelled_orders(bronze: DataFrame) -> DataFrame:
    """Return each order's features and ``label``: 1 if failed, 0 if completed, null if open."""
    status, amount = F.col("status"), F.col("amount")
    # Log amount rounded to the nearest 0.25, clamped to amounts between about 1 and 3,000.
    log_amount = F.greatest(
        F.lit(0.0), F.least(F.lit(8.0), F.rint(4 * F.log(amount)) / 4)
    )
    return latest_orders(bronze).select(
        "order_id",
        "order_timestamp",
        "amount",
        F.when(status.isin(*FAILED_STATUSES), 1)
        .when(status == SUCCEEDED_STATUS, 0)
        .alias("label"),
        normalize_lower("category").alias("category"),
        normalize_lower("payment_method").alias("payment_method"),
        F.coalesce(amount > 0, F.lit(False)).alias("is_priced"),
        F.when(amount > 0, log_amount - 4).otherwise(0.0).alias("price_level"),
    )


def train(orders: DataFrame) -> PipelineModel:
    """Fit a logistic regression to labelled orders.

    Orders with the same features and label are aggregated into one weighted row, so the input is
    scanned once and the optimizer iterates over a table that barely grows with the order count.
    """
    counts_df = orders.groupBy(*_FEATURES, "label").count()
    # Add-one smoothing keeps the fit finite if one class is missing from the training data.
    smoothing_rows = [(None, None, False, 0.0, label, 1) for label in (0, 1)]
    counts_df = counts_df.unionByName(
        create_literal_df(orders.sparkSession, smoothing_rows, counts_df.schema)
    )
    counts_df = materialize(counts_df, "training-cells")
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_STRENGTH / counts_df.agg(F.sum("count")).first()[0],
        standardization=False,
        tol=1e-5,
    )
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return Pipeline(stages=[hasher, regression]).fit(counts_df)


def score_orders(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Return each order's ``failure_probability`` (strictly between 0 and 1) and amount at risk."""
    probability = vector_to_array(F.col("probability"))[1]
    probability = F.greatest(
        F.lit(_PROBABILITY_EPSILON),
        F.least(F.lit(1 - _PROBABILITY_EPSILON), probability),
    )
    return (
        model.transform(orders)
        .select("order_id", "label", "amount", probability.alias("failure_probability"))
        .withColumn("amount_at_risk", F.col("amount") * F.col("failure_probability"))
    )


def log_loss(probability: Column) -> Column:
    """Return an aggregate expression for the mean log loss over the labelled rows."""
    label = F.col("label")
    return -F.avg(label * F.log(probability) + (1 - label) * F.log1p(-probability))


def train_and_score(lake: Lake, bronze: DataFrame, train_before: datetime) -> DataFrame:
    """Train on labelled orders placed before ``train_before`` and write scores for all others.

    The model is saved and reloaded for scoring. The audit table records its location, its log loss
    on the held-out labelled orders, and the loss of a baseline that always predicts the training
    failure rate.
    """
    orders = materialize(labelled_orders(bronze), "labelled-orders")
    is_training = F.isnotnull("label") & (F.col("order_timestamp") < train_before)
    training_df = orders.where(is_training)

    model_path = lake.location(
        SCORES.layer, "_models", SCORES.name, generate_unique_name()
    )
    train(training_df).save(model_path)
    scoring_df = orders.where(~F.coalesce(is_training, F.lit(False)))
    scores = lake.replace(
        SCORES, score_orders(PipelineModel.load(model_path), scoring_df)
    )

    failure_rate = F.lit(training_df.agg(F.avg("label")).first()[0]).cast("double")
    evaluation = scores.agg(
        F.lit(model_path).alias("model_location"),
        F.count("label").alias("held_out_orders"),
        log_loss(F.col("failure_probability")).alias("log_loss"),
        log_loss(failure_rate).alias("baseline_log_loss"),
    )
    lake.replace(EVALUATION, evaluation)
    return scores
