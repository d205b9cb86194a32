"""Predict user churn, defined as no page views in the next seven days.

The model is trained on the last complete week: features are computed as of a week before the
cutoff, and labels mark users who were inactive that week. Data ingested after the cutoff is never
read.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.days import Days
from shopstrata.facts.traffic import page_views
from shopstrata.functions.numbers import sum_or_zero
from shopstrata.operators.unions import union_by_name
from shopstrata.reports.audience import CHURN_DAYS
from shopstrata.sinks.files import Folder
from shopstrata.sources import events
from shopstrata.warehouse import Warehouse

# Per-user aggregates over daily activity. `age` is the number of days before the as-of date.
FEATURES = {
    "active_days": "count_if(views > 0)",
    "days_since_active": "min(IF(views > 0, age, NULL))",
    "days_since_first_active": "max(IF(views > 0, age, NULL))",
    "active_days_last_week": "count_if(views > 0 AND age < 7)",
    "active_days_last_fortnight": "count_if(views > 0 AND age < 14)",
    "all_views": "sum(views)",
    "all_orders": "sum(orders)",
    "all_cart_adds": "sum(cart_adds)",
}

RIDGE_PENALTY = 0.01


def aggregate_daily_activity(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Count views, orders and cart additions per user and ingestion date up to the cutoff."""
    days = Days(last=cutoff)
    sources = {
        "views": warehouse.read(page_views, days),
        "orders": events.ORDER_PLACED.read(warehouse.raw, days),
        "cart_adds": events.CART_ADDED.read(warehouse.raw, days),
    }
    return (
        union_by_name(
            df.selectExpr("user_id", "dt", f"1 AS {name}")
            for name, df in sources.items()
        )
        .filter("user_id IS NOT NULL")
        .groupBy("user_id", "dt")
        .agg(*(sum_or_zero(name).alias(name) for name in sources))
    )


def train_churn_model(activity: DataFrame, cutoff: date, model_folder: Folder) -> None:
    """Fit a logistic regression on the week ending at the cutoff and save the model."""
    label_period = Days.only(cutoff).reaching_back(CHURN_DAYS - 1)
    active_user_days = activity.filter(label_period.covers("dt") & (F.col("views") > 0))
    retained_users = active_user_days.selectExpr("user_id", "0D AS label").distinct()
    user_features = _build_features(activity, cutoff - timedelta(days=CHURN_DAYS))
    training_df = user_features.join(retained_users, "user_id", "left").fillna(
        1, subset=["label"]
    )
    # Add one all-zero example per class, similar to Laplace smoothing, so the fit is still defined
    # when the history is too short to contain both classes.
    prior_df = activity.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label"),
        array_to_vector(F.array_repeat(F.lit(0.0), len(FEATURES))).alias("features"),
    )
    estimator = LogisticRegression(regParam=RIDGE_PENALTY)
    model = estimator.fit(training_df.select("label", "features").unionByName(prior_df))
    model.write().save(model_folder.path)


def score_churn(activity: DataFrame, cutoff: date, model_folder: Folder) -> DataFrame:
    """Use the saved model to predict churn probability for users active on or before the cutoff."""
    scored = LogisticRegressionModel.load(model_folder.path).transform(
        _build_features(activity, cutoff)
    )
    # Round to six decimals to hide floating-point noise caused by the order of partial sums.
    probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    return scored.select(
        "user_id",
        "active_days",
        "days_since_active",
        probability.alias("churn_probability"),
    )


def _build_features(activity: DataFrame, as_of_date: date) -> DataFrame:
    """Compute `FEATURES` and their log1p vector for users active on or before `as_of_date`."""
    return (
        activity.filter(F.col("dt") <= as_of_date)
        .withColumn("age", F.datediff(F.lit(as_of_date), "dt"))
        .groupBy("user_id")
        .agg(*(F.expr(f"bigint({expr}) AS {name}") for name, expr in FEATURES.items()))
        .filter("active_days > 0")
        .withColumn("features", array_to_vector(F.array(*map(F.log1p, FEATURES))))
    )
