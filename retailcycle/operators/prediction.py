"""How likely customers are to stop ordering, learned from what earlier customers did."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcycle.operators.churn import order_revenue

#: Days without an order that count as churn.
HORIZON = 91
FEATURES = ("orders", "few_orders", "idle", "overdue", "gap", "single", "value")


def _band(amount: Column, per_doubling: int = 2) -> Column:
    """A number of zero or more on a logarithmic scale in whole steps."""
    return F.floor(F.log2(1 + F.greatest(F.coalesce(amount.cast("double"), F.lit(0.0)), F.lit(0.0))) * per_doubling).cast("int")


def customer_features(orders: DataFrame, items: DataFrame, as_of: dt.date) -> DataFrame:
    """What is known of every customer on the day ``as_of``, in bands, from orders dated up to it and their items.

    Number of orders, days since the last, usual days between orders, how the two compare,
    and the mean value of an order.
    """
    known = orders.filter(F.col("customer_id").isNotNull() & (F.to_date("order_date") <= F.lit(as_of)))
    per_customer = known.join(order_revenue(items), "order_id", "left").groupBy("customer_id").agg(
        F.count("*").alias("_n"), F.min("order_date").alias("_first"), F.max("order_date").alias("_last"), F.sum("order_revenue").alias("_value")
    )
    idle = F.datediff(F.lit(as_of), F.to_date("_last"))
    gap = F.datediff(F.to_date("_last"), F.to_date("_first")) / F.greatest(F.col("_n") - 1, F.lit(1))
    return per_customer.select(
        "customer_id",
        _band(F.col("_n")).alias("orders"),
        F.least("_n", F.lit(12)).cast("int").alias("few_orders"),
        _band(idle).alias("idle"),
        F.when(F.col("_n") > 1, _band(8 * idle / (gap + 7), 1)).otherwise(0).alias("overdue"),
        F.when(F.col("_n") > 1, _band(gap, 1)).otherwise(0).alias("gap"),
        (F.col("_n") == 1).cast("int").alias("single"),
        _band(F.col("_value") / F.col("_n"), 1).alias("value"),
    )


def with_outcome(features: DataFrame, orders: DataFrame, after: dt.date, until: dt.date | None = None) -> DataFrame:
    """``features`` with ``churned``: 1 for customers without an order later than ``after``, up to ``until``."""
    date = F.to_date("order_date")
    later = orders.filter((date > F.lit(after)) & (date <= F.lit(until) if until else F.lit(True)))
    came_back = later.select("customer_id", F.lit(0).alias("_back")).distinct()
    return features.join(came_back, "customer_id", "left").withColumn("churned", F.coalesce("_back", F.lit(1))).drop("_back")


def training_rows(known: DataFrame) -> DataFrame:
    """Customers of equal features and outcome as one weighted row, all in one partition in a fixed order.

    The rows are counted in parallel first: one task that counted them all would hold the
    tables of all shuffle partitions at once.  One imagined customer, half churned, is added.
    """
    cells = known.groupBy(*FEATURES, "churned").agg(F.count("*").cast("double").alias("weight"))
    imagined = known.sparkSession.createDataFrame([(*[0] * len(FEATURES), churned, 0.5) for churned in (0, 1)], cells.schema)
    return cells.unionByName(imagined).repartition(1).sortWithinPartitions(*FEATURES, "churned", "weight")


def fit_churn_model(orders: DataFrame, items: DataFrame, as_of: dt.date, horizon: int = HORIZON) -> PipelineModel:
    """A model of who places no order for ``horizon`` days, from what customers did in the ``horizon`` days up to ``as_of``.

    Customers with equal features and outcome are one weighted row, so training reads a
    table whose size depends on the bands and not on the number of customers, in a fixed
    order: the model is the same on every run.  One imagined customer, half churned, keeps
    it defined without history or with only one outcome.
    """
    start = as_of - dt.timedelta(days=horizon)
    known = with_outcome(customer_features(orders, items, start), orders, start, as_of)
    ordered = training_rows(known).cache()
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
    learner = LogisticRegression(featuresCol="_features", labelCol="churned", weightCol="weight", regParam=1e-3, maxIter=100)
    fitted = learner.fit(assembler.transform(ordered))
    ordered.unpersist()
    return PipelineModel([assembler, fitted])


def score_churn(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``features`` with ``churn_probability``."""
    scored = model.transform(features)
    return scored.select(*features.columns, vector_to_array("probability")[1].alias("churn_probability"))
