"""Approximate aggregates with bounded memory per group.

These use Spark's sketches (HyperLogLog++ and the Greenwald-Khanna quantile
summary); each is a partial aggregate whose buffer does not grow with the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import dates
from ..schema import MONEY


def approx_distinct_merchants(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per account and month with debits: debit count and approximate distinct merchants."""
    d = df.where(F.col("amount") < 0)
    g = d.groupBy("user_id", dates.month_start("posted_date").alias("month")).agg(
        F.count(F.lit(1)).alias("debits"), F.approx_count_distinct("merchant_name", rsd).alias("approx_merchants")
    )
    return g.select("user_id", "month", "debits", F.greatest("approx_merchants", F.lit(1)).cast("long").alias("approx_merchants"))


def approx_spend_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category, approximate 50th, 90th and 99th percentiles of debit size."""
    d = df.where((F.col("amount") < 0) & F.col("category").isNotNull()).withColumn("__sz", (-F.col("amount")).cast(MONEY))
    g = d.groupBy("category").agg(
        F.count(F.lit(1)).alias("debits"), F.percentile_approx("__sz", [0.5, 0.9, 0.99], accuracy).alias("__q")
    )
    return g.select(
        "category",
        "debits",
        F.col("__q")[0].cast(MONEY).alias("p50"),
        F.col("__q")[1].cast(MONEY).alias("p90"),
        F.col("__q")[2].cast(MONEY).alias("p99"),
    )
