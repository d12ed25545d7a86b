"""Expected daily traffic of accounts, learned from their stored history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blendline.operators.quality import daily_traffic

#: Days from which the shares of the weekdays and the present level are learned.
PATTERN_DAYS = 84
LEVEL_DAYS = 28


def forecast_traffic(metrics: DataFrame, today: date, days: int = 30) -> DataFrame:
    """The traffic expected of every active account on each of the next days, from today on.

    An account's weekday pattern is the median of each weekday against that of all days
    over twelve weeks. Its level is the median of the last four weeks' values after that
    pattern is taken out, so single outliers move neither. Accounts without a value in
    those four weeks are not active. A weekday never seen gets the plain level.
    """
    account = ["source", "account_id"]
    past = daily_traffic(metrics.where(
        (F.col("date") < F.lit(today)) & (F.col("date") >= F.lit(today - timedelta(PATTERN_DAYS)))))
    whole = Window.partitionBy(*account)
    # Rows dealt by account also serve the windows by weekday and the last grouping.
    shares = past.withColumn("middle", F.median("value").over(whole)).withColumn(
        "weekday", F.weekday("date")).withColumn("share", F.try_divide(
            F.median("value").over(Window.partitionBy(*account, "weekday")), F.col("middle")))
    recent = F.col("date") >= F.lit(today - timedelta(LEVEL_DAYS))
    learned = shares.groupBy(*account).agg(
        F.median(F.when(recent, F.try_divide("value", "share"))).alias("level"),
        F.median(F.when(recent, F.col("value"))).alias("plain"),
        F.map_from_entries(F.collect_set(F.when(F.col("share").isNotNull(), F.struct(
            "weekday", "share")))).alias("pattern")).where("plain is not null")
    coming = F.explode(F.sequence(F.lit(today), F.lit(today + timedelta(days - 1))))
    expected = F.coalesce("level", "plain") * F.coalesce(
        F.try_element_at("pattern", F.weekday("date")), F.lit(1.0))
    return learned.withColumn("date", coming).select(
        *account, "date", F.greatest(expected, F.lit(0.0)).alias("forecast"))
