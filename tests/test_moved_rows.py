"""Rows that large aggregations move between tasks. All ids are made up."""

import re

from pyspark.sql import functions as F

from encore.operators import dashboard


def dealt_by(df):
    """The columns by which each shuffle of the plan deals its rows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.findall(r"(\w+)#", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*)", plan)]


def test_things_are_not_moved_under_every_total(spark):
    daily = spark.range(40).select(
        (F.col("id") % 3).alias("listener_id"), (F.col("id") % 7).cast("string").alias("track_id"),
        F.when(F.col("id") % 7 > 0, F.lit("artist")).alias("artist_id"), F.lit("rock").alias("bucket"),
        F.date_add(F.lit("2020-12-20").cast("date"), F.col("id").cast("int")).alias("day"),
        F.lit(2).alias("plays"), F.lit(5).alias("ms_played"), F.lit(1).alias("skips"))
    totals = dashboard.dashboard_totals(daily)
    assert not [keys for keys in dealt_by(totals) if {"period", "thing"} <= set(keys)]
    found = {tuple(row)[:4]: tuple(row)[4:] for row in totals.collect()}
    assert found["all", "all", False, "all"] == (80, 200, 40, 7, 1, 3, 40)
    assert found["2020", "all", True, "rock"] == (24, 60, 12, 7, 1, 3, 12)
    assert found["2021-01", "0", False, "all"] == (20, 50, 10, 7, 1, 1, 10)
    assert len(found) == 4 * 2 * (1 + 2 + 2)
