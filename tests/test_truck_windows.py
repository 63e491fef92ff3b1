"""Daily rank and rolling mean of the truck mart against plain windows over all rows of a date or truck."""

from __future__ import annotations

import random
from datetime import date

from pyspark.sql import Window
from pyspark.sql import functions as F

from pitflow.functions import round_div
from pitflow.plans import gold

from helpers import assert_same_rows

COLUMNS = "trip_date date, truck_id string, operator_id string, shift string, material_type string, total_trips bigint, avg_h bigint"


def test_rank_and_rolling_mean_equal_plain_windows(spark):
    rng = random.Random(5)
    rows = []
    # Truck "a" has dates with one row, with more rows than a frame, and dates, operators and means that are missing.
    for truck, most in (("a", 12), ("b", 1), (None, 4)):
        for day in [None, *range(1, 15)]:
            for operator in rng.sample([None, *"klmnopqrstuv"], rng.randint(1, most)):
                mean = rng.choice([None, rng.randint(-500, 9000)])
                rows.append((day and date(2025, 3, day), truck, operator, rng.choice(["DAY", "NIGHT"]), rng.choice([None, "ORE"]), rng.randint(1, 3), mean))
    metrics = spark.createDataFrame(rows, COLUMNS)
    day = Window.partitionBy("trip_date").orderBy(F.col("total_trips").desc())
    frame = Window.partitionBy("truck_id").orderBy(*[F.col(k).asc_nulls_last() for k in ("trip_date", "operator_id", "shift", "material_type")]).rowsBetween(-6, 0)
    mean = round_div(F.sum("avg_h").over(frame), F.count("avg_h").over(frame)).cast("double") / 100.0
    want = metrics.select("*", F.rank().over(day), mean)
    got = gold.rolling_mean(gold.daily_rank(metrics)).select(*metrics.columns, "daily_truck_rank", "rolling_7d_truck_avg_minutes")
    assert_same_rows(got.collect(), want.collect())
