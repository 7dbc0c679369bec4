"""How many curve points revised in one month were revised again in another, from small summaries.

The points revised in a month are kept as a theta sketch: a fixed number of the smallest hashes.
Two sketches can be joined or intersected, so once a month is summed up its history is never read
again, whichever months are compared later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvekeeper.operators.history import END, KEY

# 2^16 hashes: about half a megabyte a month, and an error of the counts of 0.4 % in two of three cases.
SKETCH_SIZE = 16


def monthly_sketches(history: DataFrame) -> DataFrame:
    """One row per month with a sketch of the points revised in it.

    A version ends when its point is revised, so the ends are the times of all revisions.
    """
    revised = history.where(F.col(END).isNotNull()).select(
        F.trunc(F.to_utc_timestamp(END, F.current_timezone()), "month").alias("month"), F.xxhash64(*KEY).alias("point")
    )
    return revised.groupBy("month").agg(F.theta_sketch_agg("point", SKETCH_SIZE).alias("points"))


def months_revised_twice(sketches: DataFrame) -> DataFrame:
    """For every two months, about how many points were revised in both and in at least one.

    Months are few: a pair is one row of two summaries.
    """
    later = sketches.select(F.col("month").alias("later_month"), F.col("points").alias("later_points"))
    pairs = sketches.join(later, F.col("month") < F.col("later_month"))
    return pairs.select(
        "month",
        "later_month",
        F.theta_sketch_estimate(F.theta_intersection("points", "later_points")).alias("points_both"),
        F.theta_sketch_estimate(F.theta_union("points", "later_points", SKETCH_SIZE)).alias("points_either"),
    )
