"""Audio features: medians, median filling and z-scores.

Exact medians avoid gathering a whole column into one task: a quantile sketch
first brackets the median, then only the values inside that narrow bracket are
counted. The bracket holds a fixed small fraction of the rows, so the exact step
stays cheap at any catalog size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songlens.config import AUDIO_COLUMNS

SKETCH_ACCURACY = 10_000  # rank error of the quantile sketch is at most n / accuracy


def audio_long(clean: DataFrame, columns: list[str] = AUDIO_COLUMNS) -> DataFrame:
    """``(feature, value)`` for every non-null, non-NaN audio value."""
    stacked = clean.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("s")).select("s.feature", "s.value")
    return stacked.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def _feature_frame(spark, columns):
    return spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "feature string, _ord int")


def approx_medians(clean: DataFrame, columns: list[str] = AUDIO_COLUMNS,
                   accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Sketch median of each column: an actual value within n / accuracy ranks of the middle."""
    values = audio_long(clean, columns)
    agg = values.groupBy("feature").agg(F.percentile_approx("value", 0.5, accuracy).alias("approx_median"))
    return (_feature_frame(clean.sparkSession, columns).join(agg, "feature", "left")
            .orderBy("_ord").select("feature", "approx_median"))


def exact_medians(clean: DataFrame, columns: list[str] = AUDIO_COLUMNS,
                  accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Exact median of each column (mean of the two middle values for an even count).

    1. One pass: count and sketch bounds a few sketch errors either side of the middle.
    2. Second pass: count the rows below the lower bound and the rows of each distinct
       value inside the bracket; running totals find the middle. A value that many
       rows share is one row there.
    """
    values = audio_long(clean, columns)
    margin = 3.0 / accuracy
    bounds = values.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", F.array(F.lit(max(0.0, 0.5 - margin)), F.lit(min(1.0, 0.5 + margin))),
                            accuracy).alias("b"))
    bounds = bounds.select("feature", "n", F.col("b")[0].alias("lo"), F.col("b")[1].alias("hi"))
    # One row per feature: broadcasting it is bounded by the column count.
    tagged = values.join(F.broadcast(bounds), "feature")
    below = tagged.groupBy("feature", "n").agg(F.count_if(F.col("value") < F.col("lo")).alias("n_below"))
    counts = (tagged.filter(F.col("value").between(F.col("lo"), F.col("hi")))
              .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_own")))
    upto = F.sum("_own").over(Window.partitionBy("feature").orderBy("value")) + F.col("n_below")
    # Of the values in order, number k (from 0) is the first one that more than k rows reach.
    low, high = F.floor((F.col("n") - 1) / 2), F.ceil((F.col("n") - 1) / 2)
    middle = (counts.join(F.broadcast(below), "feature").withColumn("_upto", upto)
              .groupBy("feature", "n", "n_below").agg(F.min(F.when(F.col("_upto") > low, F.col("value"))).alias("v1"),
                                                      F.min(F.when(F.col("_upto") > high, F.col("value"))).alias("v2")))
    inside = (F.col("n_below") <= low) & F.col("v2").isNotNull()
    result = middle.select("feature", F.when(inside, (F.col("v1") + F.col("v2")) / 2).otherwise(
        F.raise_error(F.lit("the sketch's bounds miss the median"))).alias("median"))
    return (_feature_frame(clean.sparkSession, columns).join(result, "feature", "left")
            .orderBy("_ord").select("feature", "median"))


def fill_and_standardize(clean: DataFrame, medians: dict[str, float | None],
                         stats: dict[str, tuple[float, float]] | None = None,
                         columns: list[str] = AUDIO_COLUMNS) -> tuple[DataFrame, dict]:
    """Median-fill each audio column, then z-score it into one ``audio`` array.

    ``stats`` maps a column to ``(mean, population sd)``; when absent they are
    fitted on the filled columns in one global aggregate (22 numbers). A zero
    deviation is taken as 1. Passing saved medians and stats scores new rows
    with the fitted scaler.
    """
    filled = clean.select("row_idx", *[
        F.coalesce(F.when(~F.isnan(F.col(c)), F.col(c)), F.lit(medians.get(c)).cast("double")).alias(c)
        for c in columns])
    if stats is None:
        aggs = []
        for c in columns:
            aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__sd")]
        row = filled.agg(*aggs).first()
        stats = {}
        for c in columns:
            mean, sd = row[f"{c}__mean"], row[f"{c}__sd"]
            stats[c] = (mean if mean is not None else 0.0, sd if sd else 1.0)
    z = [((F.col(c) - F.lit(stats[c][0])) / F.lit(stats[c][1])).alias(c) for c in columns]
    return filled.select("row_idx", F.array(*z).alias("audio")), stats
