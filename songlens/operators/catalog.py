"""From the raw catalog export to the clean English catalog.

The raw export has one row per track per playlist. Cleaning keeps English rows
with lyrics, cleans the lyrics, drops rows whose cleaned text is shorter than 60
characters and numbers the kept rows with a stable ``row_idx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songlens.config import CATALOG_COLUMNS
from songlens.functions.text import clean_lyrics, unicode_trim

MIN_CLEAN_CHARS = 60


def language_filter(raw: DataFrame) -> DataFrame:
    """Rows whose language, lower-cased but not trimmed, is 'en' and whose lyrics exist."""
    return raw.filter((F.lower(F.col("language")) == F.lit("en")) & F.col("lyrics").isNotNull())


def parse_popularity(col) -> F.Column:
    """Popularity text to a double: trimmed, parsed; empty, unparsable or NaN give null."""
    value = unicode_trim(col).try_cast("double")
    return F.when(F.isnan(value), F.lit(None).cast("double")).otherwise(value)


def cleaned_lyrics_table(raw: DataFrame, stop_words: list[str]) -> DataFrame:
    """One row per distinct non-null raw lyric text with its cleaned form."""
    return (raw.select("lyrics").where(F.col("lyrics").isNotNull()).distinct()
            .select("lyrics", clean_lyrics(F.col("lyrics"), stop_words).alias("lyrics_clean")))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin repartition when the input has fewer partitions than the cluster has cores.

    A large catalog arrives in many file splits and is left alone; a catalog
    in one or two splits would otherwise run CPU-heavy per-row work in a
    handful of tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def clean_rows(raw: DataFrame, stop_words: list[str]) -> DataFrame:
    """English rows with cleaned lyrics, short ones included (no row number yet).

    The language filter runs before the regex chain, so only English rows are
    cleaned. Save the rows before :func:`long_enough` looks at the cleaned text:
    in one plan, Spark would clean it once for the filter and again for the result.
    """
    return spread(language_filter(raw)).withColumn("lyrics_clean", clean_lyrics(F.col("lyrics"), stop_words))


def long_enough(cleaned: DataFrame) -> DataFrame:
    """Rows whose cleaned lyrics have at least 60 characters."""
    return cleaned.filter(F.length("lyrics_clean") >= MIN_CLEAN_CHARS)


def sort_and_tag(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """Globally sort and tag each row with its partition and position in it.

    The sort is a range-partitioned shuffle, so it scales with the cluster. The
    tags let :func:`attach_row_index` number rows 0, 1, 2, ... without a
    single-partition window: positions are offset by the row counts of the
    earlier partitions. Ascending order puts nulls first, compares text by code
    point (UTF-8 bytes) and puts NaN above every number.
    """
    ordered = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    part = F.spark_partition_id().cast("long")
    return (ordered
            .withColumn("_part", part)
            .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(part, 33)))


def attach_row_index(tagged: DataFrame) -> DataFrame:
    """Turn (_part, _pos) tags of a materialized sorted table into a dense row_idx.

    ``tagged`` must be materialized (written or checkpointed) so both passes see
    the same rows. The offsets table has one row per partition, a size bounded
    by the partition count, so it is safe to broadcast.
    """
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    return (tagged.join(F.broadcast(offsets.select("_part", "_off")), "_part")
            .withColumn("row_idx", (F.col("_off") + F.col("_pos")).cast("long"))
            .drop("_part", "_pos", "_off"))


def finalize_clean_catalog(indexed: DataFrame) -> DataFrame:
    """Parse popularity and fix the clean catalog's column order."""
    cols = [parse_popularity(F.col(c)).alias(c) if c == "track_popularity" else F.col(c)
            for c in CATALOG_COLUMNS]
    return indexed.select(*cols, "lyrics_clean", "row_idx")


def global_positions(df: DataFrame, order_cols: list, name: str = "pos") -> DataFrame:
    """Number rows 0, 1, 2, ... in a total order without a single-partition window.

    The sorted, tagged rows are checkpointed (to the session's checkpoint
    folder) so the count pass and the numbering pass see the same partitions.
    """
    ordered = df.orderBy(*order_cols)
    part = F.spark_partition_id().cast("long")
    tagged = (ordered.withColumn("_part", part)
              .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(part, 33))
              .checkpoint(eager=True))
    return attach_row_index(tagged).withColumnRenamed("row_idx", name)
