"""Quality rules whose limits follow the texts of each language and source."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songlens.llm.tables import saved
from songlens.llm.text_arrays import NOT_SPACE, find_words, hash_windows, hash_words, mix, utf8_runs

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

# What is compared with the limits: a count, what it is counted over, and how many come at once at least.
MEASURES = {"symbols": ("n_symbols", "word_chars", 1), "dup_lines": ("n_dup_lines", "n_lines", 1),
            "repeats": ("n_repeat_words", "n_words", 16), "word_length": ("word_chars", "n_words", 1)}
REPEAT_WINDOW = 8


def _repeated_words(words: np.ndarray, text_of: np.ndarray, n: int) -> np.ndarray:
    """Words of each text inside windows that the text holds at least twice."""
    windows = hash_windows(words, REPEAT_WINDOW)
    within = np.flatnonzero(text_of[:len(windows)] == text_of[REPEAT_WINDOW - 1:]) if len(windows) else np.zeros(0, int)
    keys = mix(windows[within] + text_of[within].astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = within[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]] if len(keys) else within
    edges = np.zeros(len(words) + 1, np.int64)
    edges[again] += 1
    np.subtract.at(edges, again + REPEAT_WINDOW, 1)
    return np.bincount(text_of[np.cumsum(edges[:-1]) > 0], minlength=n)


def _lines(text: str) -> tuple[int, int]:
    """How many lines hold a word, and how many of them equal an earlier one."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines), len(lines) - len(set(lines))


def measure_text(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """Add a struct of whole-text counts: words, their characters, symbols, repeated lines and repeated words.

    Words end at ASCII white space. Repeated lines equal an earlier line and hold
    a word; repeated words lie in 8-word windows found at least twice. A null or
    empty text has zeros.
    """
    def measure(texts: pa.Array) -> pa.Array:
        columns: list[list] = [[] for _ in COUNTS]
        for data, offsets in utf8_runs(texts):
            n = len(offsets) - 1
            start, end, text_of = find_words(data, offsets, NOT_SPACE)
            heads = np.concatenate(([0], np.cumsum(NOT_SPACE[data] & ((data & 0xC0) != 0x80))))
            symbols = np.concatenate(([0], np.cumsum(SYMBOLS[data])))
            lines = np.array([_lines(data[a:b].tobytes().decode()) for a, b in zip(offsets[:-1], offsets[1:])])
            for column, values in zip(columns, (
                    np.bincount(text_of, minlength=n), np.diff(heads[offsets]), np.diff(symbols[offsets]), *lines.T,
                    _repeated_words(hash_words(data, start, end), text_of, n))):
                column.extend(values.tolist())
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], COUNTS)

    kind = ", ".join(f"{name} long" for name in COUNTS)
    return docs.withColumn(into, F.arrow_udf(measure, kind).asNondeterministic()(F.col(text)))


def _outline(row: Column) -> Column:
    """An array for each measure: the sketch's lower, middle and upper quantile, and the mean."""
    return F.struct(*[F.array(*[row[f"{name}_quantiles"][i] for i in range(3)], row[f"{name}_sum"] / row["n"]).alias(name) for name in MEASURES])


def _blend(own: Column, n: Column, wider: Column, weight: int) -> Column:
    """The outline of a group of ``n`` texts, drawn towards a wider group's as if ``weight`` texts came from there."""
    return F.struct(*[F.zip_with(own[name], wider[name], lambda a, b: (n * a + weight * b) / (n + weight)).alias(name) for name in MEASURES])


def adaptive_limits(measured: DataFrame, counts: str = "quality", tail: float = 0.1, weight: int = 100) -> DataFrame:
    """One row per ``lang`` and ``source`` with the lowest and highest usual rate of each measure.

    Each group has one quantile sketch per measure. The highest usual rate lies as
    far beyond the upper quantile (the share ``tail`` of texts is above it) as that
    lies beyond the median, and not under the mean; the lowest likewise. Sketches
    merge into those of languages and of all texts: a group's quantiles count by its
    texts, those of its language as ``weight`` texts more, at every size. Null
    languages and sources form groups of their own.
    """
    rates = {name: F.col(f"{counts}.{count}") / F.greatest(F.col(f"{counts}.{units}"), F.lit(1)) for name, (count, units, _) in MEASURES.items()}
    groups = measured.select("lang", "source", *[rate.alias(name) for name, rate in rates.items()]).groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(name, 800).alias(name) for name in MEASURES],
        *[F.sum(name).alias(f"{name}_sum") for name in MEASURES])
    groups = saved(groups, "quality-sketches")

    def outlines(rows: DataFrame, *keys: str) -> DataFrame:
        points = F.array(F.lit(tail), F.lit(0.5), F.lit(1 - tail))
        rows = rows.select(*keys, F.struct("n", *[f"{name}_sum" for name in MEASURES], *[
            F.kll_sketch_get_quantile_double(name, points).alias(f"{name}_quantiles") for name in MEASURES]).alias("row"))
        return rows.select(*keys, F.col("row.n").alias("n"), _outline(F.col("row")).alias("outline"))

    def merged(*keys: str) -> DataFrame:
        return groups.groupBy(*keys, *([] if keys else [F.lit(0).alias("every")])).agg(
            F.sum("n").alias("n"), *[F.kll_merge_agg_double(name).alias(name) for name in MEASURES],
            *[F.sum(f"{name}_sum").alias(f"{name}_sum") for name in MEASURES])

    every = outlines(merged()).first()
    overall = F.struct(*[F.array(*map(F.lit, every.outline[name] if every else [0.0] * 4)).alias(name) for name in MEASURES])
    languages = outlines(merged("lang"), "lang").select(F.col("lang").alias("of_lang"), _blend(F.col("outline"), F.col("n"), overall, weight).alias("wider"))
    own = outlines(groups, "lang", "source").join(languages, F.col("lang").eqNullSafe(F.col("of_lang"))) \
        .select("lang", "source", _blend(F.col("outline"), F.col("n"), F.col("wider"), weight).alias("outline"))
    limits = []
    for name in MEASURES:
        low, mid, high, mean = (F.col("outline")[name][i] for i in range(4))
        limits += [F.greatest(F.least(2 * low - mid, mean), F.lit(0)).alias(f"{name}_low"), F.greatest(2 * high - mid, mean).alias(f"{name}_high")]
    return own.select("lang", "source", F.struct(*limits).alias("limits"))


def _usual(counts: Column, limits: Column, errors: float = 3.0) -> Column:
    """Whether no count is further outside its limits than ``errors`` times what chance adds in so short a text."""
    within = F.lit(True)
    for name, (count, units, unit) in MEASURES.items():
        low, high = (counts[units] * limits[f"{name}_{end}"] for end in ("low", "high"))
        within &= (counts[count] <= high + errors * unit * F.sqrt(high / unit + 1)) & (counts[count] >= low - errors * unit * F.sqrt(low / unit + 1))
    return within


def judge_counts(measured: DataFrame, min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows with ``lang``, ``source`` and the ``quality`` of :func:`measure_text`.

    A text fails the base rule if it has fewer than ``min_words`` words or more than
    ``max_repeat_percent`` percent of repeated words. It is kept if it passes and its
    counts are usual among the texts of its language and source that pass; a count
    exactly on its limit is usual.
    """
    failed = (F.col("quality.n_words") < min_words) | (100 * F.col("quality.n_repeat_words") > max_repeat_percent * F.col("quality.n_words"))
    limits = saved(adaptive_limits(measured.where(~failed)), "quality-limits")
    names = [name for name in measured.columns if name not in ("base_failed", "kept")]
    rows = measured.select(F.struct(*names).alias("row"), failed.alias("base_failed"))
    judged = rows.join(limits, F.col("row.lang").eqNullSafe(F.col("lang")) & F.col("row.source").eqNullSafe(F.col("source")), "left")
    usual = F.coalesce(_usual(F.col("row.quality"), F.col("limits")), F.lit(False))
    return judged.select("row.*", "base_failed", (~F.col("base_failed") & usual).alias("kept"))


def judge_quality(docs: DataFrame, text: str = "text", **rules: int) -> DataFrame:
    """Add ``quality`` (counts), ``base_failed`` and ``kept`` to documents with ``lang`` and ``source``.

    The rules are those of :func:`judge_counts`. Every row is judged, repeated rows
    alike; an empty table gives an empty result. Texts are measured twice, once for
    the limits, as that takes less than writing them; to measure once, save what
    :func:`measure_text` returns without the texts and judge that.
    """
    return judge_counts(measure_text(docs, text), **rules)
