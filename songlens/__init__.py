"""songlens: content-based music recommendation and offline evaluation on Spark.

The package turns a raw track catalog (one row per track per playlist, with lyrics
and audio measurements) into a clean catalog and per-row feature tables, answers
whole tables of seed-track or free-text requests with exact similarity search,
blended scoring and diversity-constrained top-K selection, runs a per-request
model tournament, and evaluates the models offline with ranking metrics,
baselines and ablations.

Layout:
    sources/    table readers with declared schemas, CSV import and export
    functions/  column expressions: text cleaning, keys, vector arithmetic
    operators/  DataFrame-in, DataFrame-out building blocks
    plans/      end-to-end jobs composed from operators, and the feature store
    streaming/  Structured Streaming jobs for requests and feedback
"""

__version__ = "0.1.0"
