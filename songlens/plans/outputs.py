"""Saving job outputs: result tables as Parquet, reports as headed CSV.

Outputs go under the feature store's folder (``<store>/outputs/<name>``). Each
save replaces the output of that name; what was read from the version before
stays good. Callers may pass any other folder, which must not exist yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from songlens.plans.store import FeatureStore
from songlens.sources.csv_io import write_table_csv
from songlens.sources.versions import Versions


def outputs(store: FeatureStore, name: str) -> Versions:
    return Versions(store.spark, f"{store.location}/outputs/{name}")


def save_table(store: FeatureStore, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as the new version of a Parquet table and return the table read back."""
    if path:
        df.write.mode("errorifexists").parquet(path)
    else:
        path = outputs(store, name).publish(df.write.parquet)
    return store.spark.read.parquet(path)


def save_csv(store: FeatureStore, df: DataFrame, name: str) -> str:
    """Write ``df`` as the new version of a headed CSV export and return its path."""
    return outputs(store, f"{name}_csv").publish(lambda path: write_table_csv(df, path))


def save_report(store: FeatureStore, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as headed CSV and return the rows that were written (kept as Parquet too)."""
    kept = save_table(store, df, name)
    if path:
        write_table_csv(kept, path)
    else:
        save_csv(store, kept, name)
    return kept
