"""Readers for the landed input tables (Parquet, one folder per table name)."""

from __future__ import annotations

import functools
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from flowcheck.session import METHOD_LIMIT, SCAN_BYTES

TABLE_NAMES = (
    "pipeline_sources",
    "deliveries",
    "throughput_raw",
    "retrievals",
    "count_history",
    "workbook_cells",
    "source_pages",
    "geo_layers",
)


# Row keys of the large landed tables; used to spread a scan that arrives in too few splits.
SPREAD_KEYS = {
    "throughput_raw": ("delivery_id", "line_number"),
    "workbook_cells": ("delivery_id", "sheet", "row", "col"),
}

# Largest number of deliveries whose per-file contract side is broadcast to the row scan.
BROADCAST_DELIVERIES = 200_000


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Hash-spread a scan that yields fewer splits than the cluster has cores.

    A landing folder of many files already scans in parallel and is left alone;
    a few large unsplittable files would otherwise run every per-row rule in a
    handful of tasks. Hashing on the row key keeps one hot delivery spread.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores * 2, *keys)


@dataclass
class Inputs:
    """Lazily read input tables of one landing folder.

    A DataFrame is created on first access and reused, so a job that touches a
    table several times builds one scan node per table.
    """

    spark: SparkSession
    base_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    _flags: dict[str, bool] = field(default_factory=dict, repr=False)
    _memo: dict[tuple, DataFrame] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        self.spark.conf.set(*METHOD_LIMIT)
        for key, value in SCAN_BYTES.items():
            self.spark.conf.set(key, value)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = read_table(self.spark, self.base_dir, name)
            if name in SPREAD_KEYS:
                df = spread(df, SPREAD_KEYS[name])
            self._cache[name] = df
        return self._cache[name]

    def small_deliveries(self) -> bool:
        """Whether the per-delivery side is small enough to broadcast (a counted bound)."""
        if "_small_deliveries" not in self._flags:
            self._flags["_small_deliveries"] = self.table("deliveries").count() <= BROADCAST_DELIVERIES
        return self._flags["_small_deliveries"]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.table(name)
        raise AttributeError(name)

    @classmethod
    def of(cls, spark: SparkSession, base_dir: str, **overrides: DataFrame) -> "Inputs":
        """Inputs from a folder, with some tables replaced by given DataFrames."""
        inputs = cls(spark, base_dir)
        inputs._cache.update(overrides)
        return inputs


def memoized(fn):
    """Build a job step once per ``Inputs``: later calls return the same DataFrame.

    Steps shared by several outputs (the annotated rows, the sheet tables) are then
    planned once, and ``persist`` on them is shared by every branch of the job.
    """

    @functools.wraps(fn)
    def wrapper(inputs: Inputs, *args, **kwargs):
        key = (fn.__module__, fn.__qualname__, args, tuple(sorted(kwargs.items())))
        if key not in inputs._memo:
            inputs._memo[key] = fn(inputs, *args, **kwargs)
        return inputs._memo[key]

    def built(inputs: Inputs, *args) -> DataFrame | None:
        """What an earlier call returned; None if this job has not made one."""
        return inputs._memo.get((fn.__module__, fn.__qualname__, args, ()))

    wrapper.built = built
    return wrapper
