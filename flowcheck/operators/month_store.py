"""Flow facts stored by month: a refresh rewrites only the months that it changes.

A month is stored as numbered versions. The months that a refresh changes are written first, as one
write in order of month, so that reading a month skips the rest. Then a new list of all versions is
written, and readers take the newest complete list: all months of a refresh switch at once, and a
refresh that stops earlier changes nothing. Versions are never overwritten, so readers of older ones
are safe. ``superseded`` names the writes that no current month needs, for the store's owner to remove.

The list has one row per month and version and stays small whatever the months hold. Refreshes come
in order of retrieval, one at a time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcheck.operators import facts
from flowcheck.session import released, reuse
from flowcheck.sources.commits import commit, current, write_name

VERSIONS = "month date, version int, refresh date, facts bigint, added bigint, changed bigint, written string"
STORED = facts.FLOW_FACT_COLUMNS + ("retrieved_at", "line_number")
STORED_TYPES = (
    "pipeline_id string, date date, key_point_standard string, product string, trade_type_standard string, throughput_m3_d double, "
    "throughput_barrels_d double, delivery_id bigint, retrieved_at timestamp, line_number int, written string"
)
VALUE = "throughput_m3_d"


def version_rows(spark: SparkSession, store: str) -> list[tuple]:
    """The list of versions, one row per month and version."""
    listed = current(spark, f"{store}/versions")
    return [] if listed is None else sorted(tuple(row) for row in listed.collect())


def newest(versions: list[tuple]) -> dict[_dt.date, tuple]:
    return {row[0]: row for row in sorted(versions, key=lambda row: row[1])}


def read_months(spark: SparkSession, store: str, versions: list[tuple]) -> DataFrame | None:
    """The facts that some versions hold; None without any."""
    if not versions:
        return None
    rows = spark.read.schema(STORED_TYPES).parquet(*sorted({f"{store}/facts/{version[6]}" for version in versions}))
    wanted = spark.createDataFrame([(version[0], version[6]) for version in versions], "date date, written string")
    between = F.col("date").between(min(v[0] for v in versions), max(v[0] for v in versions))
    return rows.where(between).join(F.broadcast(wanted), ["date", "written"], "left_semi").select(*STORED)


def current_facts(spark: SparkSession, store: str) -> DataFrame | None:
    """The facts of every month's last version."""
    found = read_months(spark, store, list(newest(version_rows(spark, store)).values()))
    return None if found is None else found.select(*facts.FLOW_FACT_COLUMNS)


def superseded(spark: SparkSession, store: str) -> list[str]:
    """Folders of the writes that hold no current version."""
    versions = version_rows(spark, store)
    return [f"{store}/facts/{name}" for name in sorted({v[6] for v in versions} - {v[6] for v in newest(versions).values()})]


@released()
def refresh_months(flow: DataFrame, store: str, refresh: _dt.date) -> list[_dt.date]:
    """Merge flow rows into the store and return the months that got a new version.

    A month is rewritten only if a key is new there or its throughput differs from before.
    """
    spark, versions = flow.sparkSession, version_rows(flow.sparkSession, store)
    last = newest(versions)
    incoming = reuse(facts.merge_latest(flow, facts.FLOW_KEY, tuple(c for c in STORED if c not in facts.FLOW_KEY), facts.FLOW_ORDER))
    touched = [row[0] for row in incoming.select("date").distinct().collect()]  # one row per month at most
    stored = read_months(spark, store, [last[month] for month in touched if month in last])
    rows = incoming.withColumn("before", F.lit(None).cast(f"struct<{VALUE}:double>"))
    if stored is not None:
        rows = rows.unionByName(stored.withColumn("before", F.struct(VALUE)))
    values = F.struct(*[c for c in STORED if c not in facts.FLOW_KEY])
    merged = rows.groupBy(*facts.FLOW_KEY).agg(F.max_by(values, F.struct(*facts.FLOW_ORDER)).alias("now"), F.max("before").alias("before"))
    merged = reuse(merged.select(*facts.FLOW_KEY, "now.*", "before"))
    new = F.col("before").isNull()
    counts = merged.groupBy("date").agg(
        F.count(F.lit(1)), F.count_if(new), F.count_if(~new & ~F.col(VALUE).eqNullSafe(F.col(f"before.{VALUE}")))
    ).collect()
    name = write_name()
    made = [
        (month, last[month][1] + 1 if month in last else 1, refresh, n, added, changed, name)
        for month, n, added, changed in sorted(counts) if added or changed
    ]
    if made:
        months = spark.createDataFrame([(row[0],) for row in made], "date date")
        rewritten = merged.join(F.broadcast(months), "date", "left_semi").select(*STORED, F.lit(name).alias("written"))
        commit(rewritten.hint("rebalance", "date").sortWithinPartitions("date"), f"{store}/facts", name)
        commit(spark.createDataFrame(versions + made, VERSIONS).coalesce(1), f"{store}/versions")
    return [row[0] for row in made]


def refresh_by_month(flow: DataFrame, store: str) -> DataFrame:
    """Merge flow rows refresh by refresh, one for each calendar month of retrieval; returns every month's versions."""
    spark = flow.sparkSession
    dealt = flow.select(*STORED, F.trunc("retrieved_at", "month").alias("refresh"))
    landed = spark.read.parquet(commit(dealt, f"{store}/incoming", by=("refresh",)))
    for (refresh,) in sorted(landed.select("refresh").distinct().collect()):
        refresh_months(landed.where(F.col("refresh") == F.lit(refresh)), store, refresh)
    return month_versions(spark, store)


def month_versions(spark: SparkSession, store: str) -> DataFrame:
    """One row per month and version, the last of each month marked as current."""
    versions = version_rows(spark, store)
    last = newest(versions)
    return spark.createDataFrame([(*row[:6], last[row[0]] == row) for row in versions], VERSIONS.replace("written string", "is_current boolean"))
