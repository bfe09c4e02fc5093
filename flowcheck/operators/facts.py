"""Current fact tables merged from many deliveries, and the views built on them.

A merge keeps, per natural key, the row of the latest delivery (latest
retrieval time, ties to the larger delivery id, then the larger line number).
It is an aggregate with ``max_by`` on that ordering, so applying the same
deliveries in any order or split into several runs gives the same table, and a
key that a later delivery lacks keeps its older values.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcheck.operators import publish
from flowcheck.operators.lineage import dense_positions
from flowcheck.session import AS_OF
from flowcheck.sources.commits import commit, current
from flowcheck.sources.tables import Inputs

FLOW_KEY = ("pipeline_id", "date", "key_point_standard", "product", "trade_type_standard")
FLOW_FACT_COLUMNS = FLOW_KEY + ("throughput_m3_d", "throughput_barrels_d", "delivery_id")
FLOW_ORDER = ("retrieved_at", "delivery_id", "line_number")
EXPORT_COLUMNS = (
    "date", "pipeline_id", "key_point_standard", "product", "trade_type_standard", "throughput_m3_d", "throughput_barrels_d",
)
CAPACITY_KEY = ("pipeline_id", "date", "capacity_basis_standard")
CAPACITY_FACT_COLUMNS = CAPACITY_KEY + (
    "capacity_scope", "total_throughput_m3_d", "committed_volume_m3_d", "uncommitted_volume_m3_d",
    "available_capacity_m3_d", "reported_available_capacity_utilization", "delivery_id",
)
CAPACITY_ORDER = ("retrieved_at", "delivery_id", "capacity_basis_original")


def merge_latest(rows: DataFrame, key: tuple[str, ...], values: tuple[str, ...], order: tuple[str, ...]) -> DataFrame:
    """One row per key (NULL equals NULL) taken from the greatest ``order``.

    Partial aggregation reduces each key map-side, so a hot key costs one small
    combine per task rather than a skewed partition.
    """
    payload = F.struct(*[F.col(c) for c in values])
    winner = F.max_by(payload, F.struct(*[F.col(c) for c in order]))
    return rows.groupBy(*key).agg(winner.alias("w")).select(*key, *[F.col(f"w.{c}").alias(c) for c in values])


def flow_fact_rows(flow: DataFrame) -> DataFrame:
    """Flow rows (with retrieved_at and line_number) merged to one row per natural key."""
    values = ("throughput_m3_d", "throughput_barrels_d", "delivery_id")
    return merge_latest(flow, FLOW_KEY, values, FLOW_ORDER).select(*FLOW_FACT_COLUMNS)


def capacity_fact_rows(capacity: DataFrame) -> DataFrame:
    values = CAPACITY_FACT_COLUMNS[3:]
    return merge_latest(
        capacity, CAPACITY_KEY, values, CAPACITY_ORDER,
    ).select(*CAPACITY_FACT_COLUMNS)


def merge_into(incoming: DataFrame, table: str, key: tuple[str, ...], order: tuple[str, ...]) -> None:
    """Merge rows into the table at ``table`` by key; both carry the ordering columns.

    The merged table appears as a whole. Merging the same rows again changes nothing.
    """
    existing = current(incoming.sparkSession, table)
    rows = incoming if existing is None else existing.unionByName(incoming)
    commit(merge_latest(rows, key, tuple(c for c in incoming.columns if c not in key), order), table)


def merge_flow(flow: DataFrame, table: str) -> None:
    """Merge flow rows of any deliveries into a table of current flow facts."""
    merge_into(flow.select(*FLOW_FACT_COLUMNS, "retrieved_at", "line_number"), table, FLOW_KEY, FLOW_ORDER)


def merge_capacity(capacity: DataFrame, table: str) -> None:
    """Merge capacity rows of any deliveries into a table of current capacity facts."""
    merge_into(capacity.select(*CAPACITY_FACT_COLUMNS, "retrieved_at", "capacity_basis_original"), table, CAPACITY_KEY, CAPACITY_ORDER)


def export_flow(facts: DataFrame, table: str) -> None:
    """Write current flow facts as CSV: newest month first, then by pipeline and key point, NULLs first.

    The part files, each with a header row, follow one another in that order. Text keeps its outer
    spaces and NULL is an empty field. The new export replaces the one before as a whole.
    """
    order = [F.col("date").desc_nulls_first(), F.col("pipeline_id").asc_nulls_first(), F.col("key_point_standard").asc_nulls_first()]
    commit(
        facts.select(*EXPORT_COLUMNS).orderBy(*order), table, form="csv",
        header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
    )


def upsert_flow_facts(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    return flow_fact_rows(publish.flow_rows(publish.typed_once(inputs, as_of)))


def upsert_capacity_facts(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    return capacity_fact_rows(publish.capacity_rows(publish.typed_accepted(inputs, as_of)))


def flow_export_sorted(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    """Current flow facts in export order with their 1-based position in the written file."""
    facts = upsert_flow_facts(inputs, as_of)
    keyed = facts.withColumn("_d", -F.datediff(F.col("date"), F.lit("1970-01-01").cast("date")))
    # Sort keys with NULLs first: the negated date sorts newest first.
    keyed = keyed.withColumn("_d", F.coalesce(F.col("_d"), F.lit(-(2**31)))).withColumn(
        "_p", F.coalesce(F.col("pipeline_id"), F.lit(""))).withColumn("_pn", F.col("pipeline_id").isNotNull()
    ).withColumn("_kn", F.col("key_point_standard").isNotNull()).withColumn("_k", F.coalesce(F.col("key_point_standard"), F.lit("")))
    positioned = dense_positions(keyed, ["_d", "_pn", "_p"], ["_kn", "_k"])
    return positioned.select(
        F.col("position").cast("bigint").alias("position"), *EXPORT_COLUMNS
    )


def utilization_rolling_12m(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    """Trailing twelve calendar months of reported utilization per pipeline and basis.

    The window is one pipeline-basis series (one row per month), a range frame
    over a month index so missing months simply contribute nothing.
    """
    facts = upsert_capacity_facts(inputs, as_of)
    idx = F.year("date") * 12 + F.month("date")
    w = Window.partitionBy("pipeline_id", "capacity_basis_standard").orderBy("_m").rangeBetween(-11, 0)
    u = F.col("reported_available_capacity_utilization")
    return facts.withColumn("_m", idx).select(
        "pipeline_id", "capacity_basis_standard", "date",
        F.avg(u).over(w).alias("utilization_12m"),
        F.count(u).over(w).cast("int").alias("months_used"),
    )


def snapshot_revisions(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    """Flow values added, removed or revised between consecutive snapshots of a source."""
    typed = publish.typed_accepted(inputs, as_of)
    flow = publish.flow_rows(typed)
    key = ("date", "key_point_standard", "product", "trade_type_standard")
    last = flow.groupBy("delivery_id", *key).agg(
        F.max_by(F.col("throughput_m3_d"), F.col("line_number")).alias("v")
    )
    from flowcheck.operators.throughput import delivery_status

    good = delivery_status(inputs).where(F.size("batch_issues") == 0).select("delivery_id", "source_name", "retrieved_at")
    w = Window.partitionBy("source_name").orderBy("retrieved_at", "delivery_id")
    pairs = good.withColumn("previous_delivery_id", F.lag("delivery_id").over(w)).where(
        F.col("previous_delivery_id").isNotNull()
    ).select("source_name", "delivery_id", "previous_delivery_id")
    new = last.join(pairs, "delivery_id").select(
        "source_name", "delivery_id", "previous_delivery_id", *key, F.col("v").alias("new")
    )
    old = last.withColumnRenamed("delivery_id", "previous_delivery_id").join(pairs, "previous_delivery_id").select(
        F.col("source_name").alias("o_source_name"), F.col("delivery_id").alias("o_delivery_id"),
        F.col("previous_delivery_id").alias("o_previous_delivery_id"),
        *[F.col(k).alias(f"o_{k}") for k in key], F.col("v").alias("old"),
    )
    cond = (
        (F.col("delivery_id") == F.col("o_delivery_id")) & (F.col("source_name") == F.col("o_source_name"))
        & (F.col("previous_delivery_id") == F.col("o_previous_delivery_id"))
    )
    for k in key:
        cond = cond & F.col(k).eqNullSafe(F.col(f"o_{k}"))
    j = new.join(old, cond, "full_outer")
    change = (
        F.when(F.col("o_delivery_id").isNull(), F.lit("added"))
        .when(F.col("delivery_id").isNull(), F.lit("removed"))
        .when(~F.col("new").eqNullSafe(F.col("old")), F.lit("changed"))
    )
    return j.select(
        F.coalesce(F.col("source_name"), F.col("o_source_name")).alias("source_name"),
        F.coalesce(F.col("delivery_id"), F.col("o_delivery_id")).alias("delivery_id"),
        F.coalesce(F.col("previous_delivery_id"), F.col("o_previous_delivery_id")).alias("previous_delivery_id"),
        *[F.when(F.col("delivery_id").isNull(), F.col(f"o_{k}")).otherwise(F.col(k)).alias(k) for k in key],
        change.alias("change"),
        F.col("old").alias("old_throughput_m3_d"),
        F.col("new").alias("new_throughput_m3_d"),
    ).where(F.col("change").isNotNull())
