"""Published throughput tables: flow observations and scope-aware capacity.

Flow and capacity are separate facts. Key-point feeds (mainline, border) publish
capacity per key point; system feeds publish one system row per month whose
total is the sum of the point flows, and system capacity is never assigned to a
key point.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcheck.functions.numbers import safe_ratio, thousand_m3_to_barrels, thousand_m3_to_m3
from flowcheck.functions.text import (
    capacity_basis_standard,
    clean_variance_reason,
    cleaned,
    key_point_standard,
    normalized,
    product_token,
    titled,
    trade_type_standard,
)
from flowcheck.operators import throughput as tp
from flowcheck.session import AS_OF, reuse
from flowcheck.sources.tables import Inputs, memoized

FLOW_COLUMNS = (
    "delivery_id", "date", "pipeline_id", "key_point_standard", "trade_type_standard", "pipeline_name",
    "key_point_original", "trade_type_original", "product", "direction_of_flow", "latitude", "longitude",
    "throughput_m3_d", "throughput_barrels_d", "date_transformed",
)
CAPACITY_COLUMNS = (
    "delivery_id", "date", "pipeline_id", "capacity_basis_standard", "pipeline_name", "capacity_basis_original",
    "capacity_scope", "total_throughput_m3_d", "total_throughput_barrels_d", "committed_volume_m3_d",
    "committed_volume_barrels_d", "uncommitted_volume_m3_d", "uncommitted_volume_barrels_d",
    "available_capacity_m3_d", "available_capacity_barrels_d", "reported_available_capacity_utilization",
    "reason_for_variance", "date_transformed",
)


def run_time() -> _dt.datetime:
    """One UTC transform time for a whole run, taken once on the driver."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def _stamp(ts: _dt.datetime | None) -> Column:
    return F.lit(ts or run_time()).cast("timestamp")


def typed_once(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    """Accepted rows of non-fatal deliveries, typed, with their contract columns."""
    return tp.typed_rows(tp.accepted_rows(tp.checked_rows(inputs, as_of)))


@memoized
def typed_accepted(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    """The same rows, kept for jobs that read them several times."""
    return reuse(typed_once(inputs, as_of))


# ---------------------------------------------------------------------------
# Flow
# ---------------------------------------------------------------------------

def flow_keep(style: Column, key_point: Column, product: Column, throughput: Column) -> Column:
    """Point observations by feed style."""
    nkp = normalized(key_point)
    nprod = normalized(product)
    return (
        F.when(style == "mainline", (nkp != "system") & throughput.isNotNull())
        .when(style == "border", ~nprod.isin("", "total"))
        .when(style == "system", nkp != "system")
        .otherwise(F.lit(False))
    )


def flow_rows(typed: DataFrame, transformed_at: _dt.datetime | None = None) -> DataFrame:
    """Standardised flow rows; keeps line_number, source_name and retrieved_at for merges."""
    kp = cleaned(F.col("key_point"))
    trade = cleaned(F.col("trade_type"))
    rows = typed.where(flow_keep(F.col("style"), F.col("key_point"), F.col("product"), F.col("throughput")))
    return rows.select(
        "delivery_id",
        "date",
        "pipeline_id",
        key_point_standard(kp, F.col("boundary_key_point"), F.col("boundary_slug")).alias("key_point_standard"),
        trade_type_standard(trade).alias("trade_type_standard"),
        titled(cleaned(F.col("pipeline"))).alias("pipeline_name"),
        kp.alias("key_point_original"),
        trade.alias("trade_type_original"),
        product_token(cleaned(F.col("product"))).alias("product"),
        cleaned(F.col("direction_of_flow")).alias("direction_of_flow"),
        "latitude",
        "longitude",
        thousand_m3_to_m3(F.col("throughput")).alias("throughput_m3_d"),
        thousand_m3_to_barrels(F.col("throughput")).alias("throughput_barrels_d"),
        _stamp(transformed_at).alias("date_transformed"),
        "line_number", "source_name", "retrieved_at",
    )


def flow_table(inputs: Inputs, as_of: _dt.date = AS_OF, transformed_at: _dt.datetime | None = None) -> DataFrame:
    return flow_rows(typed_once(inputs, as_of), transformed_at).select(*FLOW_COLUMNS)


# ---------------------------------------------------------------------------
# Capacity
# ---------------------------------------------------------------------------

_DELIVERY_CONSTANTS = ("source_name", "style", "pipeline_id", "boundary_key_point", "boundary_slug", "retrieved_at")


def key_point_capacity_groups(typed: DataFrame) -> DataFrame:
    """Product rows per delivery, month, cleaned pipeline and key point (mainline and border feeds).

    Throughput sums to 0 when every value is NULL; available capacity and reason
    come from the group's first row by line number, even when NULL
    (``min_by`` keeps NULL values). Partial aggregation runs map-side.
    """
    kp = cleaned(F.col("key_point"))
    prod = cleaned(F.col("product"))
    border = (F.col("style") == "border") & (prod != "total")
    mainline = (
        (F.col("style") == "mainline") & (prod != "total") & (kp == F.col("capacity_key_point"))
        & F.col("available_capacity").isNotNull() & F.col("throughput").isNotNull()
    )
    first = F.min_by(
        F.struct(
            F.col("available_capacity").alias("available_capacity"),
            F.col("reason_for_variance").alias("reason"),
        ),
        F.col("line_number"),
    )
    return (
        typed.where(F.coalesce(border | mainline, F.lit(False)))
        .groupBy("delivery_id", "date", cleaned(F.col("pipeline")).alias("pipeline"), kp.alias("key_point"), *_DELIVERY_CONSTANTS)
        .agg(
            F.coalesce(F.sum("throughput"), F.lit(0.0)).alias("total_throughput"),
            first.alias("first"),
            F.min("line_number").alias("source_row"),
            F.count(F.lit(1)).alias("rows"),
        )
        .select(
            "delivery_id", "date", "key_point", "total_throughput",
            F.col("first.available_capacity").alias("available_capacity"),
            F.col("first.reason").alias("reason"),
            "rows", "pipeline", "source_row", *_DELIVERY_CONSTANTS,
        )
    )


def capacity_by_key_point(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    return key_point_capacity_groups(typed_once(inputs, as_of)).select(
        "delivery_id", "date", "key_point", "total_throughput", "available_capacity", "reason", "rows"
    )


def border_total_rows(typed: DataFrame) -> DataFrame:
    """'total' helper rows of border feeds, carrying the committed/uncommitted split."""
    kp = cleaned(F.col("key_point"))
    return typed.where((F.col("style") == "border") & (cleaned(F.col("product")) == "total")).select(
        "delivery_id", "date", kp.alias("key_point"), "committed_volumes", "uncommitted_volumes"
    )


def system_point_totals(typed: DataFrame) -> DataFrame:
    """Sum of point throughput per delivery and month for system feeds."""
    return (
        typed.where((F.col("style") == "system") & (normalized(F.col("key_point")) != "system"))
        .groupBy("delivery_id", "date")
        .agg(F.sum("throughput").alias("total_throughput"), F.count(F.lit(1)).alias("point_rows"))
    )


def system_total_flow(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    return system_point_totals(typed_once(inputs, as_of))


def system_rows(typed: DataFrame) -> DataFrame:
    return typed.where((F.col("style") == "system") & (normalized(F.col("key_point")) == "system")).select(
        "delivery_id", "date", "committed_volumes", "uncommitted_volumes", "available_capacity",
        F.col("reason_for_variance").alias("reason"), "pipeline", F.col("line_number").alias("source_row"), *_DELIVERY_CONSTANTS,
    )


def join_violations(typed: DataFrame) -> DataFrame:
    """Join keys repeated on either side of the two one-to-one capacity joins."""
    def repeats(df: DataFrame, join: str, side: str, key_point: Column) -> DataFrame:
        return (
            df.groupBy("delivery_id", "date", key_point.alias("key_point"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select("delivery_id", F.lit(join).alias("join"), F.lit(side).alias("side"), "date", "key_point", "occurrences")
        )

    groups = key_point_capacity_groups(typed).where(F.col("style") == "border")
    none = F.lit(None).cast("string")
    return (
        repeats(groups, "border_total", "left", F.col("key_point"))
        .unionByName(repeats(border_total_rows(typed), "border_total", "right", F.col("key_point")))
        .unionByName(repeats(system_point_totals(typed), "system", "left", none))
        .unionByName(repeats(system_rows(typed), "system", "right", none))
    )


def capacity_join_violations(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    return join_violations(typed_accepted(inputs, as_of))


def one_per_key(df: DataFrame, keys: list[str], join: str) -> DataFrame:
    """The rows of one side of a join; the job fails where a key repeats, before anything is published."""
    told = F.concat(F.lit(f"{join} join key repeats: "), F.to_json(F.struct(*keys)))
    row = F.any_value(F.struct(*[c for c in df.columns if c not in keys]))
    checked = F.when(F.count(F.lit(1)) == 1, row).otherwise(F.raise_error(told))
    return df.groupBy(*keys).agg(checked.alias("_row")).select(*keys, "_row.*")


def _capacity_measures(total: Column, committed: Column, uncommitted: Column, available: Column) -> list[Column]:
    total_m3 = thousand_m3_to_m3(total)
    available_m3 = thousand_m3_to_m3(available)
    return [
        total_m3.alias("total_throughput_m3_d"),
        thousand_m3_to_barrels(total).alias("total_throughput_barrels_d"),
        thousand_m3_to_m3(committed).alias("committed_volume_m3_d"),
        thousand_m3_to_barrels(committed).alias("committed_volume_barrels_d"),
        thousand_m3_to_m3(uncommitted).alias("uncommitted_volume_m3_d"),
        thousand_m3_to_barrels(uncommitted).alias("uncommitted_volume_barrels_d"),
        available_m3.alias("available_capacity_m3_d"),
        thousand_m3_to_barrels(available).alias("available_capacity_barrels_d"),
        safe_ratio(total_m3, available_m3).alias("reported_available_capacity_utilization"),
    ]


def capacity_rows(typed: DataFrame, transformed_at: _dt.datetime | None = None) -> DataFrame:
    """Capacity per key point (mainline, border) or per system, with a fixed column order.

    Border feeds take committed/uncommitted from the month's 'total' row at the
    same key point (NULL when none); mainline has no split and publishes no reason. System feeds join the
    point-flow total to the system row (inner join: a month missing either side
    is not published). ``source_row`` is the line whose available capacity was taken.
    A repeated join key would publish a month twice, so it fails the job; ``join_violations`` lists them.
    """
    stamp = _stamp(transformed_at)
    groups = key_point_capacity_groups(typed)
    totals = one_per_key(border_total_rows(typed), ["delivery_id", "date", "key_point"], "border_total")
    kp_side = groups.join(totals, ["delivery_id", "date", "key_point"], "left")
    border = F.col("style") == "border"
    key_point_capacity = kp_side.select(
        "delivery_id", "date", "pipeline_id",
        capacity_basis_standard(F.col("key_point"), F.col("boundary_key_point"), F.col("boundary_slug")).alias("capacity_basis_standard"),
        titled(cleaned(F.col("pipeline"))).alias("pipeline_name"),
        F.col("key_point").alias("capacity_basis_original"),
        F.lit("key_point").alias("capacity_scope"),
        *_capacity_measures(
            F.col("total_throughput"),
            F.when(border, F.col("committed_volumes")),
            F.when(border, F.col("uncommitted_volumes")),
            F.col("available_capacity"),
        ),
        F.when(border, clean_variance_reason(F.col("reason"))).alias("reason_for_variance"),
        stamp.alias("date_transformed"),
        "retrieved_at", "source_name", "source_row",
    )
    system_sides = one_per_key(system_rows(typed), ["delivery_id", "date"], "system")
    system = system_point_totals(typed).join(system_sides, ["delivery_id", "date"], "inner")
    system_capacity = system.select(
        "delivery_id", "date", "pipeline_id",
        F.lit("system").alias("capacity_basis_standard"),
        titled(cleaned(F.col("pipeline"))).alias("pipeline_name"),
        F.lit("system").alias("capacity_basis_original"),
        F.lit("system").alias("capacity_scope"),
        *_capacity_measures(
            F.col("total_throughput"), F.col("committed_volumes"), F.col("uncommitted_volumes"), F.col("available_capacity")
        ),
        clean_variance_reason(F.col("reason")).alias("reason_for_variance"),
        stamp.alias("date_transformed"),
        "retrieved_at", "source_name", "source_row",
    )
    return key_point_capacity.unionByName(system_capacity)


def capacity_table(inputs: Inputs, as_of: _dt.date = AS_OF, transformed_at: _dt.datetime | None = None) -> DataFrame:
    return capacity_rows(typed_accepted(inputs, as_of), transformed_at).select(*CAPACITY_COLUMNS)


def volume_split_check(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    """Committed plus uncommitted against total throughput, for rows reporting all three."""
    cap = capacity_table(inputs, as_of)
    split = F.col("committed_volume_m3_d") + F.col("uncommitted_volume_m3_d")
    return cap.where(
        F.col("total_throughput_m3_d").isNotNull() & F.col("committed_volume_m3_d").isNotNull()
        & F.col("uncommitted_volume_m3_d").isNotNull()
    ).select(
        "delivery_id", "date", "pipeline_id", "capacity_basis_standard", "total_throughput_m3_d",
        split.alias("split_m3_d"),
        (split - F.col("total_throughput_m3_d")).alias("difference_m3_d"),
        safe_ratio(split, F.col("total_throughput_m3_d")).alias("ratio"),
    )


def flow_capacity_consistency(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    """System capacity totals against the sum of the published flow of the same delivery and month."""
    typed = typed_accepted(inputs, as_of)
    cap = capacity_rows(typed).where(F.col("capacity_scope") == "system")
    flow = flow_rows(typed).groupBy("delivery_id", "date").agg(F.sum("throughput_m3_d").alias("flow_total_m3_d"))
    joined = cap.join(flow, ["delivery_id", "date"], "left")
    a, b = F.col("total_throughput_m3_d"), F.col("flow_total_m3_d")
    consistent = F.coalesce(F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
    return joined.select(
        "delivery_id", "date", a.alias("capacity_total_m3_d"), b.alias("flow_total_m3_d"), consistent.alias("consistent")
    )
