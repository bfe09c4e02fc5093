"""Cross-source reports: validation summaries, the fatal gate, delivery extras,
source health and the audits built on the published facts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcheck.functions.dates import months_between_starts
from flowcheck.functions.text import cleaned
from flowcheck.operators import facts, publish
from flowcheck.operators import throughput as tp
from flowcheck.operators import workbooks as wb
from flowcheck.session import AS_OF, reuse
from flowcheck.sources.tables import Inputs, memoized

SUMMARY_COLUMNS = (
    "delivery_id", "source_name", "file_kind", "total_rows", "passed_rows", "rejected_rows", "warned_rows", "fatal",
    "issue_counts",
)


@memoized
def all_reports(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    """One report row per delivery of any kind, with the alphabetically first fatal rule."""
    t = tp.throughput_report(inputs, as_of).select(
        "delivery_id", "source_name", F.lit("throughput_csv").alias("file_kind"), "total_rows", "passed_rows",
        "rejected_rows", "warned_rows", "fatal", "issue_counts",
        F.array_min(F.transform("batch_issues", lambda i: i["rule"])).alias("first_rule"),
    )

    def book(r: DataFrame) -> DataFrame:
        return r.select(
            *SUMMARY_COLUMNS, F.array_min(F.transform("batch_errors", lambda i: i["rule"])).alias("first_rule"),
        )

    return t.unionByName(book(wb.production_report(inputs, as_of))).unionByName(book(wb.rail_report(inputs)))


def validation_summary(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    return all_reports(inputs, as_of).select(*SUMMARY_COLUMNS)


def fatal_gate(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    return all_reports(inputs, as_of).select(
        "delivery_id", "file_kind", "fatal", F.when(F.col("fatal"), F.col("first_rule")).alias("first_rule")
    )


def smallest_k(df: DataFrame, group: list[str], value: str, k: int, buckets: int = 64) -> DataFrame:
    """The ``k`` smallest values per group, ascending, as an array.

    A group may be huge (one delivery can hold a third of all rows), so values are
    first spread over ``buckets`` salted sub-groups, each keeps its own k smallest,
    and only those candidates (at most k x buckets per group) meet in the final
    aggregate. The result is exact.
    """
    salt = F.pmod(F.xxhash64(F.col(value)), F.lit(buckets))
    w = Window.partitionBy(*group, "_salt").orderBy(value)
    candidates = df.withColumn("_salt", salt).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    return candidates.groupBy(*group).agg(
        F.slice(F.array_sort(F.collect_list(value)), 1, k).alias("smallest")
    )


def delivery_report_extras(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    """Accepted date range, accepted throughput and the first rejected lines per sound delivery."""
    status = tp.delivery_status(inputs)
    annotated = tp.row_outcomes(inputs, as_of)
    rejected = F.size("issues") > 0
    per = annotated.groupBy("delivery_id").agg(
        F.min("accepted_date").alias("min_date"),
        F.max("accepted_date").alias("max_date"),
        F.sum("accepted_throughput").alias("accepted_throughput"),
        F.count_if(rejected).cast("bigint").alias("rejected_rows"),
    )
    sample = smallest_k(annotated.where(rejected), ["delivery_id"], "line_number", 5)
    sound = status.where(F.size("batch_issues") == 0).select("delivery_id")
    return sound.join(per, "delivery_id", "left").join(sample, "delivery_id", "left").select(
        "delivery_id", "min_date", "max_date", "accepted_throughput",
        F.coalesce(F.col("rejected_rows"), F.lit(0).cast("bigint")).alias("rejected_rows"),
        F.coalesce(F.col("smallest"), F.array().cast("array<int>")).alias("failed_sample"),
    )


def source_health(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    """Per source: deliveries, fatal ones, rejection share and how far the latest good data lags."""
    reports = all_reports(inputs, as_of).join(
        inputs.deliveries.select("delivery_id", "retrieved_at"), "delivery_id", "left"
    )
    extras = delivery_report_extras(inputs, as_of).select("delivery_id", F.col("max_date").alias("t_month"))
    months = wb.latest_data_month(inputs).select("delivery_id", F.col("latest_data_month").alias("w_month"))
    r = reports.join(extras, "delivery_id", "left").join(months, "delivery_id", "left")
    month = F.when(F.col("file_kind") == "throughput_csv", F.col("t_month")).otherwise(F.col("w_month"))
    good = ~F.col("fatal")
    latest = F.max_by(F.struct(month.alias("m")), F.when(good, F.struct("retrieved_at", "delivery_id")))
    agg = r.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("fatal")).alias("fatal_deliveries"),
        F.sum(F.when(good, F.col("rejected_rows"))).alias("rej"),
        F.sum(F.when(good, F.col("total_rows"))).alias("tot"),
        F.max(F.when(good, F.col("retrieved_at"))).alias("latest_good"),
        latest.alias("l"),
    )
    run_month = F.lit(_dt.date(as_of.year, as_of.month, 1))
    latest_month = F.when(F.col("latest_good").isNotNull(), F.col("l.m"))
    return agg.select(
        "source_name", F.col("deliveries").cast("bigint").alias("deliveries"),
        F.col("fatal_deliveries").cast("bigint").alias("fatal_deliveries"),
        F.when(F.col("tot") > 0, F.col("rej") / F.col("tot")).alias("rejected_share"),
        "latest_good", latest_month.alias("latest_month"),
        months_between_starts(run_month, latest_month).cast("int").alias("months_behind"),
    )


def _latest_good_workbook(inputs: Inputs, kind: str, as_of: _dt.date) -> DataFrame:
    report = wb.production_report(inputs, as_of) if kind == "production_xlsx" else wb.rail_report(inputs)
    good = report.where(~F.col("fatal")).select("delivery_id").join(
        inputs.deliveries.select("delivery_id", "retrieved_at"), "delivery_id"
    )
    return good.agg(F.max_by("delivery_id", F.struct("retrieved_at", "delivery_id")).alias("delivery_id"))


def production_vs_takeaway(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    """Western production against available pipeline capacity plus rail exports, per month."""
    prod_id = _latest_good_workbook(inputs, "production_xlsx", as_of)
    prod = wb.production_long(inputs, as_of).join(prod_id, "delivery_id", "left_semi").groupBy("month").agg(
        F.sum("m3_per_day").alias("production_m3_d")
    )
    cap = facts.upsert_capacity_facts(inputs, as_of).groupBy(F.col("date").alias("month")).agg(
        F.sum("available_capacity_m3_d").alias("capacity_m3_d")
    )
    rail_id = _latest_good_workbook(inputs, "rail_xlsx", as_of)
    rail = wb.rail_monthly(inputs).join(rail_id, "delivery_id", "left_semi").groupBy(F.col("date").alias("month")).agg(
        F.sum("volume_m3_per_day").alias("rail_m3_d")
    )
    j = prod.join(cap, "month", "full_outer").join(rail, "month", "full_outer")
    return j.select(
        "month", "production_m3_d", "capacity_m3_d", "rail_m3_d",
        (F.col("capacity_m3_d") + F.col("rail_m3_d") - F.col("production_m3_d")).alias("headroom_m3_d"),
    )


def key_point_location_audit(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    """Distinct locations per feed key point and the other key points sharing one.

    Rows are read once, for their distinct (key point, location) pairs; these alone are kept and
    grouped, not joined to themselves.
    """
    typed = publish.typed_once(inputs, as_of).where(~F.col("is_helper"))
    rows = typed.select("source_name", cleaned(F.col("key_point")).alias("key_point"), "latitude", "longitude")
    places = reuse(rows.distinct())
    spans = places.groupBy("source_name", "key_point").agg(
        F.count(F.lit(1)).alias("location_count"),
        F.min("latitude").alias("min_latitude"), F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"), F.max("longitude").alias("max_longitude"),
    )
    at_place = places.groupBy("source_name", "latitude", "longitude").agg(F.collect_set("key_point").alias("kps"))
    shared = (
        places.join(at_place, ["source_name", "latitude", "longitude"], "left")
        .groupBy("source_name", "key_point")
        .agg(F.array_distinct(F.flatten(F.collect_list("kps"))).alias("all_kps"))
        .select("source_name", "key_point", F.array_sort(F.array_remove("all_kps", F.col("key_point"))).alias("shared_with"))
    )
    return spans.join(shared, ["source_name", "key_point"], "left").select(
        "source_name", "key_point", F.col("location_count").cast("bigint").alias("location_count"),
        F.coalesce(F.col("shared_with"), F.array().cast("array<string>")).alias("shared_with"),
        "min_latitude", "max_latitude", "min_longitude", "max_longitude",
    )


def measure_profile_approx(inputs: Inputs, as_of: _dt.date = AS_OF, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile per source and measure (exact n, min, max).

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side; with ``accuracy`` 10000 the rank error is at most n/10000.
    """
    typed = publish.typed_accepted(inputs, as_of)
    long = typed.select(
        "source_name",
        F.explode(F.array(
            F.struct(F.lit("throughput").alias("measure"), F.col("throughput").alias("v")),
            F.struct(F.lit("available_capacity").alias("measure"), F.col("available_capacity").alias("v")),
        )).alias("m"),
    ).select("source_name", "m.measure", "m.v").where(F.col("v").isNotNull())
    return long.groupBy("source_name", "measure").agg(
        F.count("v").alias("n"), F.min("v").alias("min"),
        F.percentile_approx("v", 0.5, accuracy).alias("p50"),
        F.percentile_approx("v", 0.95, accuracy).alias("p95"),
        F.max("v").alias("max"),
    ).select("source_name", "measure", "n", "min", "p50", "p95", "max")
