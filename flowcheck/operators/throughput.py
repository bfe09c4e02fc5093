"""Validation of throughput CSV deliveries against their feed contracts.

The plan per delivery is: structural checks on the header and row count, one
projection that attaches every row-level issue as an array on the row, one
window for duplicate keys, then filters and aggregates over that annotated
frame. Values are never edited: accepted and quarantined rows carry the cells
exactly as received.

Every window, aggregate and join includes ``delivery_id``, so any number of
deliveries of any number of feeds are validated in one job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcheck.functions.dates import integer_value, is_integer_text, ymd_date
from flowcheck.functions.numbers import parse_decimal
from flowcheck.functions.text import normalized
from flowcheck.session import AS_OF, reuse
from flowcheck.sources.history import parse_history
from flowcheck.sources.tables import Inputs, memoized

# Text cells of a throughput row, in header order.
CELL_COLUMNS = (
    "date", "month", "year", "company", "pipeline", "key_point", "latitude", "longitude",
    "direction_of_flow", "trade_type", "product", "throughput", "committed_volumes",
    "uncommitted_volumes", "nameplate_capacity", "available_capacity", "reason_for_variance",
)
MEASURE_COLUMNS = (
    "latitude", "longitude", "throughput", "committed_volumes", "uncommitted_volumes",
    "nameplate_capacity", "available_capacity",
)
TEXT_COLUMNS = ("company", "pipeline", "key_point", "direction_of_flow", "trade_type", "product", "reason_for_variance")

# Header names every throughput file must carry, compared exactly.
REQUIRED_HEADERS = (
    "Date", "Month", "Year", "Company", "Pipeline", "Key Point", "Latitude", "Longitude",
    "Direction Of Flow", "Trade Type", "Product", "Throughput (1000 m3/d)",
    "Nameplate Capacity (1000 m3/d)", "Available Capacity (1000 m3/d)", "Reason For Variance",
)
# Extra required headers of feeds that report a committed/uncommitted split.
SPLIT_HEADERS = ("Committed Volumes (1000 m3/d)", "Uncommitted Volumes (1000 m3/d)")

# Closed value domains shared by all feeds.
ALLOWED_PRODUCTS = (
    "domestic heavy", "domestic light", "domestic light / ngl", "foreign light",
    "refined petroleum products", "total",
)
ALLOWED_DIRECTIONS = ("north", "south", "east", "west")
ALLOWED_TRADE_TYPES = ("import", "export", "intracanada", "intracanada / export")

DATE_RULES = ("date_format", "month_start", "future_date", "month_year_type", "month_year_range", "month_year_match")
DOMAIN_RULES = ("company", "pipeline", "key_point", "product", "product_helper")
MEASURE_RULES = (
    "latitude", "longitude", "direction_of_flow", "trade_type", "throughput", "volume_metric",
    "capacity_metric", "reason_for_variance", "available_capacity",
)
DUPLICATE_RULE = "duplicate_key"
DRIFT_RULE = "row_count_decrease"

# Rows that one task sorts to find repeated keys. Rows repeat their texts, so a few shuffled bytes
# can fill a task's memory: their number bounds it, not their bytes.
ROWS_PER_TASK = 100_000

_ISSUE = "struct<rule:string,occurrences:bigint>"
_BATCH_ISSUE = "struct<rule:string,detail:string>"


# ---------------------------------------------------------------------------
# Deliveries and their contracts
# ---------------------------------------------------------------------------

def throughput_deliveries(inputs: Inputs) -> DataFrame:
    """Throughput CSV deliveries with their feed contract columns attached.

    ``pipeline_sources`` holds one row per feed (a configuration table whose size is
    the number of feeds), so it is broadcast.
    """
    sources = inputs.pipeline_sources.select(
        "source_name",
        F.col("company").alias("expected_company"),
        F.col("pipeline_name").alias("expected_pipeline"),
        "style", "pipeline_id", "key_points", "boundary_key_point", "boundary_slug",
        "capacity_key_point", "has_volume_split",
    )
    return (
        inputs.deliveries.where(F.col("file_kind") == "throughput_csv")
        .join(F.broadcast(sources), "source_name", "left")
    )


def raw_row_counts(throughput_raw: DataFrame) -> DataFrame:
    """Rows per delivery; a partial (map-side) aggregate, tiny output."""
    return throughput_raw.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("raw_rows"))


def _header_names(header: Column) -> Column:
    """Header cells with one leading byte-order mark removed from the first name."""
    return F.transform(header, lambda x, i: F.when(i == 0, F.regexp_replace(x, "^\ufeff", "")).otherwise(x))


@memoized
def delivery_status(inputs: Inputs) -> DataFrame:
    """One row per throughput delivery: contract columns, row count and structural issues.

    ``batch_issues`` is an array of (rule, detail); it is empty for a sound delivery.
    """
    d = throughput_deliveries(inputs).join(raw_row_counts(inputs.throughput_raw), "delivery_id", "left")
    names = _header_names(F.col("header"))
    required = F.when(
        F.coalesce(F.col("has_volume_split"), F.lit(False)),
        F.array(*[F.lit(h) for h in REQUIRED_HEADERS + SPLIT_HEADERS]),
    ).otherwise(F.array(*[F.lit(h) for h in REQUIRED_HEADERS]))
    repeated = F.array_sort(F.array_distinct(F.filter(names, lambda x: F.size(F.filter(names, lambda y: y == x)) > 1)))
    missing = F.array_sort(F.array_except(required, names))
    none = F.lit(None).cast("string")
    checks = F.array_compact(F.array(
        F.when(F.size(repeated) > 0, F.struct(F.lit("duplicate_headers").alias("rule"), F.array_join(repeated, ", ").alias("detail"))),
        F.when(F.size(missing) > 0, F.struct(F.lit("missing_headers").alias("rule"), F.array_join(missing, ", ").alias("detail"))),
        F.when(F.coalesce(F.col("raw_rows"), F.lit(0)) == 0, F.struct(F.lit("empty_file").alias("rule"), none.alias("detail"))),
    ))
    batch_issues = (
        F.when(F.col("byte_size").isNull(), F.array(F.struct(F.lit("file_missing").alias("rule"), none.alias("detail"))))
        .when(F.col("header").isNull(), F.array(F.struct(F.lit("file_unreadable").alias("rule"), none.alias("detail"))))
        .otherwise(checks)
        .cast(f"array<{_BATCH_ISSUE}>")
    )
    unreadable = F.col("byte_size").isNull() | F.col("header").isNull()
    return reuse(d).select(
        "delivery_id", "source_name", "raw_filename", "retrieved_at", "run_id", "run_type",
        "expected_company", "expected_pipeline", "style", "pipeline_id", "key_points",
        "boundary_key_point", "boundary_slug", "capacity_key_point", "has_volume_split",
        F.when(unreadable, F.lit(0)).otherwise(F.coalesce(F.col("raw_rows"), F.lit(0))).cast("bigint").alias("total_rows"),
        batch_issues.alias("batch_issues"),
    )


def check_batch_structure(inputs: Inputs) -> DataFrame:
    """One row per throughput delivery and broken structural rule (all fatal errors)."""
    return delivery_status(inputs).select(
        "delivery_id", F.explode("batch_issues").alias("i")
    ).select("delivery_id", F.col("i.rule").alias("rule"), F.col("i.detail").alias("detail"))


# ---------------------------------------------------------------------------
# Row annotation
# ---------------------------------------------------------------------------

def _issue(cond: Column, rule: str, occurrences: Column | None = None) -> Column:
    occ = F.lit(1).cast("bigint") if occurrences is None else occurrences.cast("bigint")
    return F.when(cond, F.struct(F.lit(rule).alias("rule"), occ.alias("occurrences")))


def helper_flag(style: Column, key_point: Column, product: Column) -> Column:
    """Summary rows: the 'system' key point for system feeds, blank or 'total' product otherwise."""
    nprod = normalized(product)
    return F.when(style == "system", normalized(key_point) == "system").otherwise(nprod.isin("", "total"))


def _prepared(rows: DataFrame) -> DataFrame:
    """Normalised texts and parsed values computed once per row, so every rule reads columns.

    Keeping each parse in its own column keeps the rule projection small enough
    for whole-stage code generation.
    """
    return rows.select(
        "*",
        ymd_date(F.col("date")).alias("_date"),
        (is_integer_text(F.col("month")) & is_integer_text(F.col("year"))).alias("_ints_ok"),
        integer_value(F.col("month")).alias("_month_v"),
        integer_value(F.col("year")).alias("_year_v"),
        normalized(F.col("company")).alias("_company"),
        normalized(F.col("pipeline")).alias("_pipeline"),
        normalized(F.col("key_point")).alias("_kp"),
        normalized(F.col("product")).alias("_product"),
        normalized(F.col("direction_of_flow")).alias("_direction"),
        normalized(F.col("trade_type")).alias("_trade"),
        normalized(F.col("reason_for_variance")).alias("_reason"),
        normalized(F.col("committed_volumes")).alias("_committed_text"),
        normalized(F.col("uncommitted_volumes")).alias("_uncommitted_text"),
        normalized(F.col("nameplate_capacity")).alias("_nameplate_text"),
        normalized(F.col("available_capacity")).alias("_available_text"),
        parse_decimal(F.col("latitude")).alias("_lat"),
        parse_decimal(F.col("longitude")).alias("_lon"),
        parse_decimal(F.col("throughput")).alias("_thr"),
        parse_decimal(F.col("committed_volumes")).alias("_committed"),
        parse_decimal(F.col("uncommitted_volumes")).alias("_uncommitted"),
        parse_decimal(F.col("nameplate_capacity")).alias("_nameplate"),
        parse_decimal(F.col("available_capacity")).alias("_available"),
    )


_PREPARED = (
    "_date", "_ints_ok", "_month_v", "_year_v", "_company", "_pipeline", "_kp", "_product", "_direction", "_trade",
    "_reason", "_committed_text", "_uncommitted_text", "_nameplate_text", "_available_text", "_lat", "_lon", "_thr",
    "_committed", "_uncommitted", "_nameplate", "_available",
)


def _date_issues(as_of: _dt.date) -> list[Column]:
    date = F.col("_date")
    ints_ok = F.col("_ints_ok")
    month_v, year_v = F.col("_month_v"), F.col("_year_v")
    # A number too long for any decimal is NULL here, and out of range.
    in_range = F.coalesce(month_v.between(1, 12) & year_v.between(1000, 9999), F.lit(False))
    matches = (month_v == F.month(date)) & (year_v == F.year(date))
    ok_format = date.isNotNull()
    return [
        _issue(~ok_format, "date_format"),
        _issue(ok_format & (F.dayofmonth(date) != 1), "month_start"),
        _issue(ok_format & (date > F.lit(as_of)), "future_date"),
        _issue(ok_format & ~ints_ok, "month_year_type"),
        _issue(ok_format & ints_ok & ~in_range, "month_year_range"),
        _issue(ok_format & ints_ok & in_range & ~matches, "month_year_match"),
    ]


def _domain_issues() -> list[Column]:
    nkp = F.col("_kp")
    nprod = F.col("_product")
    key_point_bad = F.when(F.col("style") == "mainline", ~nkp.rlike("[A-Za-z0-9]")).otherwise(
        ~F.coalesce(F.array_contains(F.col("key_points"), nkp), F.lit(False))
    )
    return [
        _issue(~F.coalesce(F.col("_company") == F.col("expected_company"), F.lit(False)), "company"),
        _issue(~F.coalesce(F.col("_pipeline") == F.col("expected_pipeline"), F.lit(False)), "pipeline"),
        _issue(key_point_bad, "key_point"),
        _issue((nprod != "") & ~nprod.isin(*ALLOWED_PRODUCTS), "product"),
        _issue((F.col("style") == "system") & (nkp != "system") & nprod.isin("", "total"), "product_helper"),
    ]


def _measure_issues() -> list[Column]:
    def volume_bad(c: str) -> Column:
        present = F.col(c).isNotNull() & (F.col(f"_{c.split('_')[0]}_text") != "")
        return (present & ~F.coalesce(F.col(f"_{c.split('_')[0]}") >= 0, F.lit(False))).cast("int")

    def capacity_bad(c: str) -> Column:
        name = c.split("_")[0]
        return ((F.col(f"_{name}_text") != "") & ~F.coalesce(F.col(f"_{name}") > 0, F.lit(False))).cast("int")

    volume_count = volume_bad("committed_volumes") + volume_bad("uncommitted_volumes")
    capacity_count = capacity_bad("nameplate_capacity") + capacity_bad("available_capacity")
    reason = F.col("reason_for_variance")
    non_helper = ~F.col("is_helper")
    return [
        _issue(non_helper & ~F.coalesce(F.col("_lat").between(0.0, 90.0), F.lit(False)), "latitude"),
        _issue(non_helper & ~F.coalesce(F.col("_lon").between(-180.0, 0.0), F.lit(False)), "longitude"),
        _issue(non_helper & ~F.col("_direction").isin(*ALLOWED_DIRECTIONS), "direction_of_flow"),
        _issue(non_helper & ~F.col("_trade").isin(*ALLOWED_TRADE_TYPES), "trade_type"),
        _issue(non_helper & ~F.coalesce(F.col("_thr") >= 0, F.lit(False)), "throughput"),
        _issue(non_helper & (volume_count > 0), "volume_metric", volume_count),
        _issue(non_helper & (capacity_count > 0), "capacity_metric", capacity_count),
        _issue(non_helper & F.coalesce(reason != "", F.lit(False)) & (F.col("_reason") == ""), "reason_for_variance"),
        _issue(non_helper & (F.col("style") == "border") & ~F.coalesce(F.col("_available") > 0, F.lit(False)), "available_capacity"),
    ]


def duplicate_group_size() -> Column:
    """Rows of the delivery sharing this row's normalised unique key.

    The key is Date, Pipeline, Key Point, Product, plus Trade Type for mainline
    feeds. The window partitions by the full key, so even a delivery holding a
    third of all rows spreads over many tasks.
    """
    trade = F.when(F.col("style") == "mainline", normalized(F.col("trade_type"))).otherwise(F.lit(""))
    key = [
        F.col("delivery_id"), normalized(F.col("date")), normalized(F.col("pipeline")),
        normalized(F.col("key_point")), normalized(F.col("product")), trade,
    ]
    return F.count(F.lit(1)).over(Window.partitionBy(*key))


def rows_with_contract(inputs: Inputs, status: DataFrame | None = None, sound_only: bool = True) -> DataFrame:
    """Raw rows joined to their delivery's contract; by default only structurally sound deliveries.

    The delivery side has one row per file; adaptive execution turns the join
    into a broadcast when that side is small and keeps a shuffle join otherwise.
    """
    status = delivery_status(inputs) if status is None else status
    if sound_only:
        status = status.where(F.size("batch_issues") == 0)
    contract = status.select(
        "delivery_id", "source_name", "style", "expected_company", "expected_pipeline", "key_points",
        "pipeline_id", "boundary_key_point", "boundary_slug", "capacity_key_point", "has_volume_split",
        "retrieved_at",
    )
    if inputs.small_deliveries():
        contract = F.broadcast(contract)
    return inputs.throughput_raw.join(contract, "delivery_id", "inner")


def checked_rows(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    """Rows of sound deliveries with ``is_helper``, ``group_size`` and an ``issues`` array.

    ``issues`` holds (rule, occurrences) for every broken row rule; all are errors. Rules on single
    rows come first, so that what they parse isn't shuffled with the rows to find repeated keys.
    """
    rows = _prepared(rows_with_contract(inputs))
    is_helper = F.when(F.col("style") == "system", F.col("_kp") == "system").otherwise(F.col("_product").isin("", "total"))
    rows = rows.withColumn("is_helper", is_helper)
    trade = F.when(F.col("style") == "mainline", F.col("_trade")).otherwise(F.lit(""))
    key = {"_key_date": normalized(F.col("date")), "_key_pipeline": F.col("_pipeline"), "_key_point": F.col("_kp"), "_key_product": F.col("_product"), "_key_trade": trade}
    found = [*_date_issues(as_of), *_domain_issues(), *_measure_issues()]
    none = F.array().cast(f"array<{_ISSUE}>")
    own = F.when(F.coalesce(*found).isNotNull(), F.array_compact(F.array(*found)).cast(f"array<{_ISSUE}>")).otherwise(none)
    rows = rows.withColumns({**key, "issues": own}).drop(*_PREPARED, "expected_company", "expected_pipeline", "key_points")
    received = delivery_status(inputs).agg(F.sum("total_rows")).first()[0] or 0
    rows = rows.repartition(received // ROWS_PER_TASK + 1, "delivery_id", *key)
    rows = rows.withColumn("group_size", F.count(F.lit(1)).over(Window.partitionBy("delivery_id", *key))).drop(*key)
    repeated = F.array(F.struct(F.lit(DUPLICATE_RULE).alias("rule"), F.lit(1).cast("bigint").alias("occurrences"))).cast(f"array<{_ISSUE}>")
    return rows.withColumn("issues", F.when(F.col("group_size") > 1, F.concat("issues", repeated)).otherwise(F.col("issues")))


@memoized
def annotate_rows(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    """The checked rows with all their cells, kept for jobs that publish from them several times."""
    return reuse(checked_rows(inputs, as_of))


@memoized
def row_outcomes(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    """Issues of each checked row, and the date and throughput that it adds to its delivery if accepted.

    Reports read these few columns several times, so they are kept in place of the rows' cells.
    """
    checked = annotate_rows.built(inputs, as_of)
    accepted = F.size("issues") == 0
    rows = (checked_rows(inputs, as_of) if checked is None else checked).select(
        "delivery_id", "line_number", "issues",
        F.when(accepted, ymd_date(F.col("date"))).alias("accepted_date"),
        F.when(accepted & ~F.col("is_helper"), parse_decimal(F.col("throughput"))).alias("accepted_throughput"),
    )
    return reuse(rows) if checked is None else rows


def row_issues(annotated: DataFrame) -> DataFrame:
    """One row per throughput row and broken rule."""
    return annotated.select("delivery_id", "line_number", F.explode("issues").alias("i")).select(
        "delivery_id", "line_number", F.col("i.rule").alias("rule"), F.lit("error").alias("severity"),
        F.col("i.occurrences").alias("occurrences"),
    )


def throughput_row_issues(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    return row_issues(checked_rows(inputs, as_of))


def _rule_rows(inputs: Inputs, rules: tuple[str, ...], as_of: _dt.date) -> DataFrame:
    return throughput_row_issues(inputs, as_of).where(F.col("rule").isin(*rules))


def check_dates(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    return _rule_rows(inputs, DATE_RULES, as_of).select("delivery_id", "line_number", "rule")


def check_domains(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    return _rule_rows(inputs, DOMAIN_RULES, as_of).select("delivery_id", "line_number", "rule")


def check_measures(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    return _rule_rows(inputs, MEASURE_RULES, as_of).select("delivery_id", "line_number", "rule", "occurrences")


def duplicate_key_rows(inputs: Inputs) -> DataFrame:
    rows = rows_with_contract(inputs).withColumn("group_size", duplicate_group_size())
    return rows.where(F.col("group_size") > 1).select("delivery_id", "line_number", "group_size")


def classify_helper_rows(inputs: Inputs) -> DataFrame:
    """Helper flag for every raw row, whatever the state of its delivery."""
    rows = rows_with_contract(inputs, sound_only=False)
    return rows.select(
        "delivery_id", "line_number", helper_flag(F.col("style"), F.col("key_point"), F.col("product")).alias("is_helper")
    )


def accepted_rows(annotated: DataFrame) -> DataFrame:
    return annotated.where(F.size("issues") == 0)


def rejected_rows(annotated: DataFrame) -> DataFrame:
    return annotated.where(F.size("issues") > 0)


def accepted_cells(annotated: DataFrame) -> DataFrame:
    return accepted_rows(annotated).select("delivery_id", "line_number", *CELL_COLUMNS)


def accepted_throughput_rows(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    return accepted_cells(checked_rows(inputs, as_of))


def quarantined_cells(annotated: DataFrame) -> DataFrame:
    """Rejected rows with cells exactly as received and their sorted distinct rules."""
    return rejected_rows(annotated).select(
        "delivery_id", "line_number", "source_name", *CELL_COLUMNS,
        F.array_sort(F.array_distinct(F.transform("issues", lambda i: i["rule"]))).alias("rules"),
    )


def quarantine_rows(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    return quarantined_cells(checked_rows(inputs, as_of))


# ---------------------------------------------------------------------------
# Row-count drift against the recorded history
# ---------------------------------------------------------------------------

def prior_counts(deliveries: DataFrame, history: DataFrame) -> DataFrame:
    """For each delivery, the history count with the greatest seq recorded earlier for its source.

    An as-of lookup without a range join: deliveries and history lines of a source
    are interleaved by time (a delivery sorts before a history line at the same
    instant) and a running max of (seq, total_rows) over earlier history lines is
    taken. It runs within each month of a source; the greatest line of all months
    before is carried in, so no task holds a source's whole history.
    """
    d = deliveries.select(
        "source_name", F.col("retrieved_at").alias("t"), F.lit(0).alias("kind"), "delivery_id",
        F.lit(None).cast("struct<seq:bigint,total_rows:bigint>").alias("h"),
    )
    h = history.where(F.col("retrieved_at").isNotNull() & F.col("source_name").isNotNull()).select(
        "source_name", F.col("retrieved_at").alias("t"), F.lit(1).alias("kind"),
        F.lit(None).cast("bigint").alias("delivery_id"),
        F.struct(F.col("seq").cast("bigint").alias("seq"), F.col("total_rows").cast("bigint").alias("total_rows")).alias("h"),
    )
    lines = d.unionByName(h).withColumn("month", F.trunc("t", "month"))
    before = (Window.unboundedPreceding, -1)
    months = lines.groupBy("source_name", "month").agg(F.max("h").alias("most"))
    months = months.select(
        "source_name", "month", F.max("most").over(Window.partitionBy("source_name").orderBy("month").rowsBetween(*before)).alias("carried")
    )
    w = Window.partitionBy("source_name", "month").orderBy("t", "kind").rowsBetween(*before)
    return (
        lines.withColumn("own", F.max("h").over(w)).where(F.col("kind") == 0).join(months, ["source_name", "month"])
        .select("delivery_id", F.greatest("own", "carried")["total_rows"].alias("prior_rows"))
    )


def row_count_drift(inputs: Inputs, status: DataFrame | None = None) -> DataFrame:
    status = delivery_status(inputs) if status is None else status
    history = parse_history(inputs.count_history)
    prior = prior_counts(status.select("delivery_id", "source_name", "retrieved_at"), history)
    return status.join(prior, "delivery_id", "left").select(
        "delivery_id", "source_name", "total_rows", "prior_rows",
        F.coalesce(F.col("prior_rows").isNotNull() & (F.col("total_rows") < F.col("prior_rows")), F.lit(False)).alias("decreased"),
    )


# ---------------------------------------------------------------------------
# Per-delivery reports
# ---------------------------------------------------------------------------

@memoized
def throughput_report(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    """One row per throughput delivery: counts, fatal flag, batch issues and issue counts per rule.

    Row issues are pre-aggregated per (delivery, rule) before they meet the
    per-delivery side, so nothing of row size crosses the final joins.
    """
    status = delivery_status(inputs)
    annotated = row_outcomes(inputs, as_of)
    rejected = annotated.groupBy("delivery_id").agg(
        F.count_if(F.size("issues") > 0).alias("rejected_rows")
    )
    rule_counts = (
        row_issues(annotated).groupBy("delivery_id", "rule").agg(F.sum("occurrences").alias("n"))
        .groupBy("delivery_id").agg(F.map_from_entries(F.collect_list(F.struct("rule", "n"))).alias("row_rule_counts"))
    )
    drift = row_count_drift(inputs, status).select("delivery_id", "prior_rows", "decreased")
    r = status.join(rejected, "delivery_id", "left").join(rule_counts, "delivery_id", "left").join(drift, "delivery_id", "left")
    fatal = F.size("batch_issues") > 0
    batch_counts = F.map_from_entries(F.transform("batch_issues", lambda i: F.struct(i["rule"], F.lit(1).cast("bigint"))))
    drift_counts = F.when(F.col("decreased"), F.map_from_arrays(F.array(F.lit(DRIFT_RULE)), F.array(F.lit(1).cast("bigint")))).otherwise(
        F.create_map().cast("map<string,bigint>")
    )
    row_counts = F.coalesce(F.col("row_rule_counts"), F.create_map().cast("map<string,bigint>"))
    return r.select(
        "delivery_id", "source_name", "raw_filename", "retrieved_at", "run_id", "run_type",
        "total_rows",
        F.when(fatal, F.lit(0)).otherwise(F.col("total_rows") - F.coalesce(F.col("rejected_rows"), F.lit(0))).cast("bigint").alias("passed_rows"),
        F.when(fatal, F.lit(0)).otherwise(F.coalesce(F.col("rejected_rows"), F.lit(0))).cast("bigint").alias("rejected_rows"),
        F.col("decreased").cast("bigint").alias("warned_rows"),
        fatal.alias("fatal"),
        "batch_issues", "prior_rows",
        F.map_concat(batch_counts, row_counts, drift_counts).alias("issue_counts"),
    )


def validate_throughput(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    return throughput_report(inputs, as_of).select(
        "delivery_id", "source_name", "raw_filename", "total_rows", "passed_rows", "rejected_rows", "warned_rows", "fatal"
    )


def issue_counts(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    """One row per throughput delivery and rule that occurred, with its severity."""
    return throughput_report(inputs, as_of).select("delivery_id", F.explode("issue_counts").alias("rule", "issue_count")).select(
        "delivery_id", "rule",
        F.when(F.col("rule") == DRIFT_RULE, F.lit("warning")).otherwise(F.lit("error")).alias("severity"),
        "issue_count",
    )


# ---------------------------------------------------------------------------
# Typed rows for publishing
# ---------------------------------------------------------------------------

def typed_rows(accepted: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast accepted rows to a fixed typed schema; never infers types.

    Text cells keep their value except '' becoming NULL; measures are finite
    decimals or NULL; the split columns are NULL for feeds without them. Contract
    columns ride along for the publishing steps, and so do those named in ``keep``.
    """
    split = F.coalesce(F.col("has_volume_split"), F.lit(False))
    cols = [
        "delivery_id", "line_number",
        ymd_date(F.col("date")).alias("date"),
        integer_value(F.col("month")).cast("int").alias("month"),
        integer_value(F.col("year")).cast("int").alias("year"),
    ]
    for c in ("company", "pipeline", "key_point"):
        cols.append(F.when(F.col(c) != "", F.col(c)).alias(c))
    cols += [parse_decimal(F.col("latitude")).alias("latitude"), parse_decimal(F.col("longitude")).alias("longitude")]
    for c in ("direction_of_flow", "trade_type", "product"):
        cols.append(F.when(F.col(c) != "", F.col(c)).alias(c))
    cols += [
        parse_decimal(F.col("throughput")).alias("throughput"),
        F.when(split, parse_decimal(F.col("committed_volumes"))).alias("committed_volumes"),
        F.when(split, parse_decimal(F.col("uncommitted_volumes"))).alias("uncommitted_volumes"),
        parse_decimal(F.col("nameplate_capacity")).alias("nameplate_capacity"),
        parse_decimal(F.col("available_capacity")).alias("available_capacity"),
        F.when(F.col("reason_for_variance") != "", F.col("reason_for_variance")).alias("reason_for_variance"),
    ]
    extra = [
        c for c in ("source_name", "style", "pipeline_id", "boundary_key_point", "boundary_slug", "capacity_key_point",
                    "retrieved_at", "is_helper")
        if c in accepted.columns
    ]
    return accepted.select(*keep, *cols, *extra)


TYPED_COLUMNS = (
    "delivery_id", "line_number", "date", "month", "year", "company", "pipeline", "key_point", "latitude",
    "longitude", "direction_of_flow", "trade_type", "product", "throughput", "committed_volumes",
    "uncommitted_volumes", "nameplate_capacity", "available_capacity", "reason_for_variance",
)


def typed_throughput(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    return typed_rows(accepted_rows(checked_rows(inputs, as_of))).select(*TYPED_COLUMNS)
