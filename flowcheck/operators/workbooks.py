"""Production and rail workbooks: sheet tables, row checks, report metadata and reports.

Workbooks arrive as a cell table ``(delivery_id, sheet, row, col, value)``. Sheet
regions become tables by joining cells to their header row on ``(delivery, col)``
and folding each sheet row with conditional aggregates. Every check is keyed by
the workbook, so one job handles any number of workbook deliveries.
"""

from __future__ import annotations

import datetime as _dt
import functools

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcheck.functions.dates import (
    DATE_LIKE_PATTERNS,
    integer_value,
    is_integer_text,
    month_name_date,
    month_name_number,
    parse_month_label,
    parse_report_date,
    serial_or_month_label,
)
from flowcheck.functions.numbers import m3_to_barrels, parse_decimal
from flowcheck.functions.text import strip_ws
from flowcheck.operators.throughput import prior_counts
from flowcheck.session import AS_OF, reuse
from flowcheck.sources.history import parse_history
from flowcheck.sources.tables import Inputs, memoized

HIST_SHEET = "HIST - cubic meters per day"
RAIL_SHEET = "CrudeOilExportsByRail"
REPORT_SHEET_SUFFIX = "TABLE - cubic meters per day"

# Production measure columns after header normalisation: 17 components, the total, two raw bitumen columns.
COMPONENTS = (
    "nl_light", "nl_heavy", "on", "nb", "mb", "nwt", "sk_light", "sk_heavy", "ab_conv_light", "ab_conv_heavy",
    "ab_upgraded", "ab_non_upgraded", "bc_light", "bc_cond", "ab_cond", "ns_cond", "sk_cond",
)
MEASURES = COMPONENTS + ("canada_total", "raw_mined_bitumen", "raw_in_situ_bitumen")
PRODUCTION_COLUMNS = ("month",) + MEASURES
# The seven western components published in the long production table.
WESTERN = ("sk_light", "sk_heavy", "ab_conv_light", "ab_conv_heavy", "ab_upgraded", "ab_non_upgraded", "ab_cond")
# Ordered substring rules for constraint classes; the first match wins.
CONSTRAINT_RULES = (
    ("heavy", "constrained"),
    ("non-upgraded", "constrained"),
    ("upgraded", "semi_constrained"),
    ("light", "unconstrained"),
    ("cond", "support"),
)

RAIL_COLUMNS = ("year", "month", "volume_m3_per_day", "volume_bbl_per_day", "rail_cars", "share_pct")
RAIL_REQUIRED = ("year", "month", "volume_m3_per_day")
RAIL_HEADER_ROW = 8
RAIL_FIRST_COL, RAIL_LAST_COL = 2, 7
LABEL_PATTERN = r"(?iU)(numbers\s+)?last\s+updated|data\s+current\s+as\s+of"


# ---------------------------------------------------------------------------
# Headers
# ---------------------------------------------------------------------------

def production_header_name(col: Column) -> Column:
    """Trim, lower-case, space and '-' to '_' (one character for one)."""
    return F.translate(F.lower(strip_ws(col)), " -", "__")


def throughput_header_name(col: Column) -> Column:
    """Trim, lower-case, space, '-' and '/' to '_', parentheses removed."""
    return F.translate(F.lower(strip_ws(col)), " -/()", "___")


@functools.lru_cache(maxsize=1)
def _nfkd():
    # Defined inside so the function ships by value to Python workers.
    def nfkd(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        return values.map(lambda v: None if v is None else ud.normalize("NFKD", v))

    return F.pandas_udf(nfkd, "string")


def rail_header_name(col: Column) -> Column:
    """Compatibility decomposition, lower-case, trim, space to '_', parentheses removed, LF to '_'.

    Unicode decomposition has no native Spark function; the Arrow-batched helper
    only ever sees header cells (six per workbook).
    """
    return F.translate(strip_ws(F.lower(_nfkd()(col))), " \n()", "__")


# ---------------------------------------------------------------------------
# Deliveries and cells
# ---------------------------------------------------------------------------

def workbook_deliveries(inputs: Inputs, kind: str | None = None) -> DataFrame:
    kinds = ("production_xlsx", "rail_xlsx") if kind is None else (kind,)
    return inputs.deliveries.where(F.col("file_kind").isin(*kinds))


def _cells(inputs: Inputs, kind: str, sheet: str) -> DataFrame:
    ids = workbook_deliveries(inputs, kind).select("delivery_id")
    return inputs.workbook_cells.where(F.col("sheet") == sheet).join(ids, "delivery_id", "left_semi")


def _fold(cells: DataFrame, names: tuple[str, ...], name_col: str = "name") -> list[Column]:
    """One column per expected name: the cell under that header name (copies are identical)."""
    return [F.max(F.when(F.col(name_col) == n, F.col("value"))).alias(n) for n in names]


# ---------------------------------------------------------------------------
# Production history sheet
# ---------------------------------------------------------------------------

@memoized
def production_headers(inputs: Inputs) -> DataFrame:
    """Per production workbook: the normalised header names of row 1 and whether all 21 are present."""
    cells = _cells(inputs, "production_xlsx", HIST_SHEET).where(F.col("row") == 1)
    names = cells.groupBy("delivery_id").agg(F.collect_set(production_header_name(F.col("value"))).alias("names"))
    required = F.array(*[F.lit(n) for n in PRODUCTION_COLUMNS])
    ids = workbook_deliveries(inputs, "production_xlsx").select("delivery_id")
    return reuse(ids.join(names, "delivery_id", "left")).select(
        "delivery_id",
        F.coalesce(F.col("names"), F.array().cast("array<string>")).alias("names"),
        (F.size(F.array_except(required, F.coalesce(F.col("names"), F.array().cast("array<string>")))) == 0).alias("headers_ok"),
    )


@memoized
def production_sheet_table(inputs: Inputs) -> DataFrame:
    """History sheet as a table: one row per data row with a cell under a measure name."""
    cells = _cells(inputs, "production_xlsx", HIST_SHEET)
    header = cells.where(F.col("row") == 1).select("delivery_id", "col", production_header_name(F.col("value")).alias("name"))
    data = cells.where(F.col("row") > 1).join(header, ["delivery_id", "col"], "inner")
    table = data.groupBy("delivery_id", F.col("row").alias("sheet_row")).agg(*_fold(data, PRODUCTION_COLUMNS))
    any_measure = F.lit(False)
    for m in MEASURES:
        any_measure = any_measure | F.col(m).isNotNull()
    return reuse(table.where(any_measure))


@memoized
def _production_rows(inputs: Inputs, as_of: _dt.date) -> DataFrame:
    """Data rows of workbooks with a complete header, with month validity and claims."""
    ok = production_headers(inputs).where("headers_ok").select("delivery_id")
    rows = production_sheet_table(inputs).join(ok, "delivery_id", "left_semi")
    month = parse_month_label(F.col("month"))
    valid = month.isNotNull() & (month <= F.lit(as_of))
    rows = rows.withColumn("month_date", month).withColumn("month_valid", valid)
    rows = rows.select("*", *[parse_decimal(F.col(m)).alias(f"v_{m}") for m in MEASURES])
    claim_rank = F.row_number().over(Window.partitionBy("delivery_id", "month_date", "month_valid").orderBy("sheet_row"))
    return reuse(rows.withColumn("claims", F.col("month_valid") & (claim_rank == 1)))


def _production_issues(rows: DataFrame) -> DataFrame:
    """Issue array per production row: month (alone), production_metric (counted), canada_total."""
    bad_measure = [
        (F.col(m).isNotNull() & ~F.coalesce(F.col(f"v_{m}") >= 0, F.lit(False))).cast("int") for m in MEASURES
    ]
    metric_count = sum(bad_measure[1:], bad_measure[0])
    month_issue = ~F.col("claims")
    issue = "struct<rule:string,occurrences:bigint,severity:string>"
    issues = F.when(
        month_issue, F.array(F.struct(F.lit("month"), F.lit(1).cast("bigint"), F.lit("error")))
    ).otherwise(
        F.array_compact(F.array(
            F.when(metric_count > 0, F.struct(F.lit("production_metric"), metric_count.cast("bigint"), F.lit("error"))),
            F.when(F.col("canada_total").isNull(), F.struct(F.lit("canada_total"), F.lit(1).cast("bigint"), F.lit("error"))),
        ))
    ).cast(f"array<{issue}>")
    return rows.withColumn("issues", issues)


def check_production_rows(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    rows = _production_issues(_production_rows(inputs, as_of))
    return rows.select("delivery_id", "sheet_row", F.explode("issues").alias("i")).select(
        "delivery_id", "sheet_row", F.col("i.rule").alias("rule"), F.col("i.occurrences").alias("occurrences")
    )


def _reconciliation(rows: DataFrame) -> DataFrame:
    comps = [F.coalesce(F.col(f"v_{c}"), F.lit(0.0)) for c in COMPONENTS]
    component_sum = comps[0]
    for c in comps[1:]:
        component_sum = component_sum + c
    total = F.col("v_canada_total")
    diff = component_sum - total
    return rows.where(F.col("claims") & total.isNotNull()).select(
        "delivery_id", "sheet_row", component_sum.alias("component_sum"), total.alias("canada_total"),
        diff.alias("difference"),
    ).where(F.abs(F.col("difference")) > 1e-6).withColumn(
        "message",
        F.concat(F.lit("Reported total differs from components by "), F.format_string("%.6f", F.col("difference")), F.lit(".")),
    )


def reconcile_total(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    return _reconciliation(_production_rows(inputs, as_of))


def parse_month_labels(inputs: Inputs) -> DataFrame:
    cells = _cells(inputs, "production_xlsx", HIST_SHEET).where((F.col("row") > 1) & (F.col("col") == 1))
    return cells.select(F.col("value").alias("label")).distinct().select("label", parse_month_label(F.col("label")).alias("month"))


def excel_serial_dates(inputs: Inputs) -> DataFrame:
    """Serial day numbers of month cells and report-date cells to dates and timestamps."""
    from flowcheck.functions.dates import serial_day, serial_timestamp, is_number_text

    prod = inputs.workbook_cells.join(workbook_deliveries(inputs, "production_xlsx").select("delivery_id"), "delivery_id", "left_semi")
    month_cells = prod.where((F.col("sheet") == HIST_SHEET) & (F.col("row") > 1) & (F.col("col") == 1))
    a2_cells = prod.where(F.col("sheet").endswith(REPORT_SHEET_SUFFIX) & (F.col("row") == 2) & (F.col("col") == 1))
    values = month_cells.select("value").unionByName(a2_cells.select("value")).distinct()
    numeric = is_number_text(F.col("value"))
    return values.select(
        "value",
        F.when(numeric, serial_day(F.col("value"))).otherwise(parse_month_label(F.col("value"))).alias("day"),
        F.when(numeric, serial_timestamp(F.col("value"))).alias("ts"),
    )


@memoized
def latest_production_month(inputs: Inputs) -> DataFrame:
    """Latest month with data per production workbook (NULL when a label fails to parse)."""
    cells = _cells(inputs, "production_xlsx", HIST_SHEET).where(F.col("row") > 1)
    per_row = cells.groupBy("delivery_id", "row").agg(
        F.max(F.when(F.col("col") == 1, F.col("value"))).alias("label"),
        F.max(F.col("col").between(2, 19).cast("int")).alias("has_data"),
    ).where(F.col("label").isNotNull() & (F.col("has_data") == 1))
    month = serial_or_month_label(F.col("label"))
    agg = per_row.groupBy("delivery_id").agg(F.max(month).alias("m"), F.count_if(month.isNull()).alias("bad"))
    ids = workbook_deliveries(inputs, "production_xlsx").select("delivery_id")
    return ids.join(agg, "delivery_id", "left").select(
        "delivery_id", F.when(F.col("bad") == 0, F.col("m")).alias("latest_data_month")
    )


@memoized
def select_report_sheet(inputs: Inputs) -> DataFrame:
    """This year's annual table sheet, else last year's, else NULL (year of the retrieval, UTC)."""
    d = workbook_deliveries(inputs, "production_xlsx").select("delivery_id", "retrieved_at")
    sheets = inputs.workbook_cells.select("delivery_id", "sheet").distinct()
    year = F.year(F.col("retrieved_at"))

    def name(y: Column) -> Column:
        return F.concat(F.lpad(F.pmod(y, F.lit(100)).cast("string"), 2, "0"), F.lit(REPORT_SHEET_SUFFIX))

    cand = d.select("delivery_id", name(year).alias("this_year"), name(year - 1).alias("last_year"))
    joined = cand.join(sheets, "delivery_id", "left")
    rank = F.when(F.col("sheet") == F.col("this_year"), 1).when(F.col("sheet") == F.col("last_year"), 2)
    best = joined.groupBy("delivery_id").agg(F.min_by(F.col("sheet"), rank).alias("report_sheet"), F.min(rank).alias("r"))
    return d.select("delivery_id").join(best, "delivery_id", "left").select(
        "delivery_id", F.when(F.col("r").isNotNull(), F.col("report_sheet")).alias("report_sheet")
    )


@memoized
def production_report_metadata(inputs: Inputs) -> DataFrame:
    sheet = select_report_sheet(inputs)
    a2 = inputs.workbook_cells.where((F.col("row") == 2) & (F.col("col") == 1)).select(
        "delivery_id", "sheet", F.col("value").alias("a2")
    )
    a2 = a2.groupBy("delivery_id", F.col("sheet").alias("report_sheet")).agg(F.max("a2").alias("a2"))
    j = sheet.join(a2, ["delivery_id", "report_sheet"], "left")
    date = parse_report_date(F.col("a2"), "production")
    error = (
        F.when(F.col("report_sheet").isNull(), F.lit("no current or prior annual table sheet"))
        .when(F.col("a2").isNull() | (strip_ws(F.col("a2")) == ""), F.lit("report date cell A2 is empty"))
        .when(date.isNull(), F.lit("report date cell A2 does not parse"))
    )
    return reuse(j.join(latest_production_month(inputs), "delivery_id", "left").select(
        "delivery_id", "report_sheet", F.col("a2").alias("report_label"), date.alias("report_date"),
        "latest_data_month", error.alias("error"),
    ))


# ---------------------------------------------------------------------------
# Rail export sheet
# ---------------------------------------------------------------------------

@memoized
def rail_headers(inputs: Inputs) -> DataFrame:
    cells = _cells(inputs, "rail_xlsx", RAIL_SHEET).where(
        (F.col("row") == RAIL_HEADER_ROW) & F.col("col").between(RAIL_FIRST_COL, RAIL_LAST_COL)
    )
    named = cells.select("delivery_id", "col", rail_header_name(F.col("value")).alias("raw_name"))
    known = F.col("raw_name").isin(*RAIL_COLUMNS[:5])
    return reuse(named).select(
        "delivery_id", "col", "raw_name",
        F.when(known, F.col("raw_name")).when(F.col("col") == RAIL_LAST_COL, F.lit("share_pct")).alias("name"),
    )


@memoized
def rail_sheet_table(inputs: Inputs) -> DataFrame:
    """Export sheet as a table: rows after row 8 with a cell in B:G, named by the row-8 header."""
    cells = _cells(inputs, "rail_xlsx", RAIL_SHEET).where(
        (F.col("row") > RAIL_HEADER_ROW) & F.col("col").between(RAIL_FIRST_COL, RAIL_LAST_COL)
    )
    header = rail_headers(inputs).where(F.col("name").isNotNull()).select("delivery_id", "col", "name")
    data = cells.join(header, ["delivery_id", "col"], "left")
    return reuse(data.groupBy("delivery_id", F.col("row").alias("sheet_row")).agg(*_fold(data, RAIL_COLUMNS)))


@memoized
def rail_header_status(inputs: Inputs) -> DataFrame:
    names = rail_headers(inputs).groupBy("delivery_id").agg(F.collect_set("name").alias("names"))
    ids = workbook_deliveries(inputs, "rail_xlsx").select("delivery_id")
    required = F.array(*[F.lit(n) for n in RAIL_REQUIRED])
    have = F.coalesce(F.col("names"), F.array().cast("array<string>"))
    return ids.join(names, "delivery_id", "left").select("delivery_id", (F.size(F.array_except(required, have)) == 0).alias("headers_ok"))


@memoized
def forward_fill_year(inputs: Inputs) -> DataFrame:
    """Rows with a volume, with the last written year carried down (a year on a dropped row is lost).

    The window is one workbook's export sheet, bounded by the sheet size.
    """
    rows = rail_sheet_table(inputs).where(F.col("volume_m3_per_day").isNotNull())
    w = Window.partitionBy("delivery_id").orderBy("sheet_row").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("year_filled", F.last("year", ignorenulls=True).over(w))


@memoized
def _rail_rows(inputs: Inputs) -> DataFrame:
    """Checked rail rows: filled year, month validity, claims and the first failing rule."""
    ok = rail_header_status(inputs).where("headers_ok").select("delivery_id")
    rows = forward_fill_year(inputs).join(ok, "delivery_id", "left_semi")
    month_num = month_name_number(F.col("month"))
    year_ok = is_integer_text(F.col("year_filled")) & F.col("year_filled").isNotNull()
    year_v = integer_value(F.col("year_filled"))
    candidate = month_num.isNotNull() & year_ok
    rows = rows.withColumn("month_num", month_num).withColumn("year_value", year_v).withColumn("candidate", candidate)
    rank = F.row_number().over(Window.partitionBy("delivery_id", "year_value", "month_num", "candidate").orderBy("sheet_row"))
    rows = rows.withColumn("claims", F.col("candidate") & (rank == 1))
    volume = parse_decimal(F.col("volume_m3_per_day"))
    rule = (
        F.when(F.col("month_num").isNull(), F.lit("month"))
        .when(~F.col("claims"), F.lit("year_month"))
        .when(~F.coalesce(volume >= 0, F.lit(False)), F.lit("volume_m3_per_day"))
    )
    return reuse(rows.withColumn("rule", rule).withColumn("volume", volume).withColumn(
        "date", month_name_date(F.col("year_filled"), F.col("month"))
    ))


def check_rail_rows(inputs: Inputs) -> DataFrame:
    return _rail_rows(inputs).where(F.col("rule").isNotNull()).select("delivery_id", "sheet_row", "rule")


def month_name_dates(inputs: Inputs) -> DataFrame:
    rows = forward_fill_year(inputs)
    return rows.select("year_filled", "month").distinct().select(
        "year_filled", "month", month_name_date(F.col("year_filled"), F.col("month")).alias("date")
    )


@memoized
def latest_rail_claim(inputs: Inputs) -> DataFrame:
    """Latest claimed month per rail workbook (rows failing only the volume check count)."""
    claims = _rail_rows(inputs).where("claims")
    return claims.groupBy("delivery_id").agg(F.max("date").alias("latest_month"))


@memoized
def latest_rail_month(inputs: Inputs) -> DataFrame:
    rows = forward_fill_year(inputs)
    date = month_name_date(F.col("year_filled"), F.col("month"))
    agg = rows.groupBy("delivery_id").agg(F.max(date).alias("latest_data_month"))
    ids = workbook_deliveries(inputs, "rail_xlsx").select("delivery_id")
    return ids.join(agg, "delivery_id", "left")


@memoized
def find_update_label(inputs: Inputs) -> DataFrame:
    """The first 'last updated' label in A:H (row, then column) that holds a date or has a right neighbour."""
    cells = _cells(inputs, "rail_xlsx", RAIL_SHEET).where(F.col("col").between(1, 8))
    cells = cells.groupBy("delivery_id", "row", "col").agg(F.max("value").alias("value"))
    text = strip_ws(F.col("value"))
    labels = cells.where(text.rlike(LABEL_PATTERN)).select("delivery_id", "row", "col", text.alias("label"))
    right = cells.select("delivery_id", "row", (F.col("col") - 1).alias("col"), F.col("value").alias("neighbour"))
    j = labels.join(right, ["delivery_id", "row", "col"], "left")
    date_like = F.lit(False)
    for p in DATE_LIKE_PATTERNS:
        date_like = date_like | F.col("label").rlike(p)
    has_neighbour = F.col("neighbour").isNotNull() & (F.col("col") < 8)
    deciding = j.where(date_like | has_neighbour).withColumn("date_like", date_like)
    first = deciding.groupBy("delivery_id").agg(
        F.min_by(F.struct("label", "neighbour", "date_like"), F.struct("row", "col")).alias("f")
    )
    parsed = parse_report_date(F.when(F.col("f.date_like"), F.col("f.label")).otherwise(F.col("f.neighbour")), "rail")
    ids = workbook_deliveries(inputs, "rail_xlsx").select("delivery_id")
    return ids.join(first, "delivery_id", "left").select(
        "delivery_id", F.col("f.label").alias("report_label"), parsed.alias("report_date")
    )


@memoized
def assume_report_date(inputs: Inputs) -> DataFrame:
    """Last day of the latest claimed month, labelled 'ASSUMED:', when no label date parses."""
    found = find_update_label(inputs).where(F.col("report_date").isNull()).select("delivery_id")
    latest = latest_rail_claim(inputs).where(F.col("latest_month").isNotNull())
    day = F.last_day(F.col("latest_month"))
    return found.join(latest, "delivery_id", "inner").select(
        "delivery_id",
        day.cast("timestamp").alias("report_date"),
        F.concat(
            F.lit("ASSUMED: the workbook states no readable update date; taken as "),
            F.date_format(day, "yyyy-MM-dd"),
            F.lit(", where its newest month of data ends"),
        ).alias("report_label"),
    )


@memoized
def rail_report_metadata(inputs: Inputs) -> DataFrame:
    found = find_update_label(inputs)
    assumed = assume_report_date(inputs).select(
        "delivery_id", F.col("report_date").alias("assumed_date"), F.col("report_label").alias("assumed_label")
    )
    j = found.join(assumed, "delivery_id", "left").join(latest_rail_month(inputs), "delivery_id", "left")
    use_found = F.col("report_date").isNotNull()
    date = F.when(use_found, F.col("report_date")).otherwise(F.col("assumed_date"))
    return reuse(j).select(
        "delivery_id",
        F.lit(RAIL_SHEET).alias("report_sheet"),
        F.when(use_found, F.col("report_label")).otherwise(F.col("assumed_label")).alias("report_label"),
        date.alias("report_date"),
        "latest_data_month",
        F.when(date.isNull(), F.lit("no parseable update label and no valid month")).alias("error"),
        (~use_found & F.col("assumed_date").isNotNull()).alias("assumed"),
    )


def report_metadata(inputs: Inputs) -> DataFrame:
    prod = production_report_metadata(inputs).withColumn("assumed", F.lit(False))
    return prod.unionByName(rail_report_metadata(inputs))


def latest_data_month(inputs: Inputs) -> DataFrame:
    return latest_production_month(inputs).unionByName(latest_rail_month(inputs))


def _stale(both: DataFrame) -> DataFrame:
    stale = F.coalesce(F.to_date(F.col("report_date")) < F.col("latest_month"), F.lit(True))
    return both.select("delivery_id", "latest_month", "report_date", stale.alias("stale"))


@memoized
def production_freshness(inputs: Inputs) -> DataFrame:
    ok = production_headers(inputs).where("headers_ok").select("delivery_id")
    meta = production_report_metadata(inputs).select("delivery_id", "report_date", F.col("latest_data_month").alias("latest_month"))
    return _stale(ok.join(meta, "delivery_id", "left"))


@memoized
def rail_freshness(inputs: Inputs) -> DataFrame:
    ok = rail_header_status(inputs).where("headers_ok").select("delivery_id")
    meta = rail_report_metadata(inputs).select("delivery_id", "report_date", "assumed")
    return _stale(ok.join(latest_rail_claim(inputs), "delivery_id", "left").join(meta, "delivery_id", "left")).join(
        meta.select("delivery_id", "assumed"), "delivery_id", "left"
    )


def check_freshness(inputs: Inputs) -> DataFrame:
    """Stale when the report date falls before the latest data month, or either is missing."""
    return production_freshness(inputs).unionByName(rail_freshness(inputs).drop("assumed"))


def first_month_claims(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    """The claiming row of each month and the later valid rows repeating it."""
    prod = _production_rows(inputs, as_of).where("month_valid").select(
        "delivery_id", F.col("month_date").alias("month"), "sheet_row"
    )
    rail = _rail_rows(inputs).where("candidate").select("delivery_id", F.col("date").alias("month"), "sheet_row")
    rows = prod.unionByName(rail)
    g = rows.groupBy("delivery_id", "month").agg(F.min("sheet_row").alias("claiming_row"), F.collect_list("sheet_row").alias("all_rows"))
    return g.select(
        "delivery_id", "month", "claiming_row",
        F.array_sort(F.filter("all_rows", lambda r: r != F.col("claiming_row"))).alias("repeat_rows"),
    )


# ---------------------------------------------------------------------------
# Reports and accepted rows
# ---------------------------------------------------------------------------

def _drift(inputs: Inputs, totals: DataFrame) -> DataFrame:
    """row_count_decrease for workbooks, against the source's earlier history records."""
    d = totals.select("delivery_id", "source_name", "retrieved_at")
    prior = prior_counts(d, parse_history(inputs.count_history))
    return totals.join(prior, "delivery_id", "left").select(
        "delivery_id",
        F.coalesce(F.col("prior_rows").isNotNull() & (F.col("total_rows") < F.col("prior_rows")), F.lit(False)).alias("decreased"),
    )


def _report(rows: DataFrame, deliveries: DataFrame, headers: DataFrame, batch: DataFrame, inputs: Inputs) -> DataFrame:
    """Per-workbook report from row issue arrays, header status and batch issues.

    rows: delivery_id, issues (array of rule/occurrences/severity); batch: delivery_id, batch_issues.
    """
    per = rows.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count_if(F.exists("issues", lambda i: i["severity"] == "error")).alias("rejected"),
        F.sum(F.aggregate("issues", F.lit(0).cast("bigint"), lambda acc, i: acc + F.when(i["severity"] == "warning", i["occurrences"]).otherwise(0))).alias("row_warnings"),
    )
    counts = (
        rows.select("delivery_id", F.explode("issues").alias("i"))
        .groupBy("delivery_id", F.col("i.rule").alias("rule"))
        .agg(F.sum("i.occurrences").alias("n"))
        .groupBy("delivery_id").agg(F.map_from_entries(F.collect_list(F.struct("rule", "n"))).alias("row_counts"))
    )
    base = (
        deliveries.select("delivery_id", "source_name", "raw_filename", "file_kind", "retrieved_at")
        .join(headers, "delivery_id", "left").join(per, "delivery_id", "left")
        .join(counts, "delivery_id", "left").join(batch, "delivery_id", "left")
    )
    total = F.coalesce(F.col("data_rows"), F.lit(0)).cast("bigint")
    base = base.withColumn("total_rows", total)
    drift = _drift(inputs, base.select("delivery_id", "source_name", "retrieved_at", "total_rows"))
    base = base.join(drift, "delivery_id", "left")
    missing = ~F.coalesce(F.col("headers_ok"), F.lit(False))
    batch_issues = F.when(
        missing, F.array(F.struct(F.lit("missing_headers").alias("rule"), F.lit("error").alias("severity")))
    ).otherwise(F.coalesce(F.col("batch_issues"), F.array().cast("array<struct<rule:string,severity:string>>")))
    batch_issues = F.concat(
        batch_issues,
        F.when(F.col("decreased") & ~missing, F.array(F.struct(F.lit("row_count_decrease").alias("rule"), F.lit("warning").alias("severity")))).otherwise(
            F.array().cast("array<struct<rule:string,severity:string>>")
        ),
    )
    base = base.withColumn("all_batch", batch_issues)
    fatal = F.exists("all_batch", lambda i: i["severity"] == "error")
    rejected = F.when(missing, F.lit(0)).otherwise(F.coalesce(F.col("rejected"), F.lit(0))).cast("bigint")
    passed = F.when(missing, F.lit(0)).otherwise(F.col("total_rows") - rejected).cast("bigint")
    batch_warnings = F.size(F.filter("all_batch", lambda i: i["severity"] == "warning"))
    warned = (F.when(missing, F.lit(0)).otherwise(F.coalesce(F.col("row_warnings"), F.lit(0))) + batch_warnings).cast("bigint")
    batch_counts = F.map_from_entries(F.transform("all_batch", lambda i: F.struct(i["rule"], F.lit(1).cast("bigint"))))
    row_counts = F.when(missing, F.create_map().cast("map<string,bigint>")).otherwise(
        F.coalesce(F.col("row_counts"), F.create_map().cast("map<string,bigint>"))
    )
    return base.select(
        "delivery_id", "source_name", "raw_filename", "file_kind", "total_rows",
        passed.alias("passed_rows"), rejected.alias("rejected_rows"), warned.alias("warned_rows"),
        fatal.alias("fatal"), F.map_concat(batch_counts, row_counts).alias("issue_counts"),
        F.filter("all_batch", lambda i: i["severity"] == "error").alias("batch_errors"),
    )


@memoized
def production_rows_checked(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    """Production rows with all row issues: errors plus reconciliation warnings."""
    rows = _production_issues(_production_rows(inputs, as_of))
    recon = _reconciliation(rows).select("delivery_id", "sheet_row", F.lit(True).alias("recon"))
    rows = rows.join(recon, ["delivery_id", "sheet_row"], "left")
    warn = F.when(
        F.col("recon"), F.array(F.struct(F.lit("canada_total_reconciliation").alias("rule"), F.lit(1).cast("bigint").alias("occurrences"), F.lit("warning").alias("severity")))
    ).otherwise(F.array().cast("array<struct<rule:string,occurrences:bigint,severity:string>>"))
    return rows.withColumn("issues", F.concat("issues", warn))


@memoized
def production_report(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    d = workbook_deliveries(inputs, "production_xlsx")
    headers = production_headers(inputs).select("delivery_id", "headers_ok")
    rows = production_rows_checked(inputs, as_of)
    data_rows = production_sheet_table(inputs).select("delivery_id", "sheet_row")
    # Rows of workbooks with a broken header still count as received.
    all_rows = data_rows.join(rows.select("delivery_id", "sheet_row", "issues"), ["delivery_id", "sheet_row"], "left").select(
        "delivery_id", F.coalesce(F.col("issues"), F.array().cast("array<struct<rule:string,occurrences:bigint,severity:string>>")).alias("issues")
    )
    stale = production_freshness(inputs).where("stale").select(
        "delivery_id", F.array(F.struct(F.lit("report_date").alias("rule"), F.lit("error").alias("severity"))).alias("batch_issues")
    )
    return reuse(_report(all_rows, d, headers, stale, inputs))


@memoized
def rail_rows_checked(inputs: Inputs) -> DataFrame:
    rows = _rail_rows(inputs)
    issue = F.when(F.col("rule").isNotNull(), F.array(F.struct(F.col("rule").alias("rule"), F.lit(1).cast("bigint").alias("occurrences"), F.lit("error").alias("severity")))).otherwise(
        F.array().cast("array<struct<rule:string,occurrences:bigint,severity:string>>")
    )
    return rows.withColumn("issues", issue)


@memoized
def rail_report(inputs: Inputs) -> DataFrame:
    d = workbook_deliveries(inputs, "rail_xlsx")
    headers = rail_header_status(inputs)
    rows = rail_rows_checked(inputs).select("delivery_id", "issues")
    # Rows of workbooks with a broken header still count as received.
    unread = rail_sheet_table(inputs).join(headers.where(~F.col("headers_ok")), "delivery_id", "left_semi")
    rows = rows.unionByName(unread.select("delivery_id", F.array().cast(rows.schema["issues"].dataType).alias("issues")))
    fresh = rail_freshness(inputs)
    b = fresh.withColumn("has_month", F.col("latest_month").isNotNull())
    err = "struct<rule:string,severity:string>"
    batch = b.select(
        "delivery_id",
        F.concat(
            F.when(F.col("stale"), F.array(F.struct(F.lit("report_date").alias("rule"), F.lit("error").alias("severity")))).otherwise(F.array().cast(f"array<{err}>")),
            F.when(F.coalesce(F.col("has_month"), F.lit(False)) & F.coalesce(F.col("assumed"), F.lit(False)),
                   F.array(F.struct(F.lit("report_date_assumed").alias("rule"), F.lit("warning").alias("severity")))).otherwise(F.array().cast(f"array<{err}>")),
        ).cast(f"array<{err}>").alias("batch_issues"),
    )
    return reuse(_report(rows, d, headers, batch, inputs))


def _summary(report: DataFrame) -> DataFrame:
    return report.select("delivery_id", "raw_filename", "total_rows", "passed_rows", "rejected_rows", "warned_rows", "fatal")


def validate_production(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    return _summary(production_report(inputs, as_of))


def validate_rail(inputs: Inputs) -> DataFrame:
    return _summary(rail_report(inputs))


def accepted_production_rows(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    """Accepted history rows of non-fatal production workbooks, cells unchanged."""
    fatal = production_report(inputs, as_of).where("fatal").select("delivery_id")
    rows = production_rows_checked(inputs, as_of)
    return rows.where(~F.exists("issues", lambda i: i["severity"] == "error")).join(fatal, "delivery_id", "left_anti")


def accepted_rail_rows(inputs: Inputs) -> DataFrame:
    fatal = rail_report(inputs).where("fatal").select("delivery_id")
    return rail_rows_checked(inputs).where(F.col("rule").isNull()).join(fatal, "delivery_id", "left_anti")


def constraint_category(oil_type: Column) -> Column:
    expr = None
    for needle, category in CONSTRAINT_RULES:
        cond = oil_type.contains(needle)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit("other"))


def unpivot_production(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    rows = accepted_production_rows(inputs, as_of).select(
        "delivery_id", "sheet_row", "month", *[F.col(f"v_{c}").alias(c) for c in WESTERN]
    )
    long = rows.unpivot(["delivery_id", "sheet_row", "month"], list(WESTERN), "oil_type", "m3_per_day")
    return long.where(F.col("m3_per_day").isNotNull()).select(
        "delivery_id", "sheet_row", parse_month_label(F.col("month")).alias("month"), "oil_type", "m3_per_day"
    )


def classify_constraint(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    types = unpivot_production(inputs, as_of).select("oil_type").distinct()
    return types.select("oil_type", constraint_category(F.col("oil_type")).alias("constraint_category"))


def production_long(inputs: Inputs, as_of: _dt.date = AS_OF, transformed_at: _dt.datetime | None = None) -> DataFrame:
    from flowcheck.operators.publish import _stamp

    long = unpivot_production(inputs, as_of)
    return long.select(
        "delivery_id", "month", "oil_type", "m3_per_day", m3_to_barrels(F.col("m3_per_day")).alias("barrels_per_day"),
        constraint_category(F.col("oil_type")).alias("constraint_category"), _stamp(transformed_at).alias("date_transformed"),
    )


def rail_monthly(inputs: Inputs, transformed_at: _dt.datetime | None = None) -> DataFrame:
    from flowcheck.operators.publish import _stamp

    rows = accepted_rail_rows(inputs)
    meta = rail_report_metadata(inputs).select("delivery_id", F.col("report_date").alias("source_last_updated"))
    return rows.join(meta, "delivery_id", "left").select(
        "delivery_id", "date", F.col("volume").alias("volume_m3_per_day"),
        m3_to_barrels(F.col("volume")).alias("volume_barrels_per_day"), "source_last_updated",
        _stamp(transformed_at).alias("date_transformed"),
    )


def forward_fill_year_rows(inputs: Inputs) -> DataFrame:
    return forward_fill_year(inputs).select("delivery_id", "sheet_row", "year_filled")


def report_metadata_table(inputs: Inputs) -> DataFrame:
    return report_metadata(inputs).drop("assumed")


def parse_report_dates(inputs: Inputs) -> DataFrame:
    """Parsed report date of every rail label or neighbour text and production A2 text."""
    rail = _cells(inputs, "rail_xlsx", RAIL_SHEET).where(F.col("col").between(1, 8))
    labels = rail.where(strip_ws(F.col("value")).rlike(LABEL_PATTERN)).select("delivery_id", "row", "col")
    neighbours = rail.join(
        labels.select("delivery_id", "row", (F.col("col") + 1).alias("col")), ["delivery_id", "row", "col"], "left_semi"
    ).where(F.col("col") <= 8)
    rail_texts = rail.join(labels, ["delivery_id", "row", "col"], "left_semi").select("value").unionByName(
        neighbours.select("value")
    ).distinct()
    prod = inputs.workbook_cells.join(workbook_deliveries(inputs, "production_xlsx").select("delivery_id"), "delivery_id", "left_semi")
    a2 = prod.where(F.col("sheet").endswith(REPORT_SHEET_SUFFIX) & (F.col("row") == 2) & (F.col("col") == 1)).select("value").distinct()
    return rail_texts.select(
        F.col("value").alias("text"), F.lit("rail").alias("option_set"), parse_report_date(F.col("value"), "rail").alias("parsed")
    ).unionByName(a2.select(
        F.col("value").alias("text"), F.lit("production").alias("option_set"), parse_report_date(F.col("value"), "production").alias("parsed")
    ))


def _split(table: DataFrame, checked: DataFrame, report: DataFrame) -> DataFrame:
    """Outcome of each counted row, with its non-empty cells by column name."""
    names = [c for c in table.columns if c not in ("delivery_id", "sheet_row")]
    entries = F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).alias("cell")) for n in names])
    cells = F.map_from_entries(F.filter(entries, lambda e: e["cell"].isNotNull())).alias("cells")
    errors = F.filter("issues", lambda i: i["severity"] == "error")
    rules = F.array_sort(F.array_distinct(F.transform(errors, lambda i: i["rule"])))
    outcome = F.when(F.size("rules") > 0, "quarantined").when(F.col("fatal"), "withheld").otherwise("accepted")
    return (
        table.select("delivery_id", "sheet_row", cells)
        .join(checked.select("delivery_id", "sheet_row", rules.alias("rules")), ["delivery_id", "sheet_row"])
        .join(report.select("delivery_id", "fatal"), "delivery_id")
        .select("delivery_id", "sheet_row", outcome.alias("outcome"), "rules", "cells")
    )


def split_workbook_rows(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    """Every counted production and rail row as accepted, quarantined or withheld (sound, but of a fatal workbook).

    A rail row's year is the one carried down to it, so later steps never need a quarantined row.
    """
    ok = production_headers(inputs).where("headers_ok").select("delivery_id")
    production = _split(
        production_sheet_table(inputs).join(ok, "delivery_id", "left_semi"), production_rows_checked(inputs, as_of), production_report(inputs, as_of)
    )
    rail_table = forward_fill_year(inputs).withColumn("year", F.col("year_filled")).drop("year_filled")
    return production.unionByName(_split(rail_table, rail_rows_checked(inputs), rail_report(inputs)))
