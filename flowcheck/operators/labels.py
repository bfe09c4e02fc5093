"""Label, header and measure-text dictionaries: one row per distinct delivered text.

These tables document how every delivered text is read. Each is a projection
plus a distinct (a partial aggregate), so its size follows the number of
distinct texts, not the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcheck.functions.numbers import (
    m3_to_barrels,
    nonnegative,
    parse_decimal,
    positive,
    thousand_m3_to_barrels,
    thousand_m3_to_m3,
)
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
from flowcheck.operators.workbooks import (
    HIST_SHEET,
    RAIL_FIRST_COL,
    RAIL_HEADER_ROW,
    RAIL_LAST_COL,
    RAIL_SHEET,
    production_header_name,
    rail_header_name,
    throughput_header_name,
    workbook_deliveries,
)
from flowcheck.sources.tables import Inputs

LABEL_COLUMNS = ("pipeline", "key_point", "trade_type", "direction_of_flow", "product")


def _distinct_texts(df: DataFrame, columns: tuple[str, ...], name: str = "raw") -> DataFrame:
    texts = df.select(F.explode(F.array(*[F.col(c) for c in columns])).alias(name))
    return texts.where(F.col(name).isNotNull()).distinct()


def clean_label_text(inputs: Inputs) -> DataFrame:
    raw = _distinct_texts(inputs.throughput_raw, LABEL_COLUMNS)
    c = cleaned(F.col("raw"))
    return raw.select("raw", normalized(F.col("raw")).alias("normalized"), c.alias("cleaned"), titled(c).alias("titled"))


def clean_variance_reasons(inputs: Inputs) -> DataFrame:
    raw = _distinct_texts(inputs.throughput_raw, ("reason_for_variance",))
    return raw.select("raw", clean_variance_reason(F.col("raw")).alias("cleaned"))


def standardize_labels(inputs: Inputs) -> DataFrame:
    """Published standard forms of each feed's cleaned key points, trade types, products and bases."""
    rows = tp.rows_with_contract(inputs, sound_only=False)
    kinds = F.array(
        F.struct(F.lit("key_point").alias("kind"), cleaned(F.col("key_point")).alias("original")),
        F.struct(F.lit("trade_type").alias("kind"), cleaned(F.col("trade_type")).alias("original")),
        F.struct(F.lit("product").alias("kind"), cleaned(F.col("product")).alias("original")),
    )
    labels = (
        rows.select("source_name", "boundary_key_point", "boundary_slug", F.explode(kinds).alias("k"))
        .select("source_name", "boundary_key_point", "boundary_slug", "k.kind", "k.original")
        .where(F.col("original").isNotNull() & (F.col("original") != ""))
        .distinct()
    )
    basis = labels.where(F.col("kind") == "key_point").withColumn("kind", F.lit("capacity_basis"))
    both = labels.unionByName(basis)
    original = F.col("original")
    standard = (
        F.when(F.col("kind") == "key_point", key_point_standard(original, F.col("boundary_key_point"), F.col("boundary_slug")))
        .when(F.col("kind") == "trade_type", trade_type_standard(original))
        .when(F.col("kind") == "product", product_token(original))
        .otherwise(capacity_basis_standard(original, F.col("boundary_key_point"), F.col("boundary_slug")))
    )
    return both.select("source_name", "kind", "original", standard.alias("standard"))


def parse_measure_text(inputs: Inputs) -> DataFrame:
    raw = _distinct_texts(inputs.throughput_raw, tp.MEASURE_COLUMNS, "text")
    cells = inputs.workbook_cells.select(F.col("value").alias("text")).where(F.col("text").isNotNull())
    texts = raw.unionByName(cells).distinct()
    value = parse_decimal(F.col("text"))
    return texts.select("text", value.alias("value"), nonnegative(value).alias("nonnegative"), positive(value).alias("positive"))


def unit_conversions(inputs: Inputs) -> DataFrame:
    cols = ("throughput", "committed_volumes", "uncommitted_volumes", "available_capacity")
    values = inputs.throughput_raw.select(F.explode(F.array(*[parse_decimal(F.col(c)) for c in cols])).alias("x"))
    xs = values.where(F.col("x").isNotNull()).distinct()
    return xs.select(
        "x", thousand_m3_to_m3(F.col("x")).alias("m3_d"), thousand_m3_to_barrels(F.col("x")).alias("barrels_d"),
        m3_to_barrels(F.col("x")).alias("barrels_from_m3"),
    )


def normalize_headers(inputs: Inputs) -> DataFrame:
    """Every delivered header cell with its snake_case name, in the three source styles."""
    csv = inputs.deliveries.where((F.col("file_kind") == "throughput_csv") & F.col("header").isNotNull()).select(
        "delivery_id", F.posexplode(tp._header_names(F.col("header"))).alias("pos", "raw_name")
    ).select("delivery_id", (F.col("pos") + 1).cast("int").alias("position"), "raw_name",
             throughput_header_name(F.col("raw_name")).alias("normalized_name"))
    cells = inputs.workbook_cells
    prod_ids = workbook_deliveries(inputs, "production_xlsx").select("delivery_id")
    rail_ids = workbook_deliveries(inputs, "rail_xlsx").select("delivery_id")
    prod = (
        cells.where((F.col("sheet") == HIST_SHEET) & (F.col("row") == 1)).join(prod_ids, "delivery_id", "left_semi")
        .groupBy("delivery_id", "col").agg(F.max("value").alias("raw_name"))
        .select("delivery_id", F.col("col").alias("position"), "raw_name", production_header_name(F.col("raw_name")).alias("normalized_name"))
    )
    rail = (
        cells.where((F.col("sheet") == RAIL_SHEET) & (F.col("row") == RAIL_HEADER_ROW) & F.col("col").between(RAIL_FIRST_COL, RAIL_LAST_COL))
        .join(rail_ids, "delivery_id", "left_semi")
        .groupBy("delivery_id", "col").agg(F.max("value").alias("raw_name"))
        .select("delivery_id", (F.col("col") - RAIL_FIRST_COL + 1).alias("position"), "raw_name",
                rail_header_name(F.col("raw_name")).alias("normalized_name"))
    )
    return csv.unionByName(prod).unionByName(rail)
