"""The row-count history: JSON lines appended once per validated delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def parse_history(lines: DataFrame) -> DataFrame:
    """Typed history rows from a ``(seq, line)`` table, skipping malformed lines.

    A line counts when it is one JSON object whose ``total_rows`` is an integer (or a
    text of decimal digits) and whose ``source_name`` is text. Blank and truncated
    lines are skipped silently; extra keys are ignored.
    """
    # Inside brackets, anything after the object makes the whole line invalid or a second element.
    whole = F.try_parse_json(F.concat(F.lit("["), F.col("line"), F.lit("]")))
    parsed = lines.select(F.col("seq").cast("bigint").alias("seq"), whole.alias("v"))

    def typed(name: str):
        return F.schema_of_variant(F.try_variant_get("v", f"$[0].{name}", "variant"))

    def text(name: str):
        return F.when(typed(name) == "STRING", F.try_variant_get("v", f"$[0].{name}", "string"))

    digits = text("total_rows")
    total = F.when(typed("total_rows") == "BIGINT", F.try_variant_get("v", "$[0].total_rows", "bigint")).when(
        digits.rlike(r"^[0-9]+\z"), digits.try_cast("bigint")
    )
    return parsed.where(F.try_variant_get("v", "$[1]", "variant").isNull()).select(
        "seq",
        text("source_name").alias("source_name"),
        text("raw_filename").alias("raw_filename"),
        text("retrieved_at").try_cast("timestamp").alias("retrieved_at"),
        total.alias("total_rows"),
    ).where(F.col("source_name").isNotNull() & F.col("total_rows").isNotNull())
