"""Validation of any feed by a contract that is handed over as data.

A contract names the columns a feed must have, its unique key and its rules. A rule is a condition
that sound rows meet: SQL text (so that contracts can be kept in a file or a table) or any Spark
column. Conditions see text with white-space runs as one space, trimmed and NULL as '', and numbers
as NULL where they are not finite; a condition that is not true, NULL included, is broken. Rows
themselves are never altered.

All rules of a feed are one projection over its rows. Repeated keys are counted first, so only keys
that do repeat meet the rows again, and a key that a third of all rows share is a single count.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from flowcheck.functions.text import normalized
from flowcheck.sources.commits import commit

DUPLICATE_RULE = "duplicate_key"
HEADERS_RULE = "missing_headers"
REJECTED = "feed string, key_values array<string>, rules array<string>"


@dataclass(frozen=True)
class Contract:
    """What a feed promises. The columns of the unique key are always required."""

    feed: str
    unique_key: tuple[str, ...] = ()
    rules: dict[str, str | Column] = field(default_factory=dict)
    required: tuple[str, ...] = ()

    def missing(self, columns: list[str]) -> list[str]:
        return sorted({*self.required, *self.unique_key} - set(columns))


def _seen(rows: DataFrame) -> list[Column]:
    """The columns as conditions and keys see them."""
    def one(name: str, kind) -> Column:
        column = F.col(f"`{name}`")
        if isinstance(kind, StringType):
            return normalized(column)
        if isinstance(kind, (DoubleType, FloatType)):
            return F.when(~F.isnan(column) & (F.abs(column) != float("inf")), column)
        return column

    return [one(f.name, f.dataType).alias(f.name) for f in rows.schema]


def check_rows(rows: DataFrame, contract: Contract) -> DataFrame:
    """Return each row unchanged as ``row``, with ``key_values`` (as text) and ``rules``, the sorted rules it breaks."""
    keys = [F.col(f"_row.`{c}`").cast("string") for c in contract.unique_key]
    # Conditions are resolved against the seen columns alone, so the row itself waits in a struct.
    seen = rows.select(F.struct(*[f"`{c}`" for c in rows.columns]).alias("_row"), F.struct(*_seen(rows)).alias("_seen")).select("_row", "_seen.*", "_seen")
    broken = [
        F.when(~F.coalesce(F.expr(rule) if isinstance(rule, str) else rule, F.lit(False)), F.lit(name)) for name, rule in contract.rules.items()
    ]
    checked = seen.select(
        F.col("_row").alias("row"), F.array(*keys).cast("array<string>").alias("key_values"), F.array(*broken).cast("array<string>").alias("broken"),
        F.struct(*[F.col(f"_seen.`{c}`") for c in contract.unique_key] or [F.lit(0)]).alias("key"),
    )
    repeated = F.lit(None).cast("string")
    if contract.unique_key:
        twice = checked.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("key").alias("shared"))
        checked = checked.join(twice, F.col("key").eqNullSafe(F.col("shared")), "left")
        repeated = F.when(F.col("shared").isNotNull(), F.lit(DUPLICATE_RULE))
    rules = F.array_sort(F.array_compact(F.concat("broken", F.array(repeated))))
    return checked.select("row", "key_values", rules.alias("rules"))


def validate_feeds(spark: SparkSession, feeds: list[tuple[Contract, DataFrame]], out_dir: str) -> DataFrame:
    """Check each feed by its contract and return its rejected rows: feed, key_values and rules.

    Under ``out_dir``, ``checked/<feed>`` gets every row unchanged, accepted and quarantined ones in
    folders of their own (see ``stored_rows``), and ``report`` the rows received, passed and rejected
    of each feed. A feed that lacks a required column is rejected whole, in one row without a key.
    """
    rejected, reports = spark.createDataFrame([], REJECTED), []
    for contract, rows in feeds:
        if contract.missing(rows.columns):
            found = spark.createDataFrame([(contract.feed, None, [HEADERS_RULE])], REJECTED)
            counts = rows.agg(F.count(F.lit(1)).alias("received"), F.lit(0).cast("long").alias("passed"), F.count(F.lit(1)).alias("rejected"))
        else:
            outcome = F.when(F.size("rules") > 0, F.lit("quarantined")).otherwise(F.lit("accepted"))
            checked = check_rows(rows, contract).withColumn("outcome", outcome)
            stored = spark.read.schema(checked.schema).parquet(commit(checked, f"{out_dir}/checked/{contract.feed}", by=("outcome",)))
            found = stored.where("outcome = 'quarantined'").select(F.lit(contract.feed).alias("feed"), "key_values", "rules")
            passed = F.count_if(F.col("outcome") == "accepted")
            counts = stored.agg(F.count(F.lit(1)).alias("received"), passed.alias("passed"), (F.count(F.lit(1)) - passed).alias("rejected"))
        rejected = rejected.unionByName(found)
        reports.append(counts.select(F.lit(contract.feed).alias("feed"), "received", "passed", "rejected"))
    if reports:
        whole = reports[0]
        for one in reports[1:]:
            whole = whole.unionByName(one)
        commit(whole.coalesce(1), f"{out_dir}/report")
    return rejected


def stored_rows(stored: DataFrame, outcome: str) -> DataFrame:
    """The ``accepted`` or ``quarantined`` rows of one write under ``checked/<feed>``, as they were received."""
    return stored.where(F.col("outcome") == outcome).select("row.*")
