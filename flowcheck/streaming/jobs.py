"""Structured Streaming versions of the ledger, history and validation jobs.

Each job reads a landed table as a stream, keeps its progress and state in a
checkpoint under the session's shared checkpoint folder, and ends with the same
result as the batch job over the whole table:

* the latest retrieval is a streaming aggregate (``max_by`` over ``seq``), so a
  back-dated append still wins and nothing is dropped for lateness;
* row-count history records are appended once per delivery: the sink writes one
  folder per micro-batch id, so a replayed batch overwrites itself;
* validation counts and monthly flow totals are recomputed per micro-batch only
  for the deliveries whose lines arrived in it, from all lines landed so far, so
  duplicate keys split across micro-batches are still seen together.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcheck.operators import publish
from flowcheck.operators import throughput as tp
from flowcheck.operators.lineage import LEDGER_COLUMNS
from flowcheck.session import AS_OF, state_root
from flowcheck.sources.history import parse_history
from flowcheck.sources.tables import Inputs


# Landed bytes that one micro-batch takes; a larger file is a micro-batch of its own.
BATCH_BYTES = str(1 << 30)


def _run_dir(spark: SparkSession, name: str) -> str:
    return os.path.join(state_root(spark), f"{name}-{_dt.datetime.now().strftime('%Y%m%dT%H%M%S%f')}")


def _stream(spark: SparkSession, base_dir: str, name: str, most: tuple[str, str] = ("maxBytesPerTrigger", BATCH_BYTES)) -> DataFrame:
    """A landed table as a stream whose micro-batches hold at most so many files or bytes."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    landed = spark.read.parquet(path)
    if any(not file.endswith(f"/{name}.parquet") for file in landed.inputFiles()):
        return spark.readStream.schema(landed.schema).option(*most).parquet(path)
    # A table landed as one file: watch its folder for files of that name.
    return (
        spark.readStream.schema(landed.schema).option(*most)
        .option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    )


def stream_latest_retrieval(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Latest retrieval per source and file, maintained from the ledger read as a stream."""
    run_dir = run_dir or _run_dir(spark, "latest-retrieval")
    table = os.path.join(run_dir, "table")
    ledger = _stream(spark, base_dir, "retrievals")
    latest = ledger.groupBy("source_name", "raw_filename").agg(
        F.max_by(F.struct(*[F.col(c) for c in LEDGER_COLUMNS]), F.col("seq")).alias("r")
    ).select(*[F.col(f"r.{c}").alias(c) for c in ("source_name", "raw_filename", "seq", "date_retrieved_utc", "run_id", "run_type")])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    query = (
        latest.writeStream.outputMode("complete").foreachBatch(write)
        .option("checkpointLocation", os.path.join(run_dir, "checkpoint"))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.parquet(table)


def stream_row_count_history(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """One history record per throughput delivery as deliveries arrive, with drift against prior history.

    Prior counts come from the landed history only, never from records this job writes.
    """
    run_dir = run_dir or _run_dir(spark, "row-count-history")
    sink = os.path.join(run_dir, "records")
    static = Inputs(spark, base_dir)
    counts = tp.raw_row_counts(static.throughput_raw)
    history = parse_history(static.count_history)
    arriving = _stream(spark, base_dir, "deliveries").where(F.col("file_kind") == "throughput_csv")

    def write(batch: DataFrame, batch_id: int) -> None:
        d = batch.join(counts, "delivery_id", "left").select(
            "delivery_id", "source_name", "raw_filename", "retrieved_at",
            F.when(F.col("byte_size").isNull() | F.col("header").isNull(), F.lit(0))
            .otherwise(F.coalesce(F.col("raw_rows"), F.lit(0))).cast("bigint").alias("total_rows"),
        )
        prior = tp.prior_counts(d.select("delivery_id", "source_name", "retrieved_at"), history)
        out = d.join(prior, "delivery_id", "left").withColumn(
            "decreased", F.coalesce(F.col("prior_rows").isNotNull() & (F.col("total_rows") < F.col("prior_rows")), F.lit(False))
        )
        # One folder per batch id: a replayed batch replaces its own records.
        out.write.mode("overwrite").parquet(os.path.join(sink, f"batch={batch_id}"))

    query = (
        arriving.writeStream.foreachBatch(write)
        .option("checkpointLocation", os.path.join(run_dir, "checkpoint"))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.parquet(sink).select("delivery_id", "source_name", "total_rows", "prior_rows", "decreased")


def _delivery_scoped(spark: SparkSession, base_dir: str, run_dir: str, compute, name: str) -> DataFrame:
    """Land arriving lines, then recompute ``compute(inputs)`` for the deliveries they touch.

    Each micro-batch adds one folder of results, and of each delivery those of its last micro-batch
    count. So files grow with the micro-batches, not with the deliveries. As a delivery's lines are
    read again when more of them arrive, a micro-batch takes many small files at once.
    """
    landed = os.path.join(run_dir, "landed")
    result = os.path.join(run_dir, name)
    static = Inputs(spark, base_dir)
    lines = _stream(spark, base_dir, "throughput_raw", ("maxBytesPerTrigger", BATCH_BYTES))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(landed, f"batch={batch_id}"))
        touched = batch.select("delivery_id").distinct()
        so_far = spark.read.parquet(landed).drop("batch").join(touched, "delivery_id", "left_semi")
        inputs = Inputs.of(
            spark, base_dir,
            throughput_raw=so_far,
            deliveries=static.deliveries.join(touched, "delivery_id", "left_semi"),
            pipeline_sources=static.pipeline_sources,
            count_history=static.count_history,
        )
        # A delivery without any result left gets a row of NULLs, which replaces its earlier results.
        out = touched.join(compute(inputs), "delivery_id", "left")
        out.write.mode("overwrite").parquet(os.path.join(result, f"batch={batch_id}"))

    query = (
        lines.writeStream.foreachBatch(write)
        .option("checkpointLocation", os.path.join(run_dir, "checkpoint"))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    results = spark.read.parquet(result)
    last = results.groupBy("delivery_id").agg(F.max("batch").alias("batch"))
    return results.join(last, ["delivery_id", "batch"], "left_semi").drop("batch")


def stream_validate_throughput(spark: SparkSession, base_dir: str, run_dir: str | None = None, as_of: _dt.date = AS_OF) -> DataFrame:
    """Per-delivery validation counts kept current as throughput lines arrive.

    Deliveries without any line (missing, unreadable or header-only files) are
    reported from the delivery table alone, as in the batch job.
    """
    run_dir = run_dir or _run_dir(spark, "validate-throughput")
    streamed = _delivery_scoped(spark, base_dir, run_dir, lambda i: tp.validate_throughput(i, as_of), "validation")
    static = Inputs(spark, base_dir)
    without_lines = tp.validate_throughput(
        Inputs.of(
            spark, base_dir,
            throughput_raw=static.throughput_raw.limit(0),
            deliveries=static.deliveries.join(streamed.select("delivery_id"), "delivery_id", "left_anti"),
            pipeline_sources=static.pipeline_sources,
            count_history=static.count_history,
        ),
        as_of,
    )
    cols = ["delivery_id", "source_name", "raw_filename", "total_rows", "passed_rows", "rejected_rows", "warned_rows", "fatal"]
    return streamed.select(*cols).unionByName(without_lines.select(*cols))


def stream_monthly_flow_totals(spark: SparkSession, base_dir: str, run_dir: str | None = None, as_of: _dt.date = AS_OF) -> DataFrame:
    """Monthly flow totals per delivery and pipeline, kept current as lines arrive (late months included)."""
    run_dir = run_dir or _run_dir(spark, "monthly-flow")

    def totals(inputs: Inputs) -> DataFrame:
        return monthly_flow_totals(publish.flow_rows(publish.typed_once(inputs, as_of)))

    totals_now = _delivery_scoped(spark, base_dir, run_dir, totals, "totals").where(F.col("flow_rows").isNotNull())
    return totals_now.select("delivery_id", "pipeline_id", "date", "total_m3_d", "flow_rows")


def monthly_flow_totals(flow: DataFrame) -> DataFrame:
    return flow.groupBy("delivery_id", "pipeline_id", "date").agg(
        F.sum("throughput_m3_d").alias("total_m3_d"), F.count(F.lit(1)).alias("flow_rows")
    )
