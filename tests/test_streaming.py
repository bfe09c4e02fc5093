"""Streaming totals stay equal to the batch job when a later file changes what is accepted. All lines are made up."""

import os

from flowcheck.operators import publish
from flowcheck.streaming import jobs
from tests.builders import delivery, make_inputs, raw_row, sound_cells


def test_late_duplicate_empties_a_delivery(spark, scratch_dir):
    lines = [
        [raw_row(1, 2, **sound_cells()), raw_row(2, 2, **sound_cells(throughput="5"))],
        [raw_row(1, 3, **sound_cells())],  # the copy makes both lines of delivery 1 invalid
        [raw_row(2, 3, **sound_cells(product="domestic light", throughput="7"))],
    ]
    inputs = make_inputs(spark, [delivery(1, "trunk", False), delivery(2, "trunk", False)], [row for part in lines for row in part])
    for name in ("pipeline_sources", "deliveries", "count_history"):
        inputs.table(name).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    landing = os.path.join(scratch_dir, "throughput_raw.parquet")
    run_dir = os.path.join(scratch_dir, "state")
    for part in lines:  # the job stops and starts again between arrivals
        spark.createDataFrame(part, inputs.throughput_raw.schema).coalesce(1).write.mode("append").parquet(landing)
        streamed = jobs.stream_monthly_flow_totals(spark, scratch_dir, run_dir)
    batch = jobs.monthly_flow_totals(publish.flow_rows(publish.typed_accepted(inputs)))
    found = sorted(tuple(r) for r in streamed.collect())
    assert found == sorted(tuple(r) for r in batch.select(streamed.columns).collect())
    assert {r[0] for r in found} == {2}


def test_files_grow_with_the_batches_not_with_the_deliveries(spark, scratch_dir):
    ids = range(1, 41)
    inputs = make_inputs(spark, [delivery(i, "trunk", False) for i in ids], [raw_row(i, 2, **sound_cells()) for i in ids])
    for name in ("pipeline_sources", "deliveries", "count_history"):
        inputs.table(name).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    inputs.throughput_raw.repartition(8).write.parquet(os.path.join(scratch_dir, "throughput_raw.parquet"))
    run_dir = os.path.join(scratch_dir, "state")
    assert jobs.stream_monthly_flow_totals(spark, scratch_dir, run_dir).count() == 40
    files = [name for _, _, names in os.walk(os.path.join(run_dir, "totals")) for name in names if name.endswith(".parquet")]
    assert len(files) < 20
    assert len([name for name in os.listdir(os.path.join(run_dir, "landed")) if name.startswith("batch=")]) == 1


def test_ledger_files_that_wait_together_are_one_batch(spark, scratch_dir):
    ledger = spark.range(1, 13).selectExpr(
        "id AS seq", "'trunk' AS source_name", "concat('file', id % 3) AS raw_filename", "'2025-01-01T00:00:00+00:00' AS date_retrieved_utc",
        "'run' AS run_id", "'forced' AS run_type",
    )
    ledger.repartition(6).write.parquet(os.path.join(scratch_dir, "retrievals.parquet"))
    run_dir = os.path.join(scratch_dir, "state")
    latest = jobs.stream_latest_retrieval(spark, scratch_dir, run_dir)
    assert sorted(row.seq for row in latest.collect()) == [10, 11, 12]
    assert len([name for name in os.listdir(os.path.join(run_dir, "checkpoint", "commits")) if name.isdigit()]) == 1
