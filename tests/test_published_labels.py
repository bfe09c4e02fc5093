"""Labels, lineage, run stamps and map tags, with values worked out by hand. All names are made up."""

import datetime as dt
import json

from pyspark.sql import functions as F

from flowcheck.functions import text
from flowcheck.operators import  publish
from flowcheck.operators import throughput as tp
from tests.builders import  delivery, make_inputs, raw_row, sound_cells

WHEN = dt.datetime(2026, 9, 3, 4, 5, 6)


def test_labels_keep_single_inner_spaces(spark):
    cases = {" Port\r\nAldis ": "Port Aldis", "Port    Aldis": "Port Aldis", "Port Aldis\t": "Port Aldis", "\n": "", "a\tb": "a\tb"}
    rows = spark.createDataFrame([(k, v) for k, v in cases.items()], "given string, cleaned string")
    assert rows.where(text.cleaned(F.col("given")) != F.col("cleaned")).collect() == []


def test_title_case(spark):
    rows = spark.createDataFrame([("HALVORSEN trunk line", "Halvorsen Trunk Line"), ("ex-dunmarrow b2b", "Ex-dunmarrow B2b")], "given string, titled string")
    assert rows.where(text.titled(F.col("given")) != F.col("titled")).collect() == []


def test_one_run_time_on_every_row(spark):
    raw = [raw_row(1, 2, **sound_cells()), raw_row(1, 3, **sound_cells(product="domestic light"))]
    inputs = make_inputs(spark, [delivery(1, "trunk", False)], raw)
    for table in (publish.flow_table, publish.capacity_table):
        assert {r.date_transformed for r in table(inputs, transformed_at=WHEN).collect()} == {WHEN}


def test_issue_counts_by_rule(spark):
    raw = [
        raw_row(1, 2, **sound_cells(nameplate_capacity="0", available_capacity="-1")), raw_row(1, 3, **sound_cells(product="oil", available_capacity="x")),
    ]
    history = [(1, '{"source_name": "trunk", "retrieved_at": "2026-08-01T00:00:00+00:00", "total_rows": 5}')]
    found = tp.issue_counts(make_inputs(spark, [delivery(1, "trunk", False), delivery(2, "trunk", False, byte_size=None)], raw, history=history))
    assert sorted((r.delivery_id, r.rule, r.severity, r.issue_count) for r in found.collect()) == [
        (1, "capacity_metric", "error", 3), (1, "product", "error", 1), (1, "row_count_decrease", "warning", 1),
        (2, "file_missing", "error", 1), (2, "row_count_decrease", "warning", 1),
    ]
