"""Frames that feed several branches are kept in the shared folder, not in memory. All rows are made up."""

import os

from pyspark.sql import functions as F

from flowcheck.functions.numbers import parse_decimal
from flowcheck.functions.text import cleaned, normalized
from flowcheck.operators import publish, reports
from flowcheck.operators import throughput as tp
from flowcheck.operators import workbooks as wb
from flowcheck.session import released, reuse
from flowcheck.sources.tables import Inputs
from tests.builders import delivery, make_inputs, raw_row, sound_cells


def test_reports_and_published_rows_hold_nothing_in_memory(spark):
    lines = [raw_row(1, 2, **sound_cells()), raw_row(1, 3, **sound_cells(product="domestic light", throughput="x"))]
    inputs = make_inputs(spark, [delivery(1, "trunk", False)], lines)
    spark.catalog.clearCache()
    assert {r.rule: r.issue_count for r in tp.issue_counts(inputs).collect()} == {"throughput": 1}
    extras = reports.delivery_report_extras(inputs).first()
    assert (extras.rejected_rows, extras.failed_sample) == (1, [3])
    assert publish.typed_accepted(inputs).count() == 1
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0


def test_released_removes_only_what_the_block_kept(spark):
    outside = reuse(spark.range(3))
    with released():
        inside = reuse(spark.range(5).withColumn("m", F.create_map(F.lit("a"), "id")))
        folder = inside.inputFiles()[0].removeprefix("file://").rsplit("/", 1)[0]
        assert inside.count() == 5 and os.path.isdir(folder)
    assert not os.path.exists(folder)
    assert outside.count() == 3


def test_cells_without_odd_white_space_read_like_the_others(spark):
    cells = ["", None, "a b", "a  b", " a\t", "a b", "12", "12\n", "12 ", " .5 ", "1e999", "1d"]
    x = F.col("x")
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, x string").orderBy("i").select(normalized(x), cleaned(x), parse_decimal(x)).collect()
    assert [tuple(r) for r in rows] == [
        ("", "", None), ("", None, None), ("a b", "a b", None), ("a b", "a b", None), ("a", "a", None), ("a b", "a b", None),
        ("12", "12", 12.0), ("12", "12", 12.0), ("12", "12", 12.0), (".5", ".5", 0.5), ("1e999", "1e999", None), ("1d", "1d", None),
    ]


def test_workbook_reports_are_worked_out_once(spark, capsys):
    inputs = make_inputs(spark, [delivery(1, "trunk", False, file_kind="production_xlsx"), delivery(2, "trunk", False, file_kind="rail_xlsx")], [])
    for report in (wb.production_report(inputs), wb.rail_report(inputs)):
        assert [row.fatal for row in report.collect()] == [True]
        report.explain()
        assert "Join" not in capsys.readouterr().out


def test_tasks_that_look_for_repeated_keys_hold_few_rows(spark, monkeypatch):
    monkeypatch.setattr(tp, "ROWS_PER_TASK", 2)
    lines = [raw_row(1, line, **sound_cells(throughput=str(line))) for line in range(2, 15)]
    checked = tp.checked_rows(make_inputs(spark, [delivery(1, "trunk", False)], lines))
    assert checked.rdd.getNumPartitions() == 7
    assert {row.group_size for row in checked.collect()} == {13}


def test_one_task_reads_few_bytes_of_a_landed_table(spark, scratch_dir):
    table = f"{scratch_dir}/pipeline_sources.parquet"
    spark.range(12_000_000).select(F.xxhash64("id").alias("x")).coalesce(1).write.option("parquet.block.size", 4 << 20).parquet(table)
    assert Inputs(spark, scratch_dir).pipeline_sources.rdd.getNumPartitions() > 8
