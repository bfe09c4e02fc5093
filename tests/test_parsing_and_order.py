"""Text parsers, header names and row numbering on made-up values."""

import datetime as dt

from pyspark.sql import functions as F

from flowcheck.functions import dates
from flowcheck.operators.workbooks import rail_header_name, validate_rail
from flowcheck.sources.history import parse_history
from tests.builders import make_inputs


def parsed(spark, parse, values):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in rows.orderBy("i").select(parse(F.col("v"))).collect()]


def test_dates_are_matched_to_the_last_character(spark):
    assert parsed(spark, dates.ymd_date, ["2024-2-29", "2024-02-29\n", "0000-01-01", "2023-02-29"]) == [dt.date(2024, 2, 29), None, None, None]
    assert parsed(spark, dates.parse_month_label, ["Jan-25", "Jan-25\n", "Jan-69"]) == [dt.date(2025, 1, 1), None, dt.date(1969, 1, 1)]


def test_serials_reach_the_last_date(spark):
    assert parsed(spark, dates.serial_day, ["46261", "2958465.9", "2958466"]) == [dt.date(2026, 8, 27), dt.date(9999, 12, 31), None]


def test_report_dates_with_any_white_space(spark):
    texts = ["Last updated: August\u00a027th,\u2003 2026", "data of 27\u00a0August\u00a02026", "2026/8/27 (revised)", "soon"]
    assert parsed(spark, dates.parse_report_date, texts) == [dt.datetime(2026, 8, 27)] * 3 + [None]


def test_rail_header_names(spark):
    names = ["Share (%)", "Volume\n(m\u00b3 per day)", "Volume (m\u00b3 per day)"]
    assert parsed(spark, rail_header_name, names) == ["share_%", "volume_m3_per_day", "volume_m3_per_day"]


def test_rail_workbook_without_a_month_column_counts_its_rows(spark):
    sheet = "CrudeOilExportsByRail"
    cells = [(5, sheet, 8, 2, "Year"), (5, sheet, 8, 4, "Volume (m3 per day)"), (5, sheet, 9, 2, "2026"), (5, sheet, 10, 4, "12")]
    book = (5, "rail_exports", "rail.xlsx", "rail_xlsx", "raw/rail.xlsx", dt.datetime(2026, 9, 1), "run-5", "scheduled", 10, None)
    row = validate_rail(make_inputs(spark, [book], [], cells=cells)).first()
    assert (row.total_rows, row.passed_rows, row.rejected_rows, row.fatal) == (2, 0, 0, True)


def test_history_takes_only_whole_objects(spark):
    good = '{"source_name": "a", "total_rows": %s, "extra": [1]}'
    lines = [good % 7, good % '"8"', good % '"-5"', good % 1.5, good % 7 + " {}", good % 7 + "}", '{"source_name": 3, "total_rows": 1}', "", '{"source_name": "a"']
    rows = spark.createDataFrame(list(enumerate(lines)), "seq bigint, line string")
    assert [(r.seq, r.total_rows) for r in parse_history(rows).orderBy("seq").collect()] == [(0, 7), (1, 8)]
