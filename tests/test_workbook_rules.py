"""Production and rail workbooks: made-up cells, with results worked out by hand."""

import datetime as dt

import pytest

from flowcheck.operators import workbooks as wb
from tests.builders import make_inputs

RETRIEVED = dt.datetime(2026, 9, 1, 12)


def book(number, kind):
    return (number, kind, f"{kind}.xlsx", f"{kind}_xlsx", f"raw/{number}.xlsx", RETRIEVED, f"run-{number}", "scheduled", 10, None)


def production(number, rows, report_date="46261"):
    """Cells of a history sheet; each row is (month, total, changed measures), other components are 1."""
    cells = [(number, wb.HIST_SHEET, 1, i + 1, name.replace("_", " ").upper()) for i, name in enumerate(wb.PRODUCTION_COLUMNS)]
    for row, (month, total, changed) in enumerate(rows, 2):
        values = {"month": month, **dict.fromkeys(wb.COMPONENTS, "1"), "canada_total": total, **changed}
        cells += [(number, wb.HIST_SHEET, row, i + 1, values[c]) for i, c in enumerate(wb.PRODUCTION_COLUMNS) if values.get(c)]
    return [*cells, (number, f"26{wb.REPORT_SHEET_SUFFIX}", 2, 1, report_date)]


@pytest.fixture(scope="module")
def produced(spark):
    rows = [("Jan-26", "17", {}), ("Feb-26", "18", {}), ("Feb-26", "17", {}), ("Mar-26", None, {"nl_light": "-1", "on": "n/a"})]
    stale = production(2, [("Aug-26", "17", {})], "46204")  # 1 July 2026
    return make_inputs(spark, [book(1, "production"), book(2, "production")], [], cells=production(1, rows) + stale)


def test_production_rows(produced):
    issues = sorted((r.sheet_row, r.rule, r.occurrences) for r in wb.check_production_rows(produced).where("delivery_id = 1").collect())
    assert issues == [(4, "month", 1), (5, "canada_total", 1), (5, "production_metric", 2)]
    (off,) = wb.reconcile_total(produced).collect()
    assert (off.sheet_row, off.difference, off.message) == (3, -1.0, "Reported total differs from components by -1.000000.")


def test_production_reports(produced):
    found = {r.delivery_id: (r.total_rows, r.passed_rows, r.rejected_rows, r.warned_rows, r.fatal) for r in wb.validate_production(produced).collect()}
    assert found == {1: (4, 2, 2, 1, False), 2: (1, 1, 0, 0, True)}
    months = {r.delivery_id: r.latest_data_month for r in wb.latest_data_month(produced).collect()}
    assert months == {1: dt.date(2026, 3, 1), 2: dt.date(2026, 8, 1)}


def test_published_production(produced):
    rows = wb.production_long(produced).collect()
    assert {r.delivery_id for r in rows} == {1} and len(rows) == 2 * len(wb.WESTERN)
    classes = {r.oil_type: r.constraint_category for r in rows}
    assert classes["sk_heavy"] == "constrained" and classes["sk_light"] == "unconstrained" and classes["ab_cond"] == "support"
    assert rows[0].barrels_per_day == pytest.approx(6.2898, rel=1e-4)


TABLE = [
    ("Year", "Month", "Volume\n(m³ per day)"),
    ("2026", "January", "100"), (None, "february ", "110"), (None, "February", "120"), (None, "Smarch", "5"), (None, "March", "-4"), (None, "April", None),
]


def rail(number, label, neighbour=None):
    cells = [(number, wb.RAIL_SHEET, 3, 1, label), (number, wb.RAIL_SHEET, 3, 2, neighbour)]
    cells += [(number, wb.RAIL_SHEET, 8 + i, 2 + j, value) for i, row in enumerate(TABLE) for j, value in enumerate(row)]
    return [cell for cell in cells if cell[-1] is not None]


LABELS = [  # label, right neighbour, report date, warnings, fatal
    ("Numbers last updated August 5, 2026", None, "2026-08-05", 0, False),
    ("LAST UPDATED:", "August 5th, 2026", "2026-08-05", 0, False),
    ("Data current as of 2026-08-05", None, "2026-08-05", 0, False),
    ("Last updated soon", None, "2026-03-31", 1, False),
    ("Last updated February 15, 2026", None, "2026-02-15", 0, True),
]


@pytest.fixture(scope="module")
def railed(spark):
    cells = [cell for i, (label, neighbour, *_) in enumerate(LABELS) for cell in rail(i, label, neighbour)]
    return make_inputs(spark, [book(i, "rail") for i in range(len(LABELS))], [], cells=cells)


def test_rail_rows(railed):
    issues = sorted((r.sheet_row, r.rule) for r in wb.check_rail_rows(railed).where("delivery_id = 0").collect())
    assert issues == [(11, "year_month"), (12, "month"), (13, "volume_m3_per_day")]


def test_rail_reports_and_dates(railed):
    found = {r.delivery_id: (r.total_rows, r.passed_rows, r.rejected_rows, r.warned_rows, r.fatal) for r in wb.validate_rail(railed).collect()}
    assert found == {i: (5, 2, 3, warned, fatal) for i, (*_, warned, fatal) in enumerate(LABELS)}
    dates = {r.delivery_id: (str(r.report_date.date()), r.report_label.startswith("ASSUMED:")) for r in wb.report_metadata(railed).collect()}
    assert dates == {i: (date, warned == 1) for i, (_, _, date, warned, _) in enumerate(LABELS)}


def test_published_rail(railed):
    rows = sorted((r.date, r.volume_m3_per_day) for r in wb.rail_monthly(railed).where("delivery_id = 0").collect())
    assert rows == [(dt.date(2026, 1, 1), 100.0), (dt.date(2026, 2, 1), 110.0)]
    assert {r.delivery_id for r in wb.rail_monthly(railed).collect()} == {0, 1, 2, 3}
