"""Flow and capacity on a small hand-made example covering all three feed styles."""

import datetime as dt

import pytest

from flowcheck.operators import publish
from flowcheck.operators import throughput as tp
from tests.builders import BOUNDARY, delivery, make_inputs, raw_row

D = dict(latitude="49.0", longitude="-97.0", direction_of_flow="east", trade_type="import")


def trunk(line, kp, product, thr, avail="", reason="", **kw):
    cells = dict(date="2025-01-01", month="1", year="2025", company="Halvorsen Lines Ltd.",
                 pipeline="Halvorsen trunk line", key_point=kp, product=product, throughput=thr,
                 committed_volumes=None, uncommitted_volumes=None, nameplate_capacity="", available_capacity=avail,
                 reason_for_variance=reason, **D)
    cells.update(kw)
    return raw_row(1, line, **cells)


def crossing(line, month, product, thr, committed="", uncommitted="", avail="", reason=""):
    return raw_row(2, line, date=f"2025-0{month}-01", month=str(month), year="2025", company="Merrow Pipe Partners",
                   pipeline="Merrow crossing line", key_point=BOUNDARY, product=product, throughput=thr,
                   committed_volumes=committed, uncommitted_volumes=uncommitted, nameplate_capacity="",
                   available_capacity=avail, reason_for_variance=reason, **D)


def ridge(line, month, kp, product, thr, committed="", uncommitted="", avail=""):
    return raw_row(3, line, date=f"2025-0{month}-01", month=str(month), year="2025", company="Ostrin Ridge Carriers",
                   pipeline="Ostrin ridge line", key_point=kp, product=product, throughput=thr,
                   committed_volumes=committed, uncommitted_volumes=uncommitted, nameplate_capacity="",
                   available_capacity=avail, reason_for_variance="", **D)


BLANK = dict(latitude="", longitude="", direction_of_flow="", trade_type="")


@pytest.fixture(scope="module")
def example(spark):
    raw = [
        trunk(2, "ex-Dunmarrow", "domestic heavy", "300", "500", "A"),
        trunk(3, "ex-Dunmarrow", "domestic light", "100", "450"),
        trunk(4, "Into-Quillport", "foreign light", "4"),
        trunk(5, "system", "", "", **BLANK),
        crossing(2, 1, "domestic heavy", "60", committed="1", avail="100", reason="Outage ;Maintenance"),
        crossing(3, 1, "domestic light", "20", avail="100"),
        raw_row(2, 4, date="2025-01-01", month="1", year="2025", company="Merrow Pipe Partners",
                pipeline="Merrow crossing line", key_point=BOUNDARY, product="total", throughput="",
                committed_volumes="70", uncommitted_volumes="10", nameplate_capacity="", available_capacity="",
                reason_for_variance="", **BLANK),
        crossing(5, 2, "domestic heavy", "50", committed="5", avail="100"),
        ridge(2, 1, "Port Aldis", "domestic light / ngl", "10"),
        ridge(3, 1, "Gull Quay", "domestic heavy", "80"),
        raw_row(3, 4, date="2025-01-01", month="1", year="2025", company="Ostrin Ridge Carriers",
                pipeline="Ostrin ridge line", key_point="system", product="", throughput="",
                committed_volumes="80", uncommitted_volumes="10", nameplate_capacity="", available_capacity="120",
                reason_for_variance="", **BLANK),
        ridge(5, 2, "Fennick", "domestic light", "30"),
    ]
    deliveries = [delivery(1, "trunk", False), delivery(2, "crossing", True), delivery(3, "ridge", True)]
    return make_inputs(spark, deliveries, raw)


def test_all_rows_accepted(example):
    summary = {r.delivery_id: r for r in tp.validate_throughput(example).collect()}
    assert {k: (r.passed_rows, r.rejected_rows, r.fatal) for k, r in summary.items()} == {
        1: (4, 0, False), 2: (4, 0, False), 3: (4, 0, False)
    }


def test_flow_has_three_rows_per_source(example):
    flow = publish.flow_table(example).collect()
    per = {}
    for r in flow:
        per[r.pipeline_id] = per.get(r.pipeline_id, 0) + 1
    assert per == {"halvorsen_trunk": 3, "merrow_crossing": 3, "ostrin_ridge": 3}
    products = {r.product for r in flow if r.pipeline_id == "ostrin_ridge"}
    assert "domestic_light_ngl" in products
    assert {r.key_point_standard for r in flow if r.pipeline_id == "merrow_crossing"} == {"tilverton_border"}


def test_capacity_rows(example):
    rows = publish.capacity_table(example).collect()
    got = {(r.date, r.pipeline_id): r for r in rows}
    assert set(got) == {
        (dt.date(2025, 2, 1), "merrow_crossing"),
        (dt.date(2025, 1, 1), "halvorsen_trunk"),
        (dt.date(2025, 1, 1), "merrow_crossing"),
        (dt.date(2025, 1, 1), "ostrin_ridge"),
    }
    feb = got[(dt.date(2025, 2, 1), "merrow_crossing")]
    assert (feb.capacity_basis_standard, feb.capacity_scope) == ("tilverton_border", "key_point")
    assert feb.total_throughput_m3_d == pytest.approx(50000)
    assert feb.committed_volume_m3_d is None and feb.uncommitted_volume_m3_d is None
    assert feb.reported_available_capacity_utilization == pytest.approx(0.5)

    enb_jan = got[(dt.date(2025, 1, 1), "halvorsen_trunk")]
    assert enb_jan.capacity_basis_standard == "ex-dunmarrow"
    assert enb_jan.total_throughput_m3_d == pytest.approx(400000)
    assert enb_jan.available_capacity_m3_d == pytest.approx(500000)  # first row by line, not 450
    assert enb_jan.committed_volume_m3_d is None
    assert enb_jan.reason_for_variance is None  # its first row has one, but only the other styles publish it
    assert enb_jan.reported_available_capacity_utilization == pytest.approx(0.8)

    key_jan = got[(dt.date(2025, 1, 1), "merrow_crossing")]
    assert key_jan.total_throughput_m3_d == pytest.approx(80000)
    assert key_jan.committed_volume_m3_d == pytest.approx(70000)
    assert key_jan.uncommitted_volume_m3_d == pytest.approx(10000)
    assert key_jan.reason_for_variance == "OUTAGE, MAINTENANCE"

    tm_jan = got[(dt.date(2025, 1, 1), "ostrin_ridge")]
    assert (tm_jan.capacity_basis_standard, tm_jan.capacity_scope) == ("system", "system")
    assert tm_jan.total_throughput_m3_d == pytest.approx(90000)
    assert tm_jan.committed_volume_m3_d == pytest.approx(80000)
    assert tm_jan.reported_available_capacity_utilization == pytest.approx(0.75)


def test_no_join_violations_and_consistent_system_totals(example):
    assert publish.capacity_join_violations(example).count() == 0
    rows = publish.flow_capacity_consistency(example).collect()
    assert len(rows) == 1 and rows[0].consistent


@pytest.mark.parametrize("join,repeated", [("border_total", "product = 'total'"), ("system", "delivery_id = 3 AND key_point = 'system'")])
def test_a_repeated_join_key_stops_the_capacity_table(example, join, repeated):
    typed = publish.typed_accepted(example)
    typed = typed.unionByName(typed.where(repeated))
    assert [(r.join, r.side, r.occurrences) for r in publish.join_violations(typed).collect()] == [(join, "right", 2)]
    with pytest.raises(Exception, match=f"{join} join key repeats"):
        publish.capacity_rows(typed).collect()


def test_system_capacity_never_on_a_key_point(example):
    flow = publish.flow_table(example)
    assert flow.where("key_point_standard = 'system'").count() == 0
