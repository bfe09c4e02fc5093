"""Row and batch rules of throughput deliveries on small made-up rows."""

import pytest

from flowcheck.operators import throughput as tp
from tests.builders import FEEDS, delivery, make_inputs, raw_row, sound_cells


def run(spark, rows, split=False, **delivery_kw):
    inputs = make_inputs(spark, [delivery(1, "trunk", split, **delivery_kw)], [raw_row(1, i + 2, **c) for i, c in enumerate(rows)])
    summary = tp.validate_throughput(inputs).collect()[0]
    rules = sorted((r.line_number, r.rule, r.occurrences) for r in tp.throughput_row_issues(inputs).collect())
    return summary, rules, inputs


NO_MEASURES = dict.fromkeys(
    ["product", "latitude", "longitude", "direction_of_flow", "trade_type", "throughput", "nameplate_capacity", "available_capacity"], ""
)


@pytest.mark.parametrize("lines,broken", [
    pytest.param([{}, {"product": "domestic light"}], [], id="two products of one month"),
    pytest.param([{"product": "Domestic Heavy"}], [(2, "product")], id="allowed texts are case-sensitive"),
    pytest.param([{"key_point": "system", **NO_MEASURES}, {}], [], id="a summary line needs no measures"),
    pytest.param([{"product": "domestic light"}, {}, {"pipeline": FEEDS[0][2] + "\n"}], [(3, "duplicate_key"), (4, "duplicate_key")],
                 id="keys equal after white-space normalisation reject every copy"),
])
def test_lines_of_one_file(spark, lines, broken):
    summary, rules, inputs = run(spark, [sound_cells(**cells) for cells in lines])
    assert [(line, rule) for line, rule, _ in rules] == broken
    assert (summary.total_rows, summary.rejected_rows, summary.fatal) == (len(lines), len(broken), False)
    assert [r.is_helper for r in tp.classify_helper_rows(inputs).orderBy("line_number").collect()] == [c.get("key_point") == "system" for c in lines]


@pytest.mark.parametrize("cells,expected", [
    (dict(date="2026-08-15"), ["month_start"]),
    (dict(date="2026-8-1"), []),
    (dict(date="2026/08/01"), ["date_format"]),
    (dict(date="2026-02-30", month="2"), ["date_format"]),
    (dict(date="2026-10-01", month="10"), ["future_date"]),
    (dict(month="x"), ["month_year_type"]),
    (dict(month=" +8 "), []),
    (dict(month="13"), ["month_year_range"]),
    (dict(month="8" * 40), ["month_year_range"]),
    (dict(date="2026-08-01\n"), ["date_format"]),
    (dict(date="0000-08-01", year="0"), ["date_format"]),
    (dict(month="7"), ["month_year_match"]),
    (dict(month=None), ["month_year_type"]),
])
def test_date_rules(spark, cells, expected):
    _, rules, _ = run(spark, [sound_cells(**cells)])
    assert [r[1] for r in rules] == expected


@pytest.mark.parametrize("value", ["NaN", "inf", "-1", "1d", "n/a", "1,204.5", ""])
def test_bad_throughput(spark, value):
    _, rules, _ = run(spark, [sound_cells(throughput=value)])
    assert [r[1] for r in rules] == ["throughput"]


def test_padded_number_is_fine(spark):
    _, rules, _ = run(spark, [sound_cells(throughput=" 12.0 ")])
    assert rules == []


def test_both_capacities_zero_count_twice(spark):
    s, rules, _ = run(spark, [sound_cells(nameplate_capacity="0", available_capacity="0")])
    assert rules == [(2, "capacity_metric", 2)]
    assert s.rejected_rows == 1


def test_whitespace_reason(spark):
    _, rules, _ = run(spark, [sound_cells(reason_for_variance=" ")])
    assert [r[1] for r in rules] == ["reason_for_variance"]


def test_longitude_and_latitude(spark):
    _, rules, _ = run(spark, [sound_cells(longitude="82.372", latitude="")])
    assert [r[1] for r in rules] == ["latitude", "longitude"]


def test_header_only_file_is_fatal(spark):
    inputs = make_inputs(spark, [delivery(1, "trunk", False)], [])
    s = tp.validate_throughput(inputs).collect()[0]
    assert (s.total_rows, s.passed_rows, s.rejected_rows, s.fatal) == (0, 0, 0, True)
    assert [(r.rule, r.detail) for r in tp.check_batch_structure(inputs).collect()] == [("empty_file", None)]


def test_structural_rules(spark):
    header = ["﻿Date", "Date", "Month"]
    deliveries = [
        delivery(1, "trunk", False, byte_size=None),
        delivery(2, "trunk", False, header=None),
        delivery(3, "trunk", False, header=header),
    ]
    raw = [raw_row(3, 2, **sound_cells())]
    inputs = make_inputs(spark, deliveries, raw)
    got = {(r.delivery_id, r.rule): r.detail for r in tp.check_batch_structure(inputs).collect()}
    assert got[(1, "file_missing")] is None
    assert got[(2, "file_unreadable")] is None
    assert got[(3, "duplicate_headers")] == "Date"
    assert got[(3, "missing_headers")].startswith("Available Capacity (1000 m3/d), Company")
    assert (3, "empty_file") not in got


def test_accepted_and_quarantined_partition_the_rows(spark):
    rows = [sound_cells(), sound_cells(product="nope", date="2026-07-01", month="7")]
    _, _, inputs = run(spark, rows)
    acc = {r.line_number for r in tp.accepted_throughput_rows(inputs).collect()}
    rej = {r.line_number: r.rules for r in tp.quarantine_rows(inputs).collect()}
    assert acc == {2} and rej == {3: ["product"]}


def test_row_count_drift_carries_counts_over_months(spark):
    import datetime as dt

    def line(seq, source, day, rows):
        return seq, f'{{"source_name": "{source}", "retrieved_at": "{day}T00:00:00+00:00", "total_rows": {rows}}}'

    history = [
        line(9, "trunk", "2026-05-02", 4), line(3, "trunk", "2026-06-30", 70), line(5, "trunk", "2026-08-01", 80),
        line(7, "ridge", "2026-07-01", 1), line(8, "trunk", "2026-08-20", 90), line(12, "trunk", "2026-08-20", 0),
    ]
    days = [(1, 5, 1), (2, 5, 3), (3, 7, 9), (4, 8, 20), (5, 8, 21), (6, 9, 1)]
    deliveries = [delivery(n, "trunk", False, when=dt.datetime(2026, month, day)) for n, month, day in days]
    found = tp.row_count_drift(make_inputs(spark, deliveries, [], history=history)).collect()
    assert {r.delivery_id: r.prior_rows for r in found} == {1: None, 2: 4, 3: 4, 4: 4, 5: 0, 6: 0}


def test_row_count_drift_uses_prior_history_only(spark):
    import datetime as dt

    history = [
        (1, '{"source_name": "trunk", "raw_filename": "a.csv", "retrieved_at": "2026-08-01T00:00:00+00:00", "total_rows": 5}'),
        (2, '{"source_name": "trunk", "raw_filename": "b.csv", "retrieved_at": "2026-07-01T00:00:00+00:00", "total_rows": "3"}'),
        (3, '{"source_name": "trunk", "retrieved_at": "2026-10-01T00:00:00+00:00", "total_rows": 100}'),
        (4, '{"source_name": "trunk", "total_rows": '),  # made-up truncated line
    ]
    raw = [raw_row(1, 2, **sound_cells())]
    inputs = make_inputs(spark, [delivery(1, "trunk", False, when=dt.datetime(2026, 9, 1))], raw, history=history)
    r = tp.row_count_drift(inputs).collect()[0]
    # seq 2 is the greatest seq among earlier records, though it is older than seq 1.
    assert (r.total_rows, r.prior_rows, r.decreased) == (1, 3, True)
    assert tp.validate_throughput(inputs).collect()[0].warned_rows == 1
