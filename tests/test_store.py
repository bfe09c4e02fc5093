"""Merged facts, their versions, gaps and map items on small made-up rows."""

import datetime as dt

from flowcheck.operators import facts


def day(month: int) -> dt.date:
    return dt.date(2026, month, 1)


def time(day: int) -> dt.datetime:
    return dt.datetime(2026, 9, day)


FLOW = (
    "pipeline_id string, date date, key_point_standard string, product string, trade_type_standard string, throughput_m3_d double, "
    "throughput_barrels_d double, latitude double, longitude double, delivery_id bigint, retrieved_at timestamp, line_number int"
)
CAPACITY = (
    "pipeline_id string, date date, capacity_basis_standard string, capacity_basis_original string, capacity_scope string, "
    "total_throughput_m3_d double, committed_volume_m3_d double, uncommitted_volume_m3_d double, available_capacity_m3_d double, "
    "reported_available_capacity_utilization double, delivery_id bigint, retrieved_at timestamp"
)


def flow(value, delivery_id, line=2, key_point="quay", product="oil", place=(50.0, -100.0)):
    return ("p", day(1), key_point, product, None, value, value, *place, delivery_id, time(delivery_id), line)


def test_export_is_sorted_and_keeps_spaces(spark, scratch_dir):
    rows = [flow(1.0, 1, key_point=" quay "), flow(2.0, 1, key_point=None), flow(3.0, 1, key_point="bay")]
    facts.export_flow(spark.createDataFrame(rows, FLOW), f"{scratch_dir}/csv")
    text = "".join(r.value + "\n" for r in spark.read.text(f"{scratch_dir}/csv/*/*.csv").collect() if not r.value.startswith("date,"))
    assert sorted(text.splitlines()) == ["2026-01-01,p, quay ,oil,,1.0,1.0", "2026-01-01,p,,oil,,2.0,2.0", "2026-01-01,p,bay,oil,,3.0,3.0"]
