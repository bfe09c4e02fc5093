"""Facts by month: only changed months get a new version, and a stopped refresh changes nothing. Rows are made up."""

import datetime as dt

import pytest

from flowcheck.operators import month_store
from tests.test_store import FLOW, day, time


def row(month, value, delivery_id, product="oil", line=2):
    return ("p", day(month), "quay", product, None, value, value, 50.0, -100.0, delivery_id, time(delivery_id), line)


def values(rows):
    return sorted((r.date.month, r["product"], r.throughput_m3_d) for r in rows.collect())


def test_a_refresh_rewrites_changed_months_only(spark, scratch_dir, monkeypatch):
    def refresh(number, *rows):
        return month_store.refresh_months(spark.createDataFrame(list(rows), FLOW), scratch_dir, day(number))

    assert month_store.current_facts(spark, scratch_dir) is None
    first = [row(1, 1.0, 1), row(2, None, 1), row(2, 9.0, 1, "gas")]
    assert refresh(1, *first) == [day(1), day(2)]
    assert refresh(1, *first) == []  # the same refresh again
    assert refresh(2, row(1, 1.0, 2), row(2, None, 2)) == []  # a later delivery with the same values
    assert refresh(3, row(1, 4.0, 3), row(1, 5.0, 3, line=3), row(2, None, 3), row(3, 7.0, 3)) == [day(1), day(3)]
    assert values(month_store.current_facts(spark, scratch_dir)) == [(1, "oil", 5.0), (2, "gas", 9.0), (2, "oil", None), (3, "oil", 7.0)]

    write = month_store.commit

    def stop_at_the_list(df, table, *args, **options):
        if table.endswith("versions"):
            raise KeyboardInterrupt
        return write(df, table, *args, **options)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(month_store, "commit", stop_at_the_list)
        refresh(4, row(2, 8.0, 4))
    assert values(month_store.current_facts(spark, scratch_dir))[2] == (2, "oil", None)
    assert refresh(4, row(2, 8.0, 4)) == [day(2)]

    listed = [tuple(r) for r in month_store.month_versions(spark, scratch_dir).orderBy("month", "version").collect()]
    assert listed == [
        (day(1), 1, day(1), 1, 1, 0, False), (day(1), 2, day(3), 1, 0, 1, True),
        (day(2), 1, day(1), 2, 2, 0, False), (day(2), 2, day(4), 2, 0, 1, True),
        (day(3), 1, day(3), 1, 1, 0, True),
    ]
    old = month_store.version_rows(spark, scratch_dir)
    assert values(month_store.read_months(spark, scratch_dir, [v for v in old if v[1] == 1 and v[0] == day(1)])) == [(1, "oil", 1.0)]
    assert month_store.superseded(spark, scratch_dir) == [f"{scratch_dir}/facts/{old[0][6]}"]


def test_refreshes_follow_the_month_of_retrieval(spark, scratch_dir):
    rows = [r[:10] + (dt.datetime(2026, r[9], 5), r[11]) for r in (row(1, 1.0, 2), row(1, 3.0, 4), row(1, 3.0, 6))]
    found = month_store.refresh_by_month(spark.createDataFrame(rows, FLOW), scratch_dir).orderBy("version").collect()
    assert [(r.version, r.refresh, r.is_current) for r in found] == [(1, day(2), False), (2, day(4), True)]
