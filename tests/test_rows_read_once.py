"""Jobs that read the checked rows once keep no copy of them. All lines are made up."""

import pytest

from flowcheck.operators import facts, publish, reports
from flowcheck.operators import throughput as tp
from tests.builders import delivery, make_inputs, raw_row, sound_cells


@pytest.mark.parametrize("job, expected", [
    (publish.capacity_by_key_point, 1), (publish.system_total_flow, 0), (facts.upsert_flow_facts, 1), (reports.key_point_location_audit, 1),
    (tp.accepted_throughput_rows, 1), (tp.quarantine_rows, 2),
])
def test_no_copy_is_kept(spark, monkeypatch, job, expected):
    lines = [raw_row(1, 2, **sound_cells()), *[raw_row(1, line, **sound_cells(product="domestic light")) for line in (3, 4)]]
    inputs = make_inputs(spark, [delivery(1, "trunk", False)], lines)
    kept = []
    for module in (publish, tp, reports):
        monkeypatch.setattr(module, "reuse", lambda df: kept.append(df.columns) or df, raising=False)
    assert job(inputs).count() == expected
    assert not [columns for columns in kept if "throughput" in columns]
