"""The split of workbook rows agrees with the validators' counts, on the landed workbooks."""

import os

import pytest
from pyspark.sql import functions as F

from flowcheck.operators import workbooks as wb
from flowcheck.sources.tables import Inputs


@pytest.fixture(scope="module")
def landed(spark, data_dir):
    inputs = Inputs(spark, os.path.join(data_dir, "sf0.001"))
    return inputs, wb.split_workbook_rows(inputs).toPandas()


def test_outcomes_add_up_to_the_reports(landed):
    inputs, rows = landed
    counts = rows.groupby(["delivery_id", "outcome"]).size()
    checked = wb.validate_production(inputs).unionByName(wb.validate_rail(inputs)).where(~F.col("fatal")).collect()
    assert checked
    for book in checked:
        found = [counts.get((book.delivery_id, outcome), 0) for outcome in ("accepted", "quarantined", "withheld")]
        assert found == [book.passed_rows, book.rejected_rows, 0]


def test_each_sheet_row_is_there_once(landed):
    _, rows = landed
    assert not rows.duplicated(["delivery_id", "sheet_row"]).any()
    assert (rows["rules"].str.len() > 0).equals(rows["outcome"] == "quarantined")
