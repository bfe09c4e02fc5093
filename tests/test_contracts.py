"""Contracts handed over as data, on made-up feeds with odd rows."""

from pyspark.sql import functions as F

from flowcheck.operators import contracts

SHOP = contracts.Contract("shop", ("till", "slip"), {"kind": "kind IN ('sale', 'gift card')", "amount": "amount > 0"})
ROWS = [
    (1, "a", "sale", 5.0), (1, "b", " gift  card\n", 0.1), (2, "a", "Sale", 1.0), (3, "a", None, float("nan")),
    (4, "a", "sale", float("inf")), (5, "x", "sale", 1.0), (5, " x ", "sale", None), (None, None, "sale", 2.0), (None, None, "sale", 2.0),
]
SCHEMA = "till int, slip string, kind string, amount double"
EXPECTED = sorted([
    (["2", "a"], ["kind"]), (["3", "a"], ["amount", "kind"]), (["4", "a"], ["amount"]), (["5", "x"], ["duplicate_key"]),
    (["5", " x "], ["amount", "duplicate_key"]), ([None, None], ["duplicate_key"]), ([None, None], ["duplicate_key"]),
], key=str)


def test_a_new_rule_or_key_needs_only_a_contract(spark):
    """Any condition on the row's columns is a rule, also one written as a Spark column."""
    rows = spark.createDataFrame(ROWS[:3], SCHEMA)
    even = contracts.Contract("shop", ("slip",), {"even_till": F.col("till") % 2 == 0, "short": F.length("kind") < 5})
    assert sorted((r.key_values, r.rules) for r in contracts.check_rows(rows, even).collect()) == [
        (["a"], ["duplicate_key"]), (["a"], ["duplicate_key", "even_till"]), (["b"], ["even_till", "short"]),
    ]


def test_a_feed_without_rows(spark, scratch_dir):
    assert contracts.validate_feeds(spark, [(SHOP, spark.createDataFrame([], SCHEMA))], scratch_dir).collect() == []
