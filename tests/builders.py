"""Small in-memory input tables for tests. All names and values are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from flowcheck.operators.throughput import CELL_COLUMNS, REQUIRED_HEADERS, SPLIT_HEADERS
from flowcheck.sources.tables import Inputs

SOURCES_SCHEMA = (
    "source_name string, company string, pipeline_name string, style string, pipeline_id string, "
    "key_points array<string>, boundary_key_point string, boundary_slug string, capacity_key_point string, "
    "has_volume_split boolean"
)
DELIVERIES_SCHEMA = (
    "delivery_id bigint, source_name string, raw_filename string, file_kind string, path string, "
    "retrieved_at timestamp, run_id string, run_type string, byte_size bigint, header array<string>"
)
RAW_SCHEMA = "delivery_id bigint, line_number int, " + ", ".join(f"{c} string" for c in CELL_COLUMNS)
CELLS_SCHEMA = "delivery_id bigint, sheet string, row int, col int, value string"
HISTORY_SCHEMA = "seq bigint, line string"
LEDGER_SCHEMA = "seq bigint, source_name string, raw_filename string, date_retrieved_utc string, run_id string, run_type string"

BOUNDARY = "Border crossing near Tilverton"

# Three made-up feeds, one per style.
FEEDS = [
    ("trunk", "Halvorsen Lines Ltd.", "Halvorsen trunk line", "mainline", "halvorsen_trunk",
     None, None, None, "ex-Dunmarrow", False),
    ("crossing", "Merrow Pipe Partners", "Merrow crossing line", "border", "merrow_crossing",
     [BOUNDARY], BOUNDARY, "tilverton_border", None, True),
    ("ridge", "Ostrin Ridge Carriers", "Ostrin ridge line", "system", "ostrin_ridge",
     ["Port Aldis", "Fennick", "Gull Quay", "system"], None, None, None, True),
]


def header_for(split: bool) -> list[str]:
    names = list(REQUIRED_HEADERS[:12]) + (list(SPLIT_HEADERS) if split else []) + list(REQUIRED_HEADERS[12:])
    return names


def delivery(delivery_id: int, source: str, split: bool, when: dt.datetime | None = None, **kw) -> tuple:
    row = dict(
        delivery_id=delivery_id, source_name=source, raw_filename=f"{source}-throughput.csv", file_kind="throughput_csv",
        path=f"raw/{source}/{delivery_id}.csv", retrieved_at=when or dt.datetime(2026, 9, 1, 12, 0, 0),
        run_id=f"run-{delivery_id}", run_type="scheduled", byte_size=1000, header=header_for(split),
    )
    row.update(kw)
    return tuple(row[k] for k in ("delivery_id", "source_name", "raw_filename", "file_kind", "path", "retrieved_at",
                                  "run_id", "run_type", "byte_size", "header"))


def raw_row(delivery_id: int, line: int, **cells: str | None) -> tuple:
    return (delivery_id, line, *[cells.get(c, "") for c in CELL_COLUMNS])


def sound_cells(**overrides: str | None) -> dict:
    """One line of the trunk-line feed that breaks no rule; keyword arguments replace cells."""
    month = {"date": "2026-08-01", "year": "2026", "month": "8"}
    place = {"company": FEEDS[0][1], "pipeline": FEEDS[0][2], "key_point": "ex-Dunmarrow", "latitude": "51.2", "longitude": "-104.75"}
    oil = {"product": "domestic heavy", "direction_of_flow": "south", "trade_type": "export"}
    measures = {"throughput": "61.25", "nameplate_capacity": "90", "available_capacity": "84.5"}
    absent = {"committed_volumes": None, "uncommitted_volumes": None}
    return month | place | oil | measures | absent | {"reason_for_variance": ""} | overrides


def make_inputs(
    spark: SparkSession,
    deliveries: list[tuple],
    raw: list[tuple],
    sources: list[tuple] | None = None,
    cells: list[tuple] | None = None,
    history: list[tuple] | None = None,
    ledger: list[tuple] | None = None,
) -> Inputs:
    def df(rows, schema) -> DataFrame:
        return spark.createDataFrame(rows or [], schema)

    return Inputs.of(
        spark, "/nonexistent",
        pipeline_sources=df(sources or FEEDS, SOURCES_SCHEMA),
        deliveries=df(deliveries, DELIVERIES_SCHEMA),
        throughput_raw=df(raw, RAW_SCHEMA),
        workbook_cells=df(cells, CELLS_SCHEMA),
        count_history=df(history, HISTORY_SCHEMA),
        retrievals=df(ledger, LEDGER_SCHEMA),
    )
