"""Every job as a function of ``(spark, base_dir)``: reads the landed tables under
``base_dir`` and returns the job's result DataFrame. Rows that a job reads several times are written
to the shared checkpoint folder when it is called."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from flowcheck.operators import centerlines, contracts
from flowcheck.operators import facts as fac
from flowcheck.operators import labels as lab
from flowcheck.operators import map_layers, month_store
from flowcheck.operators import map_tiles as tiles
from flowcheck.operators import publish as pub
from flowcheck.operators import reports as rep
from flowcheck.operators import throughput as tp
from flowcheck.operators import workbooks as wb
from flowcheck.sources import history as hist
from flowcheck.sources import links
from flowcheck.sources.tables import Inputs, read_table
from flowcheck.streaming import jobs as streaming

# Contracts of sales tables, a kind of feed that has no preset: conditions that every row must meet.
SALES_CONTRACTS = (
    contracts.Contract("orders", ("o_orderkey",), {"status": "o_orderstatus IN ('F', 'O', 'P')", "price": "o_totalprice >= 0"}),
    contracts.Contract("lineitem", ("l_orderkey", "l_linenumber"), {
        "flag": "l_returnflag IN ('A', 'N', 'R')", "quantity": "l_quantity > 0", "discount": "l_discount BETWEEN 0 AND 1",
    }),
    contracts.Contract("customer", required=("c_phone",)),
)


def check_batch_structure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fatal structural problems of each throughput delivery."""
    return tp.check_batch_structure(Inputs(spark, base_dir))


def check_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date, Month and Year rule failures of throughput rows."""
    return tp.check_dates(Inputs(spark, base_dir))


def check_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company, pipeline, key point and product rule failures."""
    return tp.check_domains(Inputs(spark, base_dir))


def check_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location, direction, trade type and measure rule failures of non-helper rows."""
    return tp.check_measures(Inputs(spark, base_dir))


def duplicate_key_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose normalised unique key is shared within their delivery."""
    return tp.duplicate_key_rows(Inputs(spark, base_dir))


def throughput_row_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row-level issue of throughput rows in one table."""
    return tp.throughput_row_issues(Inputs(spark, base_dir))


def accepted_throughput_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted throughput rows, cells unchanged."""
    return tp.accepted_throughput_rows(Inputs(spark, base_dir))


def quarantine_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected throughput rows, cells unchanged, with the rules they broke."""
    return tp.quarantine_rows(Inputs(spark, base_dir))


def classify_helper_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary (helper) row flag of every throughput row."""
    return tp.classify_helper_rows(Inputs(spark, base_dir))


def row_count_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-count decrease against the source's last recorded count."""
    return tp.row_count_drift(Inputs(spark, base_dir))


def validate_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-delivery validation counts and fatal flag of throughput CSVs."""
    return tp.validate_throughput(Inputs(spark, base_dir))


def issue_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issue counts per throughput delivery and rule."""
    return tp.issue_counts(Inputs(spark, base_dir))


def typed_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted throughput rows cast to a fixed typed schema."""
    return tp.typed_throughput(Inputs(spark, base_dir))


def flow_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardised monthly flow observations."""
    return pub.flow_table(Inputs(spark, base_dir))


def capacity_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scope-aware monthly capacity, committed split and utilization."""
    return pub.capacity_table(Inputs(spark, base_dir))


def capacity_by_key_point(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key-point capacity groups of mainline and border feeds."""
    return pub.capacity_by_key_point(Inputs(spark, base_dir))


def system_total_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point-flow totals per month of system feeds."""
    return pub.system_total_flow(Inputs(spark, base_dir))


def capacity_join_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Join keys repeated on either side of the capacity joins."""
    return pub.capacity_join_violations(Inputs(spark, base_dir))


def volume_split_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Committed plus uncommitted against total throughput."""
    return pub.volume_split_check(Inputs(spark, base_dir))


def flow_capacity_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """System capacity totals against summed flow."""
    return pub.flow_capacity_consistency(Inputs(spark, base_dir))


def clean_label_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised, cleaned and title-cased label texts."""
    return lab.clean_label_text(Inputs(spark, base_dir))


def clean_variance_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned capacity variance reasons."""
    return lab.clean_variance_reasons(Inputs(spark, base_dir))


def standardize_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published standard forms of labels per feed."""
    return lab.standardize_labels(Inputs(spark, base_dir))


def parse_measure_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed value of every distinct measure text."""
    return lab.parse_measure_text(Inputs(spark, base_dir))


def unit_conversions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit conversions of every distinct measure value."""
    return lab.unit_conversions(Inputs(spark, base_dir))


def normalize_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snake_case names of every delivered header cell."""
    return lab.normalize_headers(Inputs(spark, base_dir))


def upsert_flow_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current flow facts merged from all deliveries."""
    return fac.upsert_flow_facts(Inputs(spark, base_dir))


def upsert_capacity_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current capacity facts merged from all deliveries."""
    return fac.upsert_capacity_facts(Inputs(spark, base_dir))


def flow_export_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current flow facts in export order with file positions."""
    return fac.flow_export_sorted(Inputs(spark, base_dir))


def utilization_rolling_12m(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing twelve-month utilization per pipeline and basis."""
    return fac.utilization_rolling_12m(Inputs(spark, base_dir))


def snapshot_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flow values added, removed or revised between snapshots."""
    return fac.snapshot_revisions(Inputs(spark, base_dir))


def production_sheet_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production history sheets as tables."""
    return wb.production_sheet_table(Inputs(spark, base_dir))


def rail_sheet_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rail export sheets as tables."""
    return wb.rail_sheet_table(Inputs(spark, base_dir))


def check_production_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production history row rule failures."""
    return wb.check_production_rows(Inputs(spark, base_dir))


def reconcile_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production totals that differ from their components."""
    return wb.reconcile_total(Inputs(spark, base_dir))


def check_rail_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rail row rule failures (first failure wins)."""
    return wb.check_rail_rows(Inputs(spark, base_dir))


def first_month_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claiming and repeating rows per workbook month."""
    return wb.first_month_claims(Inputs(spark, base_dir))


def forward_fill_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rail years carried down rows with a volume."""
    return wb.forward_fill_year_rows(Inputs(spark, base_dir))


def month_name_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-start dates from rail year and month name."""
    return wb.month_name_dates(Inputs(spark, base_dir))


def parse_month_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-start dates from production month labels."""
    return wb.parse_month_labels(Inputs(spark, base_dir))


def excel_serial_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates and timestamps from spreadsheet serial numbers."""
    return wb.excel_serial_dates(Inputs(spark, base_dir))


def latest_data_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest month holding data per workbook."""
    return wb.latest_data_month(Inputs(spark, base_dir))


def select_report_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annual report sheet chosen per production workbook."""
    return wb.select_report_sheet(Inputs(spark, base_dir))


def parse_report_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed report dates of label texts per option set."""
    return wb.parse_report_dates(Inputs(spark, base_dir))


def find_update_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rail 'last updated' label and its date."""
    return wb.find_update_label(Inputs(spark, base_dir))


def assume_report_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assumed rail report dates when none parses."""
    return wb.assume_report_date(Inputs(spark, base_dir))


def report_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report date, label, sheet and latest month per workbook."""
    return wb.report_metadata_table(Inputs(spark, base_dir))


def check_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workbooks whose report date precedes their data."""
    return wb.check_freshness(Inputs(spark, base_dir))


def validate_production(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-workbook validation counts of production workbooks."""
    return wb.validate_production(Inputs(spark, base_dir))


def validate_rail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-workbook validation counts of rail workbooks."""
    return wb.validate_rail(Inputs(spark, base_dir))


def split_workbook_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted, quarantined and withheld rows of production and rail workbooks, with the rules they broke."""
    return wb.split_workbook_rows(Inputs(spark, base_dir))


def unpivot_production(spark: SparkSession, base_dir: str) -> DataFrame:
    """Western production columns as month and oil-type rows."""
    return wb.unpivot_production(Inputs(spark, base_dir))


def classify_constraint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Constraint class of each oil type."""
    return wb.classify_constraint(Inputs(spark, base_dir))


def production_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """The long production table."""
    return wb.production_long(Inputs(spark, base_dir))


def rail_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly rail-export table."""
    return wb.rail_monthly(Inputs(spark, base_dir))


def validation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One validation report row per delivery of any kind."""
    return rep.validation_summary(Inputs(spark, base_dir))


def fatal_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fatal flag and first fatal rule per delivery."""
    return rep.fatal_gate(Inputs(spark, base_dir))


def delivery_report_extras(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted date range, throughput and failed-line sample per delivery."""
    return rep.delivery_report_extras(Inputs(spark, base_dir))


def source_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery counts, fatal deliveries, rejection share and lag per source."""
    return rep.source_health(Inputs(spark, base_dir))


def production_vs_takeaway(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production against pipeline capacity and rail exports per month."""
    return rep.production_vs_takeaway(Inputs(spark, base_dir))


def key_point_location_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct and shared key-point locations per feed."""
    return rep.key_point_location_audit(Inputs(spark, base_dir))


def measure_profile_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of measures per source."""
    return rep.measure_profile_approx(Inputs(spark, base_dir))


def scan_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of the row-count history."""
    return hist.parse_history(Inputs(spark, base_dir).count_history)


def publish_geometry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write sound map features as tables and quarantine the others; returns the verdict on each feature."""
    return map_layers.publish_geometry(Inputs(spark, base_dir), os.path.join(streaming.state_root(spark), f"map-{uuid.uuid4().hex}"))


def map_tiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cut sound map features into web-map tiles; returns which feature lies in which tile."""
    inputs = Inputs(spark, base_dir)
    features = map_layers.checked_features(inputs.geo_layers, inputs.pipeline_sources)
    return tiles.map_tiles(features, os.path.join(streaming.state_root(spark), f"tiles-{uuid.uuid4().hex}"))


def derive_centerlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centerline of every sound corridor polygon, written apart from the delivered geometry."""
    inputs = Inputs(spark, base_dir)
    features = map_layers.checked_features(inputs.geo_layers, inputs.pipeline_sources)
    return centerlines.derive_centerlines(features, os.path.join(streaming.state_root(spark), f"centerlines-{uuid.uuid4().hex}"))


def match_key_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance of each reported key-point location to its pipeline's facilities and corridor."""
    return map_layers.match_key_points(Inputs(spark, base_dir))


def discover_file_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """First data-file link of each crawled page."""
    return links.discover_file_links(Inputs(spark, base_dir).source_pages)


def stream_latest_retrieval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest retrieval per source and file, maintained from the ledger read as a stream."""
    return streaming.stream_latest_retrieval(spark, base_dir)


def stream_row_count_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-count history records appended as deliveries arrive, with drift flags."""
    return streaming.stream_row_count_history(spark, base_dir)


def stream_validate_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation counts per delivery kept current as throughput lines arrive."""
    return streaming.stream_validate_throughput(spark, base_dir)


def stream_monthly_flow_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly flow totals per delivery and pipeline kept current as lines arrive."""
    return streaming.stream_monthly_flow_totals(spark, base_dir)


def validate_new_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected rows of feeds without a preset, each checked by its own contract."""
    feeds = [(contract, read_table(spark, base_dir, contract.feed)) for contract in SALES_CONTRACTS]
    return contracts.validate_feeds(spark, feeds, os.path.join(streaming.state_root(spark), f"feeds-{uuid.uuid4().hex}"))


def refresh_month_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every month of flow facts, refreshed once for each month of retrieval."""
    store_dir = os.path.join(streaming.state_root(spark), f"months-{uuid.uuid4().hex}")
    return month_store.refresh_by_month(pub.flow_rows(pub.typed_once(Inputs(spark, base_dir))), store_dir)
