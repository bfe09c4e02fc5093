"""flowcheck: Spark jobs that check monthly oil-statistics deliveries against data
contracts, quarantine bad rows and publish flow, capacity, production and
rail-export tables with lineage.

Every operator is a ``DataFrame -> DataFrame`` transformation keyed by the
delivery (``delivery_id``), so one job handles any number of sources and
deliveries at once.
"""

from flowcheck.session import AS_OF, build_session, checkpoint_dir

__all__ = ["AS_OF", "build_session", "checkpoint_dir"]
