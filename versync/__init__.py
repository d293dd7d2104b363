"""versync: incremental reverse-ETL of versioned business tables on Spark.

The library turns versioned source tables (members, services, store and
service invoices, receipts) into work units, validates them against code
mappings and dependencies, builds the nested documents a CRM expects,
delivers them through a pluggable transport and writes each outcome back
to the source rows.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark's own expressions, so Catalyst plans it and the
work spreads over the cluster.

Layout:

``versync.model``       entity descriptors, statuses and table schemas
``versync.functions``   column expressions (keys, Jalali calendar, number words)
``versync.sources``     reading, conforming and writing tables
``versync.operators``   the set-based operators, grouped by concern
``versync.plans``       ready-made jobs over a folder of tables
``versync.streaming``   Structured Streaming versions of the incremental jobs
"""

__all__ = ["model"]
