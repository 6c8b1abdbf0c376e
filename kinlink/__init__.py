"""kinlink: rule-based customer identity resolution on Spark DataFrames.

The library standardises names, postal addresses and emails delivered in
separate source tables, removes duplicate and suppressed rows, reassembles
each source record, groups records with an equal seven-part identity under a
gap-free 64-bit customer ID, and publishes a date-partitioned customer master
with an auditable link from every contributing record to its customer.

Every step is a ``DataFrame -> DataFrame`` function built from Spark's native
column expressions, joins and aggregates, so Catalyst can push filters into
the Parquet scans, prune columns and keep whole-stage code generation intact.
"""

__version__ = "0.1.0"
