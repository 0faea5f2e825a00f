"""flowlake: network telemetry analytics on Spark DataFrames.

NetFlow records, syslog messages and SNMP traps become typed tables; flows are
normalized to OCSF 1.3.0 Network Activity events in batch or as a stream; and the
operators in :mod:`flowlake.operators` build ingestion checks, traffic reports,
threat detections, forecasts and triage digests on top of them.

Every operator is a function from DataFrames (or Columns) to a DataFrame, so
Catalyst sees one declarative plan and can push filters and prune columns down
to the Parquet scan.
"""

__version__ = "0.1.0"
