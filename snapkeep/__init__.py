"""snapkeep: yearly CSV snapshots and schema drift on Spark.

A vendor drops CSV exports into landing folders; each feed publishes one
snapshot per school year and keeps yearly history files whose headers drift.
This package loads the newest export as the year's snapshot, conforms and
renames history, and reports on files, headers and drift, all as Spark
DataFrame plans over the deployment's listing and record tables.
"""

__version__ = "0.1.0"
