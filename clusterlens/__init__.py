"""Cluster-trace analytics on Spark.

Typed readers for the four tables of a compute-cluster trace (machine, job and
task events, and task resource usage), the analyses that answer questions
about machine capacity, downtime, job size, placement, priority, eviction and
resource use, the table operators they are built from, streaming versions of
the incremental ones, and a batch job that writes text reports.

Every analysis takes DataFrames and returns a lazy DataFrame; only the readers
and the report writer touch storage.
"""

from clusterlens.schemas import SCHEMAS, TABLES

__all__ = ["SCHEMAS", "TABLES"]
