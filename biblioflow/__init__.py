"""biblioflow: library catalogue and lending analytics on Spark.

The package turns raw catalogue lines, saved stock snapshots, the loan and
return event log, service requests and text files into typed tables,
reports and stock levels.  Everything is expressed with DataFrames and
Structured Streaming so that the same code runs on a laptop and on a
cluster.

Sub-packages:

* ``functions``  column expressions (whitespace stripping, strict parsing,
  JSON field access) shared by every job;
* ``sources``    readers and writers for CSV, text, JSON snapshot documents,
  reports and the event log;
* ``operators``  DataFrame-to-DataFrame building blocks (cleaning,
  consolidation, aggregates, the stock fold, paging, validation);
* ``streaming``  long-running consumers and intakes;
* ``plans``      complete jobs bound to a folder of tables.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
