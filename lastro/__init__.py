"""lastro: Spark jobs for a business-loan back office.

The package turns contract documents, the loan catalog, account holders,
payment slips and telemetry messages into scored, reconciled and published
datasets.  Everything is expressed with the DataFrame API so that Catalyst
plans the work and executors run it; the driver only builds plans.

Layout:

* ``functions``  Column -> Column helpers (text, amounts, dates, JSON).
* ``operators``  DataFrame -> DataFrame building blocks (arrays, dedupe,
  joins, graph components, sketches).
* ``sources``    readers: named tables, landing folders, catalog, JSON Lines.
* ``sinks``      writers: Parquet, tables, message topics.
* ``plans``      the jobs themselves, one module per subject area.
* ``streaming``  incremental and Structured Streaming variants of the jobs.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
