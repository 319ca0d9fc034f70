"""quintal: weekly delivery-sales reporting and invoice collection on Spark.

The package is organised the way a Spark job is:

* ``functions``  Column expressions (parsing, keys, ISO weeks, formatting, slugs).
* ``sources``    Readers for the raw inputs (sheet exports, worklists, ERP pages,
                 fetched documents) and the file sinks.
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, week
                 catalog, comparisons, rankings, invoice matching and naming).
* ``plans``      Named end-to-end jobs that take a folder of tables and return
                 a DataFrame.
* ``streaming``  Structured Streaming forms of the ledger and collector jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
