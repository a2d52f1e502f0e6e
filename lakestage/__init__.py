"""lakestage: stage database and file extracts into a data lake with Spark, and check them.

The package is a set of plain functions over DataFrames:

* ``sources``   templated file scans, JDBC extracts and lake-zone queries
* ``functions`` column expressions shared by the jobs (keys, ledger periods, codes, text)
* ``operators`` staging keys, reconciliation, latest-version selection, lookups,
  range assignment and tree resolution
* ``sinks``     overwrites (compact, partitioned, schema-merging), manifests, vacuum,
  appends, upserts and partition replacement
* ``plans``     the jobs a data team runs: ledger reports, statement structures,
  receivables analytics, catalog-driven staging and lake upkeep
* ``streaming`` Structured Streaming versions of the receivables jobs
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
