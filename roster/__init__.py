"""roster: effective-dated workforce analytics on Spark.

The package turns nightly HR extracts (job, organization and pay transactions,
rescind lists, reference catalogues and a flat employee model) into a
type-2 star schema, month-end headcount and movement facts, hierarchy tables,
reports and data-quality checks.  Everything is written as DataFrame
transformations on built-in Spark functions, so Catalyst plans and
distributes the work.

Layout:

* ``functions``  column-level helpers (status codes, hashing, date bands).
* ``operators``  generic DataFrame operators (temporal resolution, as-of
  carry-forward, snapshot expansion, SCD2 merge, hierarchy walks, checks).
* ``sources``    readers, the raw position-feed parser and table sinks.
* ``plans``      the named jobs and reports, each ``job(spark, root)``.
* ``streaming``  restartable incremental staging of feed drops.
"""

OPEN_END = "9999-12-31"
