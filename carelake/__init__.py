"""carelake: curation, maintenance, audit and reconciliation of primary-care records on Spark.

Every operator is a function from DataFrames to a DataFrame built from Spark's own
column expressions, so Catalyst plans, prunes and distributes the work.

Sub-packages:

* ``sources``   - declared source schemas, typed scans and table writers.
* ``functions`` - reusable column expressions (person key, mid-month date, grades...).
* ``operators`` - relational building blocks and the curation, terminology, registration,
  reconciliation, quality, incremental, drift and cohort operators.
* ``streaming`` - the incremental upsert driven by Structured Streaming.
* ``plans``     - runnable jobs that read a folder of source tables and return a result.
"""

__version__ = "0.1.0"
