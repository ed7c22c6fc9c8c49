"""kiln: warehouse-operations analytics as Spark DataFrame jobs.

Subpackages:

* ``sources``   - declared-schema readers and file sinks (CSV unload/load, listings).
* ``functions`` - reusable column expressions (LIKE matching, rounding, text rules).
* ``operators`` - DataFrame -> DataFrame operators grouped by domain.
* ``plans``     - whole jobs that read a folder of tables and run operators.
* ``streaming`` - Structured Streaming jobs over the query log and staged files.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
