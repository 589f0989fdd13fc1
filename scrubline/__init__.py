"""scrubline: auditing and cleaning related retail tables with Spark DataFrames.

Sub-packages:

* ``functions`` - Column expressions for text, dates and rule predicates.
* ``sources`` - declared schemas, table readers, CSV and durable storage.
* ``operators`` - table-agnostic audits, profiles, repairs, deduplication,
  integrity checks, quantiles, sequences, graph and similarity operators.
* ``plans`` - the store preset and the jobs that run over its tables.
* ``streaming`` - Structured Streaming versions of the arrival-time jobs.
"""

__version__ = "0.1.0"
