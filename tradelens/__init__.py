"""tradelens: foreign-exchange trade performance and scenario risk on Spark.

Every operator takes and returns Spark DataFrames built from built-in
expressions, so the same plan runs on a laptop or a large cluster.

Modules:

* ``sources``    - reading the source tables, column checks and sinks.
* ``functions``  - column expressions shared by the operators (cleaning,
  date parsing, group measures, histogram bins).
* ``operators``  - the table computations: validation, normalization,
  performance, ordered scans (equity curves), scenario risk, factor
  sensitivity, market prices, trading sessions and upserts.
* ``plans``      - the named queries and the end-to-end jobs.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

from tradelens.errors import ValidationError

__all__ = ["ValidationError"]
