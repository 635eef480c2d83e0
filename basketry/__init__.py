"""Retail purchase analytics and product recommendation on Spark DataFrames.

Modules:

* ``basketry.sources`` – typed table reads, CSV part-file scans, sinks and
  codebook persistence.
* ``basketry.operators`` – DataFrame-in / DataFrame-out building blocks:
  cleaning, sampling, profiling, ratings, ranking, encoding, segments and
  statistical tests.
* ``basketry.functions`` – column expressions (list formatting, binary codes)
  and the p-value helpers.
* ``basketry.plans`` – whole jobs that go from table paths to a result
  (recommendation jobs, exploration reports, statistical test jobs).
* ``basketry.streaming`` – Structured Streaming versions of the running
  purchase aggregates.

Every function takes and returns Spark DataFrames; nothing is collected to the
driver except scalars, tiny bounded lists and fitted model objects.
"""

__version__ = "0.1.0"
