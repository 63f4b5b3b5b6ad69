"""blotter: incident-report analytics on Spark.

Every analysis is a pure function from a DataFrame of incident reports to a
lazy DataFrame. Nothing is collected, cached or registered as a view unless a
job asks for it; the caller decides when to act. Jobs in ``blotter.plans.jobs``
combine analyses, write their outputs and can be restarted.

Sub-packages:

- ``sources``: readers for the report feed, raw CSV exports and the district
  list; staging into year-partitioned Parquet; previews and chart exports.
- ``functions``: column expressions (text slices for year, month and hour,
  zone flags, strict date and time parsing, validation checks).
- ``operators``: reusable relational building blocks (counting, top-n per
  group, share of a parent group, latest copy per key, size-checked joins).
- ``plans``: the analyses and the jobs that run them.
- ``streaming``: Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
