"""encore: the music-listening warehouse as Spark jobs.

The package turns the raw activity log and the song catalogue of a music
streaming app into a star schema (one fact, four dimensions), and runs the
listening reports, upkeep jobs and streaming jobs that a data team builds on
top of it.  Every job is a chain of DataFrame operations, so Catalyst plans
it and the work is spread over the cluster.

Layout:

- ``sources``: readers for the raw tables, the raw JSON lines and file prefixes.
- ``functions``: column expressions (load rules, calendar parts, text keys).
- ``operators``: reusable DataFrame operators (keys, skew-safe ordering,
  top-k, sketches, graph algorithms, quality checks).
- ``plans``: the jobs themselves, each ``job(spark, source_dir) -> DataFrame``.
- ``streaming``: Structured Streaming versions of the ingest and reports.
"""

__version__ = "0.1.0"
