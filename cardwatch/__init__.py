"""cardwatch: impossible-travel detection and text frequency jobs on Apache Spark.

The package is organised by role:

* ``cardwatch.functions`` - column expressions (distance, time, number and text formatting,
  tokenisation) that stay inside Spark's code-generated JVM operators.
* ``cardwatch.sources``   - typed readers for the stored tables, parsers and validators for the
  delivered ``;``-separated text files, and sinks that write tables and alert text.
* ``cardwatch.operators`` - DataFrame-to-DataFrame building blocks: machine enrichment, pairing of a
  card's transactions, scoring, per-card and per-machine rollups, word counts and sketches.
* ``cardwatch.plans``     - batch jobs composed from the operators, one function per report.
* ``cardwatch.streaming`` - Structured Streaming jobs over arrival-time and event-time windows.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
