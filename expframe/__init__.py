"""expframe: Spark jobs for machine-learning experiment data.

The package turns raw evaluation logs, benchmark-suite results, score
summaries and hyperparameter-sweep histories into analysis tables. Every
operator is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can prune columns, push filters into the scan and
plan the shuffles; Python runs inside tasks only where a model or a per-key
state machine needs it.

Layout:

* ``sources``   -- declared table schemas, log ingestion, registry, exports
* ``functions`` -- reusable Column expressions (JSON typing, text, chat)
* ``operators`` -- the table operators, grouped by domain
* ``plans``     -- named jobs that read a folder of tables and run operators
* ``streaming`` -- Structured Streaming forms of ingestion and trial tracking
"""

__version__ = "0.1.0"
