"""logsift: access-log structuring, reporting and ingestion on Apache Spark.

Common Log Format and SEC EDGAR access logs become typed tables (with the
rejected lines kept), traffic and error reports, and restartable batch and
streaming ingest jobs.  See ``logsift.plans`` for ready-made jobs and
``logsift.operators`` for the building blocks.
"""

__version__ = "0.1.0"
