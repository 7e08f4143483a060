"""streamtally: counting, de-duplicating and routing event records on Spark.

The package is a set of functions from DataFrame to DataFrame, plus
Structured Streaming jobs built from them:

* ``sources``   readers for message tables, Kafka, files, queues and JDBC
* ``functions`` Column helpers: strict JSON unpacking, time formats, tokens
* ``operators`` unpacking, counting, merging, routing and audit operators
* ``sinks``     writers for queue tables, text archives, Kafka and keyed tables
* ``streaming`` foreachBatch jobs with checkpoints and idempotent sinks
* ``plans``     ready-made queries over a folder of Parquet tables
"""

__version__ = "0.1.0"
