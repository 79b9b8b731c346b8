"""Event analytics and rule evaluation on Spark DataFrames and Structured Streaming.

Sub-packages:

* ``sources``   - table loading, Kafka-record ingestion, JSON/CSV parsing, rule feeds.
* ``functions`` - column-level helpers (geohash, local time, conditions, keys).
* ``operators`` - DataFrame-to-DataFrame operators (counts, sequences, windows, joins).
* ``plans``     - ready-made jobs over a folder of tables, one function per job.
* ``streaming`` - Structured Streaming jobs with checkpointed, replay-safe sinks.
"""

__version__ = "0.1.0"
