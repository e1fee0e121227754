"""eventlens: event-stream analytics on Spark.

Composable DataFrame and Structured Streaming operators for event tables and
topics: decode and quarantine landed Kafka records, assign event time, compute
per-partition watermarks, summarize log activity in tumbling event-time
windows, route late rows to their own output, keep keyed running totals and
count-window averages, tokenize and count words, iterate feedback loops, and
run all of it as restartable streams.

Sub-packages:

* ``functions`` - column expressions (number parsing, tokenizing, payload decoding)
* ``sources``   - readers for landed topics, tables and line files
* ``operators`` - DataFrame -> DataFrame operators
* ``plans``     - scalable building blocks shared by the operators
* ``streaming`` - Structured Streaming jobs with checkpointed state
* ``jobs``      - ready-made jobs taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
