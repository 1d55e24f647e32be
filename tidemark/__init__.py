"""tidemark: clickstream and event-data analytics on Spark SQL and Structured Streaming.

The package is a set of plain DataFrame-to-DataFrame functions that compose with
``DataFrame.transform``:

* ``tidemark.sources``   readers and parsers for raw click files, Kafka-shaped records,
                         text and TSV files, JSON documents and JDBC warehouse tables,
                         plus the matching writers;
* ``tidemark.functions`` column expressions shared by the jobs (strict integer parsing,
                         Java-style tokenising, epoch-millisecond time helpers);
* ``tidemark.operators`` the reusable operators: event-time windows, rankings, running
                         (per-key, order-sensitive) aggregates, watermarks and lateness,
                         timers, joins, layout control and user-defined callbacks;
* ``tidemark.plans``     the named analytic jobs, each a function of
                         ``(spark, data_dir) -> DataFrame`` over the source tables;
* ``tidemark.streaming`` Structured Streaming forms of the jobs, with checkpoints,
                         watermarks, ``foreachBatch`` sinks and stateful processors.
"""

__version__ = "0.1.0"
