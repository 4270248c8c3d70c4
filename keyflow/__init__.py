"""keyflow: keyed event logs and the tables derived from them, on Spark.

The library reads raw keyed logs (Kafka-style envelope rows: key, value,
topic, partition, offset, timestamp), decodes them strictly, and derives
latest-value tables, change streams, running aggregates and joins from
them.  Every operation is a plain function from DataFrame to DataFrame, so
the same code runs over a batch replay of a log and, where noted, over a
Structured Streaming source.

Subpackages:

* ``keyflow.sources``   – log readers and writers (parquet logs, Kafka switch,
  console lines, bulk publishing).
* ``keyflow.functions`` – column-level helpers: strict JSON decoding and
  encoding, Unicode character splitting.
* ``keyflow.operators`` – record transforms, routing, tables, aggregates,
  ordered prefix scans and joins.
* ``keyflow.plans``     – the batch applications (orders, greetings, words,
  word table, abbreviations), one function per published result.
* ``keyflow.streaming`` – the continuous versions of those applications.
* ``keyflow.apps``      – command-line entry point that starts one named application.
"""

__version__ = "0.1.0"
