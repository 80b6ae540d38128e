"""ledgerwatch: transaction monitoring on Apache Spark.

Decodes transaction feeds, totals each account's activity in tumbling
windows, raises threshold alerts, keeps every transaction in an
ingestion-hour Parquet lake and reports at-risk volume per account, in
batch and with Structured Streaming. Every job is a DataFrame plan; the
package holds no row data on the driver.

Layout:

* ``functions``  column expressions (money rounding, instants, JSON, display text)
* ``sources``    readers for the topic, the landing directory, the lake and the alert store
* ``operators``  DataFrame -> DataFrame building blocks
* ``sinks``      writers: alert store, lake, landing directory, topic
* ``streaming``  Structured Streaming jobs
* ``plans``      end-to-end jobs over a folder of tables
"""

__version__ = "0.1.0"
