"""Top-up (mobile recharge) KPI analytics on Spark.

The package turns the message log of a mobile top-up service into order,
success, failure, revenue and latency figures by day, hour, minute and
province. Every step is a DataFrame function, so the same code serves batch
jobs over archived logs and Structured Streaming jobs over the live topic.

Layout:

* ``functions`` – column expressions: JSON field extraction, compact
  timestamps, success / amount / latency measures, stage names.
* ``sources`` – log, dimension and stored-offset readers.
* ``operators`` – DataFrame -> DataFrame steps: decode, quarantine, facts,
  province lookup, roll-ups, reports, counters.
* ``sinks`` – table layouts and restart-safe writers.
* ``plans`` – runnable jobs and named queries over a folder of tables.
* ``streaming`` – the notification stream job and its running views.
"""

__version__ = "0.1.0"
