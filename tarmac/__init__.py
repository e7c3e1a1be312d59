"""tarmac: flight on-time analytics on Spark.

The package cleans raw on-time CSV lines into typed flight rows, ranks
airports and carriers, averages delays by airport, route and carrier,
extracts flight legs, and runs the same transforms on Structured Streaming.
Every transform is a ``DataFrame -> DataFrame`` function built from Spark
built-ins, so Catalyst can prune columns, push filters into the scan and
plan partial aggregation; input and output paths are always arguments.

Layout:

* ``tarmac.functions``  Column expressions (field splitting, casting, labels,
  exact rounding).
* ``tarmac.operators``  table transforms: cleaning, filters, aggregates,
  ranking.
* ``tarmac.sources``    readers for flight tables, raw CSV folders and
  topic folders.
* ``tarmac.sinks``      text writers, keyed versioned serving tables and
  the topic publisher.
* ``tarmac.plans``      the reports and one job function per query.
* ``tarmac.streaming``  micro-batch delay reports, keyed stream upserts,
  previews and the sliding word count.
"""

__version__ = "0.1.0"
