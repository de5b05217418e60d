"""claimflow: enrich, route and total insurance claim events with Spark.

The library turns a customer change feed into a versioned table, joins every
claim to the customer version in force when it was submitted, routes the
enriched claims by declarative rules into several outputs, and sums validated
losses over 30-second tumbling windows, in batch and as Structured Streaming
queries.

Layout:

* ``claimflow.schemas``    - declared schemas of every input and output table
* ``claimflow.functions``  - column-level helpers (date parsing, casts, truth tests)
* ``claimflow.operators``  - generic DataFrame -> DataFrame operators
  (as-of join, latest-per-key, version history, tumbling sums, routing)
* ``claimflow.sources``    - readers and writers (tables, Avro, JSON gate, sinks)
* ``claimflow.plans``      - the claims and customer jobs, one function per query
* ``claimflow.streaming``  - standing queries with checkpoints and state
"""

__version__ = "0.1.0"
