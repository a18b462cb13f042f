"""arenaflow: windowed analytics over two-player match ("fight") records on Spark.

The package is a set of plain ``DataFrame -> DataFrame`` functions that accept batch
and streaming frames alike, plus ready-made jobs that read landed fight data,
assign records to tumbling windows, filter, reshape, union, band, co-group,
enrich and aggregate them, and write per-window text or JSON output.

Layout:

* ``arenaflow.functions``  column expressions (scores, bands, JSON rendering)
* ``arenaflow.sources``    table readers, strict JSON-line ingest, the roster
* ``arenaflow.operators``  windows, sides, joins, aggregates, dedupe, routing,
                           per-delivery watermarks
* ``arenaflow.sinks``      line, sharded and per-window file writers
* ``arenaflow.streaming``  Structured Streaming sources and checkpointed jobs
* ``arenaflow.plans``      end-to-end jobs, each a function of (spark, data_dir)
"""

__version__ = "0.1.0"
