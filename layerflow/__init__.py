"""layerflow: layered trip and sales analytics tables on Apache Spark.

Raw trip feeds (JSON landing files, CSV files and Avro-encoded messages) are
conformed into a raw *bronze* row set, refined into *silver* trips enriched with
zone names, and summed into *gold* route totals that are published to a
warehouse. Alongside the pipeline the package offers table maintenance jobs
(bulk loads that skip loaded files, insert-only merges, upserts, deletes,
clones, constraints, compaction and profiling) and sales analytics over a
skewed fact table.

Every job is written with the DataFrame, SQL and Structured Streaming APIs so
that Catalyst plans it and the work runs on the executors.
"""

__all__ = ["schemas", "session"]
