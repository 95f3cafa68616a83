"""Aircraft telemetry analytics on Spark.

Decodes and cleans position reports, computes per-country and event-time window
statistics, trains a distributed Isolation Forest, combines it with safety rules
to flag unusual flights, and builds the tables a monitoring view reads.  Every
operator is a DataFrame transformation, usable in batch and, where Spark allows,
on streaming DataFrames.
"""

__version__ = "0.1.0"
