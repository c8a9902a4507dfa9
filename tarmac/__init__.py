"""tarmac: a Spark-native pipeline for flight-operations event feeds.

Broker messages are landed losslessly into a raw lake, each delivered run is
described by a manifest, and a batch job classifies every listed record as
valid, duplicate or rejected, derives flight state, delay observations and
bookings, audits them and publishes each run whole or not at all. Reports and
data-quality checks read the published tables.

Everything is expressed with DataFrames, Spark SQL functions and Structured
Streaming; the run is a column, so one job handles any number of runs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
