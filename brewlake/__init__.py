"""brewlake: a bronze, silver and gold pipeline for a paged brewery directory, on Spark.

The package turns raw page envelopes of a paged JSON API into dated bronze
snapshots, gates them on their key, reshapes them into a location-partitioned
silver table and publishes counts per brewery type and location as gold.
Around that core it offers the monitoring, profiling and history jobs a data
team runs over the same layers.  Every job is a Spark DataFrame plan; Python
runs on executors only where Spark has no built-in for the work.
"""

__all__ = ["schemas", "session"]
