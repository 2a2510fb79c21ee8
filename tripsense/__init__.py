"""tripsense: Spark jobs for a trip log (batch) and a sensor-reading feed (stream).

The batch side loads delimited trip files into a raw table and rolls them up
into day-partitioned summaries; the streaming side decodes JSON readings,
validates them, keeps the first valid reading per key and routes the rest to a
rejects table. Everything is expressed with DataFrame, Spark SQL and Structured
Streaming operations so that Catalyst plans it and the work scales out.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
