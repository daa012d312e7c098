"""fleetlake: a Spark-native lake for vehicle telemetry.

Raw messages land in a bronze table partitioned by UTC date and hour, are
cleaned into a silver table, and feed gold reports (last known state,
fastest vehicles per hour, rule-based anomalies), quality gates, an
injection scanner and a set of fleet analytics. Every operator is a
DataFrame transformation that Spark plans and runs; I/O lives in
``fleetlake.sources`` and the layer jobs in ``fleetlake.plans``.
"""

__all__ = ["schema", "session"]
