"""keelson: Spark DataFrame operators and batch/streaming jobs for dimension history,
order documents, toll pricing and Base64 JSON exports.

Every operator takes and returns DataFrames and is written with built-in Spark
expressions, so Catalyst can push filters and prune columns down to the scan.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
