"""keelson: fleet backup planning, corpus word statistics and table extracts on Spark.

Every public function either takes DataFrames and returns a DataFrame (the
operators), or takes a SparkSession and the folder holding the input tables
and returns the result of one complete job (the plans).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
