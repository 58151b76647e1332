"""Standard reports that run operators and jobs on the warehouse for the published dates.

A plan is a function that takes a SparkSession and a warehouse folder and returns a DataFrame.
Plans that run a job write its output to a new folder under ``spark.checkpoint.dir``.

Each module has a matching ``<module>_sql`` with a reference implementation in DuckDB SQL,
written for clarity rather than scale. The tests compare the two.
"""
