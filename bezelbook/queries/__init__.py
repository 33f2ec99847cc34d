"""Built-in queries. Each takes a SparkSession and a folder of tables, and returns a DataFrame.

A query that runs a job writes the job's output to a new folder under `spark.checkpoint.dir` and
reads its result back from there. `sql/` contains plain SQL equivalents of most queries.
"""
