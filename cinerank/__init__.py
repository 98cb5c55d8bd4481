"""cinerank: movie-rating analytics and recommendation on Spark.

The package is a library of DataFrame functions. It never creates or
configures a SparkSession; every function takes DataFrames (or a session
and paths) and returns lazy DataFrames, so Catalyst plans the whole job.

Layers:

* ``sources``   - readers and writers: flat tables, raw block files,
  ISO-8859-1 catalog lines, headerless CSV and a versioned table store.
* ``functions`` - column expressions (calendar names, star clamping and
  classes, the hash split bucket, line cleaning).
* ``operators`` - DataFrame -> DataFrame building blocks (joins, profiles,
  popularity, quality, merges, row numbering, evaluation, ALS, ranking).
* ``plans``     - whole jobs over a folder of tables, one function of
  ``(spark, base_dir)`` per report or job.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
