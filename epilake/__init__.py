"""epilake: country-level public-health reporting on Spark.

``plans`` holds the batch jobs, ``streaming`` the streaming jobs; they are
built from ``sources`` (readers and landing), ``operators`` (joins, pivots,
serving loads, windows) and ``functions`` (column expressions).
"""
