"""trajframe: per-frame analytics of molecular-simulation trajectories on Apache Spark.

A trajectory is a table with one row per atom per frame.  Every operator in this
package is a function from DataFrame to DataFrame written with built-in Spark SQL
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan and
plans partial aggregation before each shuffle.  Only sinks and the result store
trigger Spark jobs.

Modules
-------
sources     reading the atom table, parsing raw trajectory text, staging, export
functions   column helpers (finite checks, Java-style number text, distances)
operators   selections, per-frame moments, pair distance histograms, data checks
plans       the per-frame result store and the request log service
streaming   Structured Streaming jobs over arriving trajectory files and requests
jobs        ready-to-run jobs that read a folder of tables and return a DataFrame
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
