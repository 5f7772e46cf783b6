"""Taxi trip analytics on Apache Spark.

Transforms raw taxi meter records into bronze, silver and gold tables, business aggregates and
published documents. The packages, in dependency order:

* ``functions``: column expressions for time, money, geometry and text.
* ``sources``: readers and writers for files, tables and document collections.
* ``operators``: DataFrame-to-DataFrame transformations.
* ``models``: estimators trained on trip data.
* ``plans``: batch jobs that read from input paths and write to output paths.
* ``streaming``: streaming jobs that process files as they arrive in a directory.
* ``queries``: predefined reports over a directory of source tables.
"""

__version__ = "0.1.0"
