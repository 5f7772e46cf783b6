"""Ready-made reports. Each is a function of a session and a folder of source tables.

The folder holds ``<table>.parquet`` for the tables listed in ``tables.SourceTables``. Where plain
SQL can state a result, a constant beside the function does so, in DuckDB's dialect and with no
regard for speed. The tests hold the two against each other.
"""
