"""Jobs over the input tables: each function takes a session and a data folder.

A data folder holds ``flight_records.parquet``, ``departures.parquet`` and
``flight_csv_lines.parquet``.  Where a job's result can be stated exactly, a SQL
text beside it (a ``*_SQL`` constant) computes the same result over views of
those tables and serves as its test.
"""
