"""Reports and jobs over the rental tables, one module per subject.

Every report takes a ``RentalTables`` bundle (or a Spark session and a
folder of Parquet tables) and returns a lazy DataFrame; jobs that write
tables say so in their docstrings.
"""
