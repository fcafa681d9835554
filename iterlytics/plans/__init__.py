"""Jobs bound to stored tables: each function takes a session and the folder holding the tables.

The SQL constants beside the jobs state the same results in DuckDB's dialect over views named
after the tables; the tests compare both.
"""
