"""Ready-made queries: each takes a session and a folder of raw tables, and returns a DataFrame.

They only connect `RawTables` to the operators and jobs. A query that runs a job lets it write to a scratch folder; call
the job itself to keep its files. The folder `sql` states most of the results a second time, in plain DuckDB SQL, and
the tests compare the two.
"""
