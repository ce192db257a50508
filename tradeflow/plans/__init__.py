"""Ready-made queries: functions of a session and the folder that holds the input tables.

Each one wires the library's jobs together with their default settings and returns the result. A
job that keeps tables gets a new scratch folder, and a streaming job runs until it has caught up.

Beside a query stands, where SQL can say it, a ``..._SQL`` constant: an independent and
deliberately naive DuckDB statement of the same result, which the tests compare it with.
"""
