"""Batch jobs, grouped by domain.

The `.sql` files alongside the code are reference implementations in plain DuckDB SQL, not designed to scale.
Tests compare their results with the jobs' output. `{{name}}` in these files expands to the query in `name.sql`.
"""
