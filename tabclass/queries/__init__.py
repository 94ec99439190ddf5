"""Predefined queries over the incident tables. Each takes (spark, data_dir) and returns a DataFrame.

Query artifacts (models, quarantined rows, exports) are written to a new subdirectory of the shared
directory. To control the output paths, call the functions in `plans` and `streaming` directly.

Each `<topic>_sql` module provides DuckDB SQL equivalents of the `<topic>` queries, where possible.
"""
