"""Read-only queries. Each `*_sql` module provides the equivalent DuckDB SQL for the tests."""
