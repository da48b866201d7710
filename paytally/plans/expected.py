"""Expected results of the built-in queries, written as DuckDB SQL over views named after the tables.

The reference SQL favours simplicity over scalability, so it shares no optimizations with the Spark code it verifies.
"""

from importlib.resources import files

_SQL_FOLDER = files("paytally.plans") / "sql"
_SHARED_SQL_FILE = "_shared.sql"


def list_queries_with_sql() -> list[str]:
    """Return the names of the queries whose exact result is defined by reference SQL."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_FOLDER.iterdir()
        if entry.name != _SHARED_SQL_FILE
    )


def with_shared_ctes(query: str) -> str:
    """Wrap `query` in a complete SQL statement that starts with the shared CTEs."""
    return f"{(_SQL_FOLDER / _SHARED_SQL_FILE).read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"


def expected_sql(query_name: str) -> str:
    """Return the complete reference SQL statement for a query."""
    return with_shared_ctes(
        (_SQL_FOLDER / f"{query_name}.sql").read_text(encoding="utf-8")
    )
