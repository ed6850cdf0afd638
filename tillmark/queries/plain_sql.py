"""Reference SQL implementations of the queries, for validating results on another engine.

The files in ``sql`` use the DuckDB dialect and expect the extract's tables as views. They are
written for clarity, not for scale. Queries with random or approximate results have no file.
"""

from pathlib import Path

_FOLDER = Path(__file__).with_name("sql")
_SHARED_TABLES_PATH = _FOLDER / "shared_tables.sql"


def load_sql_queries(folder: Path = _FOLDER) -> dict[str, str]:
    """Load a complete statement for each ``<query name>.sql`` in ``folder``, keyed by name."""
    files = (
        file for file in sorted(folder.glob("*.sql")) if file != _SHARED_TABLES_PATH
    )
    return {file.stem: with_shared_tables(file.read_text()) for file in files}


def with_shared_tables(statement: str) -> str:
    """Prepend the shared common table expressions (CTEs) to ``statement``."""
    return f"WITH\n{_SHARED_TABLES_PATH.read_text()}SELECT * FROM (\n{statement})"
