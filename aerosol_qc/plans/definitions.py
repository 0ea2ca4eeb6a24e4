"""Reference implementations of the jobs as DuckDB SQL over the input tables, used to verify results in tests."""

from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"
SHARED_TERMS = SQL_FOLDER / "shared" / "terms.sql"


def load_sql_definitions(folder: Path = SQL_FOLDER) -> dict[str, str]:
    """Load each `.sql` file in `folder` as a full statement, keyed by job name, with shared definitions prepended."""
    shared_sql = SHARED_TERMS.read_text(encoding="utf-8")
    queries = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(folder.glob("*.sql"))
    }
    return {
        name: f"{shared_sql}SELECT * FROM (\n{query})"
        for name, query in queries.items()
    }
