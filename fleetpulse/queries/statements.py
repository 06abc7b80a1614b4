"""Independent DuckDB SQL implementations of the queries, used to cross-check their results.

The statements expect each table of an extract to be registered as a view of the same name. They
favour simple constructs, such as pairwise joins, over scalable query plans.
"""

from pathlib import Path

# Result columns omitted from the SQL statements because they depend on where files were written.
COLUMNS_OMITTED_FROM_SQL = {
    "bronze_ingest": ["_source_file"],
    "bronze_stream_ingest": ["_source_file"],
}

_SQL_DIR = Path(__file__).parent


def list_statement_files() -> dict[str, Path]:
    """Return the `.sql` file of each query that has one, keyed by query name."""
    return {path.stem: path for path in sorted(_SQL_DIR.glob("*/*.sql"))}


def with_layer_ctes(select_sql: str) -> str:
    """Wrap a SELECT statement as a subquery and prepend the shared CTEs from `layers.sql`."""
    return f"{(_SQL_DIR / 'layers.sql').read_text(encoding='utf-8')}SELECT * FROM (\n{select_sql})"


def load_statement(name: str) -> str:
    """Load the SQL statement for a query, including the shared CTEs."""
    return with_layer_ctes(list_statement_files()[name].read_text(encoding="utf-8"))
