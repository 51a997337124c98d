"""Reference DuckDB SQL that specifies each query's expected result, used to cross-check the Spark code.

Each statement is in the ``sql`` directory next to its query and may use the tables in ``definitions.sql``.
"""

from importlib import resources


def get_spec_sql(package: str, query_name: str) -> str:
    """Return the complete reference SQL for ``query_name`` in a subpackage such as ``reports``."""
    return with_definitions(
        (resources.files("starloom") / package / "sql" / f"{query_name}.sql").read_text(
            "utf-8"
        )
    )


def with_definitions(statement: str) -> str:
    """Prepend the shared definitions to a SQL statement."""
    definitions = (resources.files("starloom") / "definitions.sql").read_text("utf-8")
    return f"{definitions}SELECT * FROM (\n{statement}\n)"
