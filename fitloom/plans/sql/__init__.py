"""DuckDB reference queries that define each job's expected output. Tests compare job results against them.

The queries favour clarity and correctness over speed, and never run on Spark. Each references its input
tables by name. A `${name}` placeholder expands to the statement with that name.
"""

from importlib.resources import files
from string import Template

_SQL_DIRS = (files("fitloom.plans") / "sql", files("fitloom.streaming") / "sql")


def statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(
        file.name.removesuffix(".sql")
        for folder in _SQL_DIRS
        for file in folder.iterdir()
        if _is_sql(file)
    )


def load_statement(name: str) -> str:
    """Load a SQL statement, recursively inlining the statements it references as subqueries."""
    (file,) = [
        folder / f"{name}.sql"
        for folder in _SQL_DIRS
        if (folder / f"{name}.sql").is_file()
    ]
    template = Template(file.read_text(encoding="utf-8"))
    return template.substitute(
        {ref: f"(\n{load_statement(ref)})" for ref in template.get_identifiers()}
    )


def _is_sql(file) -> bool:
    return file.name.endswith(".sql")
