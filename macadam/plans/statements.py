"""Reference DuckDB SQL for the jobs, run against views named after the tables in a data directory.

The queries favour clarity over performance, and the tests compare job output against them. A
query can use the CTEs defined in ``shared``, and can inline any other script with a ``$name`` placeholder.
"""

from __future__ import annotations

from functools import cache
from importlib.resources import files
from string import Template


def has_statement(job_name: str) -> bool:
    """Return whether the job has a reference SQL statement."""
    return job_name in _load_scripts()


def get_statement(job_name: str) -> str:
    """Return the fully expanded reference SQL statement for the job."""
    return with_shared_relations(_load_scripts()[job_name])


def with_shared_relations(query: str) -> str:
    """Prepend the shared CTEs to a query and recursively expand its ``$name`` placeholders."""
    sql = f"WITH\n$tables,\n$graph,\n$derived\nSELECT * FROM (\n{query}\n)"
    while (expanded := Template(sql).safe_substitute(_load_scripts())) != sql:
        sql = expanded
    return sql


@cache
def _load_scripts() -> dict[str, str]:
    subdirs = [entry for entry in files(__package__).iterdir() if entry.is_dir()]
    sql_files = [
        file
        for subdir in subdirs
        for file in subdir.iterdir()
        if file.name.endswith(".sql")
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for file in sql_files
    }
