"""Reference SQL for the jobs' results, written for DuckDB.

A ``NAME.sql`` file next to a job defines its result over the input tables as directly as possible, without regard
to scalability. It documents the job, and the tests compare the two. A ``-- uses: a, b`` line declares dependencies
on other SQL files, which the query references as tables.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _get_dependencies(name: str) -> list[str]:
    header = re.search(r"^-- uses: (.+)$", _load_sql_files()[name], re.MULTILINE)
    return header[1].split(", ") if header else []


def _build_dependency_graph(name: str) -> dict[str, list[str]]:
    graph = {name: _get_dependencies(name)}
    for dependency in _get_dependencies(name):
        graph |= _build_dependency_graph(dependency)
    return graph


def has_statement(name: str) -> bool:
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with all its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in TopologicalSorter(_build_dependency_graph(name)).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
