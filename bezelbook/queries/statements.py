"""DuckDB SQL reference implementations of the built-in queries, used for testing.

Each file in `sql/` is one SELECT, which may reference other files by name as if they were views.
"""

import re
from importlib.resources import files

_RELATION = re.compile(r"\b(?:FROM|JOIN) (\w+)")
_BINDING = re.compile(r"^-- Here (\w+) is (\w+)\.$", re.MULTILINE)


def load_sql_fragments() -> dict[str, str]:
    """Load the SQL fragments in `sql/`, keyed by file name without the extension."""
    scripts = files("bezelbook.queries").joinpath("sql").iterdir()
    return {
        script.name.removesuffix(".sql"): script.read_text("utf-8")
        for script in scripts
    }


def build_query_sql(name: str) -> str:
    """Build a query as a single SQL statement over views named after the input tables."""
    return prepend_ctes(load_sql_fragments()[name])


def prepend_ctes(statement: str) -> str:
    """Prepend the fragments that a statement depends on, directly or transitively, as CTEs.

    A directive such as `-- Here master_in_use is build_style_master.` overrides a fragment
    throughout the query.
    """
    fragments = load_sql_fragments()
    ctes: dict[str, str] = {}

    def visit(sql: str) -> None:
        fragments.update(
            {name: f"SELECT * FROM {target}" for name, target in _BINDING.findall(sql)}
        )
        for name in _RELATION.findall(sql):
            if name in fragments and name not in ctes:
                visit(fragments[name])
                ctes[name] = fragments[name]

    visit(statement)
    clauses = [
        f"{name} AS (\n{sql}\n)" for name, sql in {**ctes, "result": statement}.items()
    ]
    return "WITH " + ",\n".join(clauses) + "\nSELECT * FROM result"
