"""DuckDB SQL reference implementations of the queries, used to compute expected results in tests.

Statements favour clarity over performance. Each reads the raw sources as views and declares dependencies on
other statements in this directory with a ``-- uses:`` directive. Monetary amounts are summed with
``round(fsum(...), 6)``, which removes floating-point error as the library's own sums do, so that both
implementations round ties the same way.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql_statement(name: str) -> bool:
    """Return whether the query has reference SQL. Approximations, samples and forest scores do not."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Load the named SQL statement with its dependencies inlined."""
    return inline_dependencies(_read_sql_file(name))


def inline_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of ``sql`` as common table expressions."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for directive in _USES_DIRECTIVE_PATTERN.findall(query):
            for name in directive.split(", "):
                if name not in dependencies:
                    collect_dependencies(_read_sql_file(name))
                    dependencies[name] = _read_sql_file(name)

    collect_dependencies(sql)
    ctes = ",\n".join(f"{name} AS (\n{query})" for name, query in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if dependencies else sql


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
