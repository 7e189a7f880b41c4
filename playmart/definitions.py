"""Reference SQL definitions of the job results, in DuckDB's dialect.

Each package stores them in its ``sql`` directory, one file per result, named after that result.
They favor readability over scalability, and the tests validate the Spark jobs against them. A file
declares its dependencies on other files with a ``-- uses: first, second`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def read_definitions(*extra_dirs: Path) -> dict[str, str]:
    """Return each definition by name, as a single query that depends only on the input tables."""
    queries = {
        path.stem: path.read_text(encoding="utf-8")
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in sorted(directory.rglob("*.sql"))
    }

    def resolve_dependencies(name: str) -> list[str]:
        deps = [
            dep
            for line in _USES_PATTERN.findall(queries[name])
            for dep in line.split(", ")
        ]
        return [
            *(cte_name for dep in deps for cte_name in resolve_dependencies(dep)),
            name,
        ]

    def build_query(name: str) -> str:
        cte_names = dict.fromkeys(resolve_dependencies(name))
        ctes = (
            f"{cte_name} AS MATERIALIZED (\n{queries[cte_name]})"
            for cte_name in cte_names
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    return {name: build_query(name) for name in queries}
