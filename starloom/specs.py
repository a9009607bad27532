"""Independent DuckDB reference queries that define each job's expected output for tests.

Each query lives in a `sql` directory next to its job and reads the operational tables as views.
A file can declare dependencies on others with a line such as `-- uses: fact_rows, day_rows`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _files() -> dict[str, str]:
    paths = Path(__file__).parent.rglob("sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_files()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            cte for dep in direct_deps for cte in [*_resolve_dependencies(dep), dep]
        )
    )


def has_spec(name: str) -> bool:
    """Return whether the job has a reference query."""
    return name in _files()


def build_spec_sql(name: str) -> str:
    """Build the job's reference query as a single statement, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_files()[cte]})" for cte in [*_resolve_dependencies(name), name]
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
