"""Reference implementations of each job in plain DuckDB SQL, used as documentation and as independent tests.

Each statement is named after its job and stored in the `sql` directory next to it. It may select from the input tables
and from any other statement by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def _resolve_dependencies(statement: str) -> list[str]:
    """Return the names of a statement's transitive dependencies in topological order."""
    direct_deps = [
        name
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement)
        if name in statements()
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in [*_resolve_dependencies(statements()[name]), name]
        )
    )


def build_standalone_sql(statement: str) -> str:
    """Prepend a statement's dependencies as CTEs, so that it only requires the input tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{statements()[name]}\n)"
        for name in _resolve_dependencies(statement)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)" if ctes else statement


def get_job_sql(job_name: str) -> str:
    """Return the standalone SQL for the given job."""
    return build_standalone_sql(statements()[job_name])
