"""Reference SQL definitions of the queries, in DuckDB's dialect.

Most queries have a definition in their package's ``sql`` directory. These are not optimized for
scale; the tests use them to validate the Spark results. A file can reference another file by name,
as if it were a view.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_RELATION = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def sql_definition(name: str, *extra_roots: Path) -> str | None:
    """Return the query's SQL with its dependencies inlined as CTEs, or ``None`` if undefined."""
    roots = (Path(__file__).parent, *extra_roots)
    files = {path.stem: path for root in roots for path in root.glob("*/sql/*.sql")}
    if name not in files:
        return None
    sql_by_name, deps, pending = {}, {}, [name]
    while pending:
        view = pending.pop()
        sql_by_name[view] = files[view].read_text(encoding="utf-8")
        deps[view] = sorted(files.keys() & _RELATION.findall(sql_by_name[view]))
        pending += [dep for dep in deps[view] if dep not in sql_by_name]
    ctes = (
        f"{view} AS (\n{sql_by_name[view]})"
        for view in TopologicalSorter(deps).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
