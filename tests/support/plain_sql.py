"""Load the DuckDB SQL reference implementations of the Spark queries.

The statements are stored in `sql` directories next to the queries, one file per result. They are
written for clarity and share no code with the Spark jobs, so tests can compare the two. A file may
begin with `-- uses: a, b` to declare dependencies on other files and read their results as tables.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

import starmart

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class ReferenceSql:
    """Reference SQL statements from the library and any extra directories with the same layout."""

    def __init__(self, *extra_roots: Path):
        roots = (Path(starmart.__file__).parent, *extra_roots)
        files = (path for root in roots for path in sorted(root.glob("*/sql/*.sql")))
        self._texts = {path.stem: path.read_text(encoding="utf-8") for path in files}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build a self-contained query over the source tables, with its dependencies as CTEs."""
        dependencies, pending = {}, [name]
        while pending:
            cte_name = pending.pop()
            dependencies[cte_name] = re.findall(
                r"\w+", " ".join(_USES.findall(self._texts[cte_name]))
            )
            pending += [
                dep for dep in dependencies[cte_name] if dep not in dependencies
            ]
        cte_order = TopologicalSorter(dependencies).static_order()
        ctes = ",\n".join(
            f"{cte_name} AS (\n{self._texts[cte_name]})" for cte_name in cte_order
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"
