"""DuckDB reference queries that define each job's expected output, used to test the Spark code.

Each query is stored in a `sql` directory next to the job's code and is named after its result. A query can select
from another by that name. Raw tables must be registered as views named after their files.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


class Statements:
    """A registry of the library's SQL statements and any others found under `extra_dirs`."""

    def __init__(self, *extra_dirs: Path) -> None:
        files = (
            file
            for directory in (Path(__file__).parent, *extra_dirs)
            for file in directory.rglob("*.sql")
        )
        self._texts = {file.stem: file.read_text("utf-8").strip() for file in files}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def text(self, name: str) -> str:
        """Build a self-contained query for `name`, with its dependencies inlined as common table expressions."""
        dependencies, pending = {}, [name]
        while pending:
            current = pending.pop()
            dependencies[current] = sorted(
                set(_TABLE_NAME.findall(self._texts[current])) & self._texts.keys()
            )
            pending.extend(
                dependency
                for dependency in dependencies[current]
                if dependency not in dependencies
            )
        ctes = ",\n".join(
            f"{cte} AS (\n{self._texts[cte]}\n)"
            for cte in TopologicalSorter(dependencies).static_order()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"
