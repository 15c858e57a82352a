"""Reference SQL implementations that the tests compare query results against.

Each ``sql/<name>.sql`` file contains one DuckDB ``SELECT``, written for clarity rather than scale. It
may read the raw tables and reference the result of any other SQL file by that file's name.
"""

import re
from pathlib import Path

_COMMENTS_AND_TEXTS = re.compile(r"--[^\n]*|'[^']*'")


class PlainSql:
    """Loads the reference SQL files from the library and any additional ``roots``."""

    def __init__(self, *roots: Path) -> None:
        files = (
            file
            for root in (Path(__file__).parent, *roots)
            for file in root.glob("*/sql/*.sql")
        )
        self.selects = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def steps(self, name: str) -> list[str]:
        """Return the dependencies of ``name`` in topological order, followed by ``name`` itself."""
        ordered_steps: list[str] = []

        def visit(step: str) -> None:
            if step not in ordered_steps:
                for token in re.findall(
                    r"\w+", _COMMENTS_AND_TEXTS.sub(" ", self.selects[step])
                ):
                    if token in self.selects:
                        visit(token)
                ordered_steps.append(step)

        visit(name)
        return ordered_steps

    def statement(self, name: str) -> str:
        """Build a single statement for ``name`` with its dependencies as CTEs, so it needs only the raw tables."""
        ctes = ",\n".join(
            f"{step} AS MATERIALIZED (\n{self.selects[step]})"
            for step in self.steps(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"
