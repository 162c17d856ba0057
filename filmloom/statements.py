"""Reference queries in DuckDB SQL, used to validate job results.

Each ``sql/NAME.sql`` file is one SELECT over the input tables. Its header may declare dependencies on other
files with ``-- uses: a, b``, which are then included as common table expressions (CTEs).
"""

import re
from collections.abc import Mapping
from pathlib import Path

SQL_FOLDERS = tuple(
    Path(__file__).parent / package / "sql" for package in ("plans", "streaming")
)
USES_PATTERN = re.compile(r"^-- uses: (.+)", re.MULTILINE)


def load(*extra_folders: Path) -> dict[str, str]:
    """Load all SQL statements, keyed by name."""
    return {
        path.stem: path.read_text("utf-8")
        for folder in (*SQL_FOLDERS, *extra_folders)
        for path in folder.glob("*.sql")
    }


def compose_query(name: str, statements: Mapping[str, str]) -> str:
    """Build a single query for the statement ``name``, with its transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for line in USES_PATTERN.findall(statements[cte_name]):
            for dependency in line.split(", "):
                if dependency not in ctes:
                    add_cte(dependency)
        ctes[cte_name] = statements[cte_name]

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
