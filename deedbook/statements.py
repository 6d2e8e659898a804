"""Reference SQL statements that define the expected output of each report.

Each report has a ``.sql`` file of the same name next to its code, written in DuckDB's dialect against the exported
tables. It expresses the same logic as directly as possible, ignoring scalability, and the tests compare the report
against it. A ``-- uses: a, b`` line makes other statements available as CTEs.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_statement(name: str) -> str:
    """Load the named statement as executable SQL, including its dependencies."""
    return with_dependencies(_read_statement_file(name))


def with_dependencies(sql: str) -> str:
    """Prepend the statements that ``sql`` depends on as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for name in re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses: (.*)$", statement, re.MULTILINE))
        ):
            if name not in dependencies:
                collect_dependencies(_read_statement_file(name))
                dependencies[name] = _read_statement_file(name)

    collect_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name} AS (\n{definition})" for name, definition in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _read_statement_file(name: str) -> str:
    (path,) = _PACKAGE_DIR.rglob(f"{name}.sql")
    return path.read_text(encoding="utf-8")
