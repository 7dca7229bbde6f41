"""Load the reference DuckDB SQL statements that define each job's expected output.

The statements are stored alongside the jobs, in ``plans/sql`` and ``streaming/sql``, and favor
clear correctness over performance. Each reads the input tables as views of the same names. A
``-- uses: a, b`` line declares statements ``a`` and ``b`` as dependencies that it can also query.
"""

import re
from importlib.resources import files

_SQL_FOLDERS = ("plans/sql", "streaming/sql")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str) -> str:
    """Return the named statement as a single query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _load_steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def list_statement_names() -> set[str]:
    """Return all statement names, including those used only as dependencies."""
    folders = (files("deedmill") / folder for folder in _SQL_FOLDERS)
    return {
        file.name.removesuffix(".sql")
        for folder in folders
        for file in folder.iterdir()
    }


def _load_steps(name: str) -> dict[str, str]:
    for folder in _SQL_FOLDERS:
        file = files("deedmill") / folder / f"{name}.sql"
        if file.is_file():
            sql = file.read_text(encoding="utf-8")
            ctes = {}
            for dependency in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
                ctes |= _load_steps(dependency)
            return ctes | {name: sql}
    raise KeyError(f"no SQL statement is named {name}")
