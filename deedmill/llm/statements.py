"""DuckDB SQL equivalents of the corpus jobs that can be expressed entirely in SQL."""

from importlib.resources import files

_FOLDER = files("deedmill.llm") / "sql"

ARCHIVED_PAGES = (_FOLDER / "archived_pages.sql").read_text(encoding="utf-8")
REPEATED_PASSAGES = (_FOLDER / "repeated_passages.sql").read_text(encoding="utf-8")
