"""Named end-to-end jobs: each reads a folder of stored tables and returns a DataFrame.

Many jobs ship a DuckDB statement under ``plans/sql/<job>.sql`` that states the same
result over the same tables registered as views; ``sql_text`` returns it.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str | None:
    """The DuckDB statement that states job ``name``'s result, or None if it has none."""
    path = resources.files("churnscope.plans").joinpath("sql", f"{name}.sql")
    if not path.is_file():
        return None
    text = path.read_text()
    for part in ("_parsed_requests", "_score_rows", "clean_subscribers"):
        marker = "{{" + part.lstrip("_") + "}}"
        if marker in text:
            shared = resources.files("churnscope.plans").joinpath("sql", f"{part}.sql").read_text()
            text = text.replace(marker, shared.strip())
    return text
