"""DuckDB SQL stating what some jobs return, used to test them.

Each query file is a plain SELECT over the tables (registered as views
under their own names). A file whose first line is ``-- with: NAME`` is
appended to the common table expressions of ``NAME.sql``
(shared prefixes start with '_').
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def query(name: str) -> str:
    body = _text(name)
    first = body.splitlines()[0] if body else ""
    if first.startswith("-- with:"):
        prefix = _text(first.split(":", 1)[1].strip())
        rest = body.split("\n", 1)[1]
        return prefix.rstrip() + ("\n" if rest.lstrip().startswith(",") else "\n") + rest
    return body


def names() -> list[str]:
    """Query files; files starting '_' only hold shared table expressions."""
    return sorted(e.name[:-4] for e in resources.files(__package__).iterdir()
                  if e.name.endswith(".sql") and not e.name.startswith("_"))
