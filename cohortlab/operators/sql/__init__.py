"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<query>.sql`` file is one SELECT over the raw tables registered as views
under their own names. A file may begin with ``-- with: a, b`` to prepend the
shared common table expressions ``_a.sql`` and ``_b.sql`` (each of which may in
turn name its own). The tests compare each query with its SQL.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _header(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- with:"):
        return [x.strip() for x in first[len("-- with:") :].split(",") if x.strip()]
    return []


def _body(text: str) -> str:
    lines = text.strip().splitlines()
    if lines and lines[0].startswith("-- with:"):
        lines = lines[1:]
    return "\n".join(lines).strip()


def _fragments(names: list[str], seen: list[str]) -> list[str]:
    for n in names:
        if n in seen:
            continue
        text = (_HERE / f"_{n}.sql").read_text()
        _fragments(_header(text), seen)
        seen.append(n)
    return seen


def reference_sql(name: str) -> str:
    """The full SQL text for ``name``, shared fragments included."""
    text = (_HERE / f"{name}.sql").read_text()
    parts = [_body((_HERE / f"_{n}.sql").read_text()) for n in _fragments(_header(text), [])]
    body = _body(text)
    if not parts:
        return body
    joint = "" if body.startswith(",") else "\n"  # a body may go on with expressions of its own
    return "WITH " + ",\n".join(parts) + joint + body


def all_reference_sql() -> dict[str, str]:
    return {p.stem: reference_sql(p.stem) for p in sorted(_HERE.glob("*.sql")) if not p.stem.startswith("_")}
