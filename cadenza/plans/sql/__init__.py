"""DuckDB statements that state what each job returns, over views named
after the raw tables.  They are the tests' independent statement of each
result.  A statement may start with ``-- uses: a, b`` to name shared common
table expressions (files ``_a.sql``, ``_b.sql``) that it builds on."""

from __future__ import annotations

import os

_DIR = os.path.dirname(__file__)


def _read(name: str) -> str:
    with open(os.path.join(_DIR, name), encoding="utf-8") as fh:
        return fh.read()


def _fragments(name: str, seen: list[str]) -> None:
    text = _read(f"_{name}.sql")
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses:"):
        for dep in first[len("-- uses:"):].split(","):
            dep = dep.strip()
            if dep and dep not in seen:
                _fragments(dep, seen)
    if name not in seen:
        seen.append(name)


def statement(name: str) -> str:
    """The full DuckDB statement for ``name``, with its fragments in front."""
    body = _read(f"{name}.sql")
    first = body.splitlines()[0]
    deps: list[str] = []
    if first.startswith("-- uses:"):
        for dep in first[len("-- uses:"):].split(","):
            if dep.strip():
                _fragments(dep.strip(), deps)
    if not deps:
        return body
    ctes = ",\n".join(_strip_header(_read(f"_{d}.sql")) for d in deps)
    body = _strip_header(body)
    if body.lstrip().upper().startswith("WITH "):
        return "WITH " + ctes + ",\n" + body.lstrip()[5:]
    return "WITH " + ctes + "\n" + body


def _strip_header(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.startswith("-- uses:")]
    return "\n".join(lines).strip()


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_DIR)
                  if f.endswith(".sql") and not f.startswith("_"))
