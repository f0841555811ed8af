"""SQL statements that state what some jobs return, for checking them.

Each ``<name>.sql`` file is one SELECT over the input tables (``papers``,
``pair_labels``, ``citations``, ``raw_lines``) written in portable SQL
that DuckDB runs.  A file may build on other files: a first line
``-- uses: a, b`` makes ``a`` and ``b`` available as relations, and
``load`` prepends them as common table expressions in dependency order.
``{stop_words}`` expands to the default English stop-word list.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

from citelink.functions.stopwords import sql_list

HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))


@cache
def _raw(name: str) -> tuple[tuple[str, ...], str]:
    text = (HERE / f"{name}.sql").read_text()
    uses: tuple[str, ...] = ()
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses:"):
        uses = tuple(u.strip() for u in first[len("-- uses:"):].split(",") if u.strip())
    return uses, text.replace("{stop_words}", sql_list())


def _order(name: str, seen: list[str]) -> None:
    for dep in _raw(name)[0]:
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)


def load(name: str) -> str:
    """The full statement for ``name`` with its dependencies inlined."""
    order: list[str] = []
    _order(name, order)
    deps = order[:-1]
    body = _raw(name)[1].strip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_raw(d)[1].strip().rstrip(';')}\n)" for d in deps)
    lines = [ln for ln in body.splitlines() if not ln.startswith("-- uses:")]
    body = "\n".join(lines).strip()
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
