"""Reference SQL (DuckDB dialect) stating what each query returns, for tests.

Each `<name>.sql` file holds the final SELECT of one query. Shared steps such as
typing the landed records or building the fact rows live in `steps/<step>.sql`
and are listed on a file's first line as `-- with: step1, step2`; `sql_for`
puts them in front, in dependency order, as common table expressions.
"""

from __future__ import annotations

from importlib import resources

_HEADER = "-- with:"


def _text(name: str, step: bool = False) -> str:
    folder = resources.files(__package__)
    if step:
        folder = folder.joinpath("steps")
    return folder.joinpath(f"{name}.sql").read_text()


def _steps(text: str) -> list[str]:
    first = text.splitlines()[0] if text else ""
    if not first.startswith(_HEADER):
        return []
    return [s.strip() for s in first[len(_HEADER):].split(",") if s.strip()]


def sql_for(name: str) -> str:
    """The full reference SQL of query `name`, shared steps included."""
    body = _text(name)
    steps: list[str] = []

    def need(step: str) -> None:
        if step in steps:
            return
        for dep in _steps(_text(step, step=True)):
            need(dep)
        steps.append(step)

    for s in _steps(body):
        need(s)
    if not steps:
        return body
    ctes = ",\n".join(f"{s} AS (\n{_strip(_text(s, step=True))}\n)" for s in steps)
    rest = _strip(body)
    own = rest.split("\n", 1) if rest.startswith("--") else ["", rest]
    if own[-1].startswith("WITH"):  # the query has steps of its own
        return f"WITH {ctes},\n{own[-1][len('WITH'):]}"
    return f"WITH {ctes}\n{rest}"


def _strip(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.startswith(_HEADER)]
    return "\n".join(lines).strip().rstrip(";")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    names = []
    for entry in resources.files(__package__).iterdir():
        n = entry.name
        if n.endswith(".sql"):
            names.append(n[:-4])
    return sorted(names)
