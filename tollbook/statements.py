"""Reference queries in plain DuckDB SQL, used to independently verify the Spark jobs.

Each package stores its statements in ``sql/``, one SELECT per file, referencing feeds by name.
A ``-- uses: a, b`` directive declares other statements that the SELECT reads as tables, and
``-- reads: a as b`` substitutes statement ``a`` wherever those dependencies read ``b``. ``{{a}}``
inlines statement ``a`` as a self-contained subquery, applying only its own substitutions.
"""

import re
from collections.abc import Iterator, Mapping
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_READS_AS_PATTERN = re.compile(r"^-- reads: (\w+) as (\w+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def statement(name: str, **overrides: str) -> str:
    """Build self-contained SQL for the named statement. Each keyword adds or overrides a SELECT of that name."""
    selects = {**_load_statements(), **overrides}
    selects |= {
        target: selects[replacement]
        for replacement, target in _READS_AS_PATTERN.findall(selects[name])
    }
    ctes = ",\n".join(
        f"{cte} AS (\n{selects[cte]})"
        for cte in dict.fromkeys(_resolve_dependencies(name, selects))
    )
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: f"({statement(match[1])})", f"WITH {ctes}\nSELECT * FROM {name}"
    )


def statement_exists(name: str) -> bool:
    """Return whether a statement with this name exists."""
    return name in _load_statements()


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str, selects: Mapping[str, str]) -> Iterator[str]:
    for line in _USES_PATTERN.findall(selects[name]):
        for dependency in line.split(", "):
            yield from _resolve_dependencies(dependency, selects)
    yield name
