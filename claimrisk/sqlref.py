"""Reference SQL kept beside the operators it describes.

Each ``<name>.sql`` file in the package states, in plain SQL over the feed
tables, what one job returns. Tests run it in DuckDB and compare. A file may
embed another one as ``{{other_name}}``, which is replaced by that file's
text, so derived tables can reuse the feature SQL as a sub-query.
``{{unseen_:other_name}}`` reads the claim and patient tables whose names start
with ``unseen_`` instead.
"""

from __future__ import annotations

import pathlib
import re

_ROOT = pathlib.Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(?:(\w+):)?(\w+)\}\}")
_FEED_TABLE = re.compile(r"\b(FROM|JOIN) (inpatient_claims|outpatient_claims|beneficiaries)\b")


def _index() -> dict[str, pathlib.Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def reference_sql(name: str) -> str:
    """The SQL text for ``name`` with its includes expanded."""
    files = _index()

    def expand(key: str, depth: int = 0) -> str:
        if depth > 8:
            raise ValueError(f"include cycle at {key}")
        text = files[key].read_text()
        return _INCLUDE.sub(include(depth), text)

    def include(depth: int):
        def one(m: re.Match) -> str:
            text = expand(m.group(2), depth + 1)
            return _FEED_TABLE.sub(rf"\1 {m.group(1)}\2", text) if m.group(1) else text

        return one

    return expand(name)


def available() -> list[str]:
    return sorted(_index())
