"""DuckDB SQL stating what some jobs return, over the raw tables registered
as views under their own names.  Used by the tests as an independent check.

A file may refer to another file's statement as ``{name}``; it is inlined as
a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def statement(name: str, folder: Path = HERE) -> str:
    text = (folder / f"{name}.sql").read_text()

    def inline(m):
        return "(" + statement(m.group(1)) + ")"

    return re.sub(r"\{(\w+)\}", inline, text).strip().rstrip(";")
