"""Reference statements, written for DuckDB, that state what some jobs return.

They are an independent second implementation used to test the Spark jobs:
each ``sql/<name>.sql`` file is the body of one statement over tables
registered under their own names. Statements that read typed trades get the
shared ``trades`` definition (``sql/trades.sql``) prefixed as common table
expressions.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
_SHARED = {"trades"}


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def names() -> list[str]:
    """Names with a reference statement."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and f[:-4] not in _SHARED)


def statement(name: str) -> str:
    """The full reference statement for ``name``."""
    body = _read(name)
    if re.search(r"\b(trades|envelopes|fields)\b", body):
        shared = _read("trades")
        body = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--")).strip()
        if body.upper().startswith("WITH "):
            return "WITH " + shared.strip() + ",\n" + body[5:]
        return "WITH " + shared.strip() + "\n" + body
    return body
