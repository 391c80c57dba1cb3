"""Reference SQL for the validation and reconciliation jobs, for DuckDB.

Each statement is written independently of the Spark plans, as plain joins
and aggregates over the landing tables registered as views under their own
names. Tests run both and compare the results; the statements are not used
by the jobs themselves.
"""

from __future__ import annotations

import re
from pathlib import Path

from stocktally.functions.text import STRIP_CHARS

_HERE = Path(__file__).parent

# The strip set as a DuckDB expression: chr(9) || chr(10) || ...
_WS_EXPR = "(" + " || ".join(f"chr({ord(c)})" for c in STRIP_CHARS) + ")"


def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def shared_definitions() -> str:
    """The common named subqueries: file checks, day decisions, staged inputs, reconciliation."""
    return (_text("accepted_inputs").rstrip() + ",\n" + _text("reconciled_figures")).replace("$WS", _WS_EXPR)


def _dated_figures() -> str:
    """The reconciliation's definitions over records grouped by their own dates."""
    text = re.sub(r"\b(facts|figures|sold|reconciliation)\b", r"dated_\1", _text("reconciled_figures"))
    return text.replace("staged_", "dated_")


def statement(query_sql: str) -> str:
    """A complete statement: the shared definitions followed by one query's final SELECT."""
    body = "\n".join(
        line for line in shared_definitions().splitlines() if not line.lstrip().startswith("--")
    )
    query_sql = query_sql.replace("$DATED", _dated_figures()).replace("$WS", _WS_EXPR).strip()
    if query_sql.upper().startswith("WITH "):
        # The job's own named subqueries follow the shared ones.
        return "WITH\n" + body.strip() + ",\n" + query_sql[5:] + "\n"
    return "WITH\n" + body.strip() + "\n" + query_sql + "\n"


def named_statements() -> dict[str, str]:
    """Complete statements by job name, from the ``-- name:`` sections of reference_queries.sql."""
    out: dict[str, str] = {}
    name = None
    lines: list[str] = []
    for line in _text("reference_queries").splitlines():
        if line.startswith("-- name:"):
            if name:
                out[name] = statement("\n".join(lines))
            name, lines = line.split(":", 1)[1].strip(), []
        else:
            lines.append(line)
    if name:
        out[name] = statement("\n".join(lines))
    return {k: v.rstrip().rstrip(";") + "\n" for k, v in out.items()}
