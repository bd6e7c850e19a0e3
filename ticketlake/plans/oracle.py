"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``<name>.sql`` file beside the jobs states in plain SQL what the job of
the same name returns.  Files may refer to the shared views
``parsed_extract``, ``clean_incidents``, ``kpi_incidents`` and ``calendar``; ``reference_sql``
prepends their definitions as common table expressions.  ``current_incidents``
is the clean table over the latest version of each ticket, ``valid_incidents``
the latest valid version of those from extracts and workbooks.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
SHARED_VIEWS = ("parsed_extract", "clean_incidents", "kpi_incidents", "calendar", "latest_versions", "current_incidents",
                "valid_incidents")


def _read(name: str) -> str:
    if name == "latest_versions":
        return _read("latest_incident_versions")
    if name == "current_incidents":
        return _read("clean_incidents").replace("incident_extract", "latest_versions")
    text = (HERE / f"{name}.sql").read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def available() -> list[str]:
    """Names of jobs that have reference SQL."""
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem not in SHARED_VIEWS)


def reference_sql(name: str) -> str:
    """Self-contained SQL for ``name`` over the input tables."""
    body = _read(name)
    needed: list[str] = []

    def need(view: str, text: str) -> None:
        if re.search(rf"\b{view}\b", text) and view not in needed:
            dep = _read(view)
            for other in SHARED_VIEWS:
                if other != view:
                    need(other, dep)
            needed.append(view)

    for view in SHARED_VIEWS:
        if view != name:
            need(view, body)
    if not needed:
        return body
    ctes = ",\n".join(f"{v} AS (\n{_read(v)}\n)" for v in needed)
    if re.match(r"(?i)with\s", body):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
