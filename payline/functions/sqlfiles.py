"""Loading SQL text kept in ``.sql`` files inside the package.

A line ``-- include: NAME`` is replaced by the text of ``NAME.sql`` from the
same folder, so shared common table expressions are written once.
"""

from __future__ import annotations

from pathlib import Path


def load_sql(folder: Path, name: str) -> str:
    text = (folder / f"{name}.sql").read_text()
    out = []
    for line in text.splitlines():
        stripped = line.strip()
        if stripped.startswith("-- include:"):
            out.append(load_sql(folder, stripped.split(":", 1)[1].strip()))
        else:
            out.append(line)
    return "\n".join(out)
