"""DuckDB reference SQL for the jobs, read from the .sql files beside them.

Each file is named after what it computes and runs over views named after the
landed tables. They state the expected results independently of Spark and are
used by the tests to check the jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Map of result name to DuckDB SQL text; ``<<name>>`` in a file stands for the query of another file."""
    texts = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
    return {name: re.sub("<<([a-z_]+)>>", lambda m: f"(\n{texts[m[1]]}\n)", text) for name, text in texts.items()}
