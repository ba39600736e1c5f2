"""DuckDB statements of what some batch jobs return, one file per job.

Each file reads the stored tables registered as views under their own names
(``post_messages``, ``feed_lines``, ``events``, ``stream_commits``, ...).
Only jobs whose inputs never depend on a repeated JSON key are stated: DuckDB
keeps the first of a repeated key, the jobs the last.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def statements() -> dict[str, str]:
    """Every statement by job name."""
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as f:
                out[name[: -len(".sql")]] = f.read()
    return out
