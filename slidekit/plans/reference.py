"""Reference SQL: DuckDB statements stating what a job returns, over views named after the tables.

Each ``sql/<job>.sql`` holds the final part of one statement; ``sql/_current.sql`` holds the
shared definitions (current annotation, current spectrum, excluded slides, assembled frame) it
builds on.  They are used to check the Spark jobs, not to run them."""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str, folder: str = SQL_DIR) -> str:
    """The full DuckDB statement for job ``name``."""
    with open(os.path.join(folder, "_current.sql")) as f:
        prefix = "\n".join(line for line in f.read().splitlines() if not line.startswith("--"))
    with open(os.path.join(folder, f"{name}.sql")) as f:
        body = f.read()
    return prefix + "\n" + body


def reference_names(folder: str = SQL_DIR) -> list[str]:
    return sorted(os.path.splitext(f)[0] for f in os.listdir(folder)
                  if f.endswith(".sql") and not f.startswith("_"))
