"""Jobs and analyses exposed as functions of ``(spark, data_dir)`` over a directory of ``NAME.parquet`` tables.

The input directory is never modified. Queries that run a job write to a new directory under
``spark.checkpoint.dir`` and return their output. Queries whose result can be specified exactly have a
reference DuckDB implementation in an adjacent ``.sql`` file, and the tests compare the two.
"""

from __future__ import annotations

import re
from pathlib import Path


def load_sql(name: str) -> str:
    """Load the statement in ``NAME.sql`` and expand its subquery placeholders."""
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    return expand_subqueries(path.read_text(encoding="utf-8"))


def expand_subqueries(statement: str) -> str:
    """Replace each ``{{name}}`` placeholder with the statement in ``name.sql`` as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", statement
    )
