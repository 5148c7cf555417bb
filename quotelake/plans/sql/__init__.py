"""Reference SQL (DuckDB dialect) defining each plan's expected result over the input tables.

The statements are written for clarity, not for scale, and the tests compare plan output to them.
A ``{{name}}`` placeholder expands to the statement in ``name.sql``.
"""

import re
from importlib.resources import files


def has_sql_statement(name: str) -> bool:
    """Return whether the plan has reference SQL. Approximations and trained models have none."""
    return (files(__name__) / f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Load the SQL for a plan or shared step, expanding placeholders recursively."""
    template = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: statement(match[1]), template)
