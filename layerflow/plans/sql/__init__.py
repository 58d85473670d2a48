"""DuckDB statements that state what the batch jobs return, used to test them."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The text of ``<name>.sql`` without its leading comment line."""
    lines = (_HERE / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.startswith("-- "))
