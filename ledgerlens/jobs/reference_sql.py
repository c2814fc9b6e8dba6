"""Reference SQL (DuckDB dialect) that states what some jobs return, used to test them.

Each statement reads the raw tables as views under their own names. A file
whose first line is ``-- uses: NAME, ...`` reads each NAME's result as a
table: the statement of NAME is put in front as a common table expression
named after the stored table it states (see ``STORED_AS``).
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


STORED_AS = {"warehouse_load": "fact_profit_loss", "company_dimension": "dim_company"}


def reference_sql(name: str) -> str:
    """The reference statement of the job ``name``, with the statements it uses put in front."""
    text = (_DIR / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses:"):
        used = [u.strip() for u in first.split(":", 1)[1].split(",")]
        ctes = ",\n".join(f"{STORED_AS[u]} AS (\n{reference_sql(u)}\n)" for u in used)
        return f"WITH {ctes}\n{text}"
    return text


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))
