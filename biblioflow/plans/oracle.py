"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<job>.sql`` file reads the stored tables as views named after
them; files that use ``catalogue`` get the cleaned catalogue
(``sql/clean_catalogue.sql``) as a common table expression.  The test
suite runs these statements with DuckDB and compares them with the jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def statement(name: str) -> str:
    """The runnable SQL of job ``name``."""
    body = _read(name)
    if "FROM catalogue" in body:
        return f"WITH catalogue AS (\n{_read('clean_catalogue')}\n)\nSELECT * FROM (\n{body}\n)"
    return body


def oracle_queries() -> dict[str, str]:
    """Job name to reference SQL, for every job that has one."""
    return {path.stem: statement(path.stem) for path in sorted(SQL_DIR.glob("*.sql"))}
