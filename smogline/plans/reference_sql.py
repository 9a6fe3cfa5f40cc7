"""Reference SQL (DuckDB dialect) stating what the exact queries return.

Each `sql/<query>.sql` file computes the named query over the input tables
registered as views under their own names; files starting with `_` are
shared fragments. The SQL is a second, independent statement of each
query's result used to test the Spark plans; it is not how they run.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

_DAY_NAMES = "['Lunes', 'Martes', 'Miercoles', 'Jueves', 'Viernes', 'Sabado', 'Domingo']"
_BOX_LABELS = {
    "weekday_boxplot": f"{_DAY_NAMES}[f.weekday_num]",
    "weekday_boxplot_compat": f"CASE WHEN f.weekday_num = 7 THEN '' ELSE {_DAY_NAMES}[f.weekday_num + 1] END",
}


def _fragment(name: str) -> str:
    return (SQL_DIR / f"_{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """The full SQL text of query `name`."""
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    if "{boxplot}" in text:
        text = text.replace("{boxplot}", _fragment("boxplot").replace("{label}", _BOX_LABELS[name]))
    if "{plan}" in text:
        text = text.replace("{plan}", _fragment("plan"))
    if "{run_stations}" in text:
        text = text.replace("{run_stations}", _fragment("run_stations"))
    if "{measured}" in text:
        text = text.replace("{measured}", _fragment("measured"))
    if "{view}" in text:
        text = text.replace("{view}", _fragment("view"))
    return text


def reference_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
