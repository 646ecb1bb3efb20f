"""SQL statements (DuckDB dialect) stating what some jobs return.

Each `<job>.sql` computes the job's rows directly from the landed tables
(registered as views under their table names).  Tests compare the Spark jobs
with these statements.  Files whose names start with `_` are shared WITH-clause
bodies that statements include with a marker line `-- include: _name`.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
INCLUDE = "-- include: "


def sql_statement(name: str) -> str:
    lines = []
    for line in (HERE / f"{name}.sql").read_text().splitlines():
        if line.startswith(INCLUDE):
            lines.append((HERE / f"{line[len(INCLUDE):].strip()}.sql").read_text().rstrip())
        else:
            lines.append(line)
    return "\n".join(lines)


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))
