"""Plain SQL statements of what the queries return, for checking them with another engine.

Each ``sql/<name>.sql`` file states one query's result over the input tables
(``invoice_lines``, ``ledger_lines``) in DuckDB's dialect.  Files starting
with ``_`` are shared building blocks, spliced in where a statement names
them in braces, such as ``{kept_lines}``.  The statements are specifications,
not the implementation: they rank with global windows and sort freely.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Building blocks: placeholder -> file.
_PARTS = {
    "kept_lines": "_kept_lines.sql",
    "reasons": "_reasons.sql",
    "products": "_products.sql",
    "pareto_ranking": "pareto_ranking.sql",
}


def _read(name: str) -> str:
    text = (SQL_DIR / name).read_text()
    lines = [line for line in text.splitlines() if not line.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def expand(text: str) -> str:
    for _ in range(4):
        for key, file in _PARTS.items():
            marker = "{" + key + "}"
            if marker in text:
                part = _read(file)
                if key == "pareto_ranking":
                    part = part.replace("ORDER BY rnk, StockCode", "")
                text = text.replace(marker, part)
    return text


def reference_sql(name: str) -> str:
    """The SQL statement of query ``name``, building blocks spliced in."""
    return expand(_read(f"{name}.sql"))


def reference_queries() -> dict[str, str]:
    """Every query that has a SQL statement, by name."""
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
