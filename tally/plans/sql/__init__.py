"""Reference SQL (DuckDB dialect) stating what some queries return, used by the tests.

Each ``<query>.sql`` file is named for the query it checks and reads the line tables as views of
the same name; ``{erp_orders}`` stands for the shared ERP order-table fragment.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """The SQL of ``name`` with its placeholders filled: ``{erp_orders}`` by the shared ERP
    fragment and ``{query:other}`` by the SQL of query ``other`` as a subquery."""
    import re

    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    text = re.sub(r"\{query:([a-z_0-9]+)\}", lambda m: "(" + load(m.group(1)) + ")", text)
    fragment = (_HERE / "_erp_orders.sql").read_text(encoding="utf-8")
    return text.replace("{erp_orders}", fragment)


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def fragment(name: str) -> str:
    return load(name)
