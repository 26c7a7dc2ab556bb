"""Reference SQL of the warehouse models, for checking results with an
independent engine (DuckDB) over the same landing and source tables.

Each model's SQL lives in ``sql/<model>.sql`` and names the models it reads;
``reference_sql`` inlines those as common table expressions, so the result is
one self-contained query over the base tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Models each model reads, in build order.
MODEL_INPUTS: dict[str, list[str]] = {
    "stg_orders": [],
    "stg_order_items": [],
    "stg_products": [],
    "stg_users": [],
    "dim_date": [],
    "dim_users": ["stg_users"],
    "dim_products": ["stg_products"],
    "dim_sellers": [],
    "fact_orders": ["stg_order_items", "stg_orders", "stg_products"],
}


def model_sql(name: str) -> str:
    """The model's own SQL, reading other models by name."""
    return (SQL_DIR / f"{name}.sql").read_text()


def _closure(name: str, seen: list[str]) -> list[str]:
    for dep in MODEL_INPUTS[name]:
        _closure(dep, seen)
        if dep not in seen:
            seen.append(dep)
    return seen


def reference_sql(name: str) -> str:
    """A self-contained query for ``name`` over the base tables only."""
    deps = _closure(name, [])
    if not deps:
        return model_sql(name)
    ctes = ",\n".join(f"{dep} AS (\n{model_sql(dep)}\n)" for dep in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{model_sql(name)}\n) AS {name}"
