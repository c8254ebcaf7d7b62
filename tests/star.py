"""Extract warehouse contents without surrogate keys so two warehouses can be compared."""

from collections import Counter

from starcart.quality.checks import FOREIGN_KEYS
from starcart.schemas import STAR_SCHEMA, primary_key
from starcart.sources.datasets import Warehouse


def content(warehouse: Warehouse) -> dict[str, Counter]:
    """Return a multiset of rows per table, dropping primary keys and replacing foreign keys with referenced rows."""
    referenced_tables = {(fk.table, fk.column): fk.target for fk in FOREIGN_KEYS}
    rows_by_id = {}
    for table in STAR_SCHEMA:
        rows = warehouse[table].toArrow().to_pylist()
        rows_by_id[table] = {}
        for row in rows:
            row_id = row.pop(primary_key(table))
            for column, value in row.items():
                if value is not None and (table, column) in referenced_tables:
                    row[column] = rows_by_id[referenced_tables[table, column]][value]
            rows_by_id[table][row_id] = tuple(row.values())
        assert len(rows_by_id[table]) == len(rows), f"{table} repeats an id"
    return {table: Counter(rows.values()) for table, rows in rows_by_id.items()}
