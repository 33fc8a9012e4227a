"""Generate a deliberately corrupted copy of the sample tables to stress-test the jobs."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.compare import ALL_TABLES, STAR_TABLES
from tests.made_up import write_tables

_NON_NULLABLE_COLUMNS = (
    "order_id",
    "product_id",
    "craftsman_id",
    "customer_id",
    "load_dttm",
)
_LARGE_ID_OFFSET = 2**63 - 1_000_000


def write_edge_case_tables(sample_dir: str, output_dir: Path) -> str:
    """Copy the tables with ids near the int64 maximum, extra nulls and many duplicates.

    About a third of the rows in each order table and dimension become duplicates of one row. The
    last rows are dropped so that some orders have foreign keys above their dimension's maximum id.
    """
    rng = random.Random(7)
    tables = {}
    for table in ALL_TABLES:
        rows = pq.read_table(f"{sample_dir}/{table.name}.parquet").to_pylist()
        template_row = min(rows, key=lambda row: list(row.values()).count(None))
        is_star_table = table in STAR_TABLES
        preserved_columns = (table.id_column, "load_dttm") if is_star_table else ()
        duplicate_rate = 1 / 3 if is_star_table or "order_id" in table.columns else 0.05

        tables[table.name] = []
        for row in rows[:-2]:
            if rng.random() < duplicate_rate:
                row = template_row | {name: row[name] for name in preserved_columns}
            row = {
                k: v + _LARGE_ID_OFFSET if k.endswith("_id") and v else v
                for k, v in row.items()
            }
            for name in row:
                if rng.random() < 0.02 and not (
                    is_star_table and name in _NON_NULLABLE_COLUMNS
                ):
                    row[name] = None
            tables[table.name].append(row)
    return write_tables(output_dir, **tables)
