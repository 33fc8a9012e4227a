"""Storage for the star schema written by the warehouse load."""

from collections.abc import Sequence

from pyspark.sql import functions as F

from starloom.errors import WarehouseStateError
from starloom.operators.joins import union_all
from starloom.plans.warehouse.model import ENTITIES, Entity
from starloom.plans.warehouse.star import Star
from starloom.sources.tables import require_columns, table_path
from starloom.storage.store import Store


class Warehouse(Store):
    """The store that holds the star schema, with the load's quarantine and change log."""

    def create_if_missing(self) -> "Warehouse":
        """Create the four empty tables, unless a warehouse already exists at this location."""
        draft = self.begin()
        if not draft.version:
            for entity in ENTITIES:
                draft.recreate(entity.table)
            draft.publish()
        return self

    def adopt(self, folder: str, entities: Sequence[Entity] = ENTITIES) -> "Warehouse":
        """Initialize the warehouse from plain Parquet tables in ``folder`` without modifying them.

        New ids start above every id in use, including those referenced only by orphaned orders.
        Otherwise, an orphaned order could be attributed to a newly inserted dimension row.
        """
        require_columns(self.spark, {entity.table: folder for entity in entities})
        with self.begin() as draft:
            if draft.version:
                raise WarehouseStateError(f"{self.location} already holds a warehouse")
            for entity in entities:
                draft.adopt(entity.table, table_path(folder, entity.table))
            all_rows = union_all(
                (draft.read(entity.table) for entity in entities), fill_missing=True
            )
            max_ids = all_rows.agg(
                *[F.max(entity.id_column) for entity in entities]
            ).first()
            for entity, last_id in zip(entities, max_ids):
                draft.reserve_ids(entity.table, max(last_id or 0, 0))
        return self

    def star(self) -> Star:
        """Return the published star schema, for jobs that must not run while a load is unfinished."""
        return Star.published(self.snapshot())
