"""Table definitions: schema, constraints and partitioning."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NULL_PARTITION = "none"
PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class Table:
    """A table's name, its schema and the constraints enforced on every write.

    ``id_column`` must be unique and non-null, and ``required`` columns must be non-null.
    ``partition`` builds the partition expression; each partition can be overwritten independently.
    Partition folders are named ``<layout>=<partition>`` to distinguish partitioning schemes.
    """

    name: str
    schema: StructType
    id_column: str | None = None
    required: tuple[str, ...] = ()
    partition: Callable[[], Column] | None = None
    layout: str = PARTITION_COLUMN

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def bucketed(self, key: Sequence[str], num_buckets: int) -> "Table":
        """Return a copy of this definition with each partition hash-bucketed by ``key``."""

        def build_partition_expr() -> Column:
            bucket = F.pmod(F.xxhash64(*key), F.lit(num_buckets))
            return F.concat_ws("_", self.partition_label(), bucket)

        return replace(
            self,
            partition=build_partition_expr,
            layout=f"{self.layout}_of_{num_buckets}",
        )

    def partition_label(self) -> Column:
        """Return an expression for each row's partition value."""
        if self.partition is None:
            return F.lit("all")
        return F.coalesce(self.partition().cast("string"), F.lit(NULL_PARTITION))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in ``df``, such as its months."""
        return [
            label for (label,) in df.select(self.partition_label()).distinct().collect()
        ]

    def partition_in(self, folder: str) -> str | None:
        """Parse a folder's partition value, or return None if it is not in the table's layout."""
        layout, _, label = folder.rpartition("/")[2].partition("=")
        return (
            unquote(label)
            if self.partition and layout == self.layout and label
            else None
        )
