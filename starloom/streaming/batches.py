"""Read tables as streams, and apply each micro-batch to a store exactly once."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.sources.tables import guarded_columns, schema_with_sentinels
from starloom.storage.scratch import materialize, temporary_work
from starloom.storage.store import Draft, Store
from starloom.storage.table import Table


def read_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` as a stream, including files added later.

    The stream fails if a file is missing a column that the job uses.
    """
    reader = spark.readStream.schema(schema_with_sentinels(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Unlike a plain path, a glob can match either a single file or a folder.
    stream_df = reader.parquet(f"{folder}/{{{table.name}.parquet}}")
    return stream_df.select(guarded_columns(table))


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that applies each micro-batch to a store.

    The batch id is committed atomically with the batch's writes, so batches replayed after a
    failure are skipped. The job can be stopped at any point and restarted on the same store,
    which also holds its checkpoint. A job with ``settings`` runs in an isolated session.
    """

    name: str
    rows: DataFrame
    apply: Callable[[Draft, DataFrame], None]
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, store: Store, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. ``"5 minutes"``) or ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        stream_df = (
            _with_isolated_session(self.rows, self.settings)
            if self.settings
            else self.rows
        )
        return (
            stream_df.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{store.location}/_checkpoints/{self.name}")
            .trigger(**trigger)
            .foreachBatch(
                lambda batch_df, batch_id: self.apply_once(store, batch_df, batch_id)
            )
            .start()
        )

    def catch_up(self, store: Store) -> Store:
        """Process all available data, then stop."""
        self.start(store).awaitTermination()
        return store

    def apply_once(self, store: Store, batch_df: DataFrame, batch_id: int) -> None:
        """Apply and commit a micro-batch, unless it has already been committed."""
        last_batch_key = f"{self.name}_batch"
        with temporary_work(store.spark):
            # Even a skipped batch must be computed, since that commits the stream's state.
            materialized_df = materialize(batch_df, store.spark, compact=True)
            draft = store.begin()
            if batch_id > draft.notes.get(last_batch_key, -1):
                self.apply(draft, materialized_df)
                draft.notes[last_batch_key] = batch_id
                draft.publish()


def _with_isolated_session(
    stream_df: DataFrame, settings: Mapping[str, str]
) -> DataFrame:
    """Rebind the stream to a copy of its session so ``settings`` do not affect other jobs."""
    parent_session = stream_df.sparkSession
    view_name = f"stream_{uuid4().hex}"
    session = parent_session.newSession()
    defaults = session.conf.getAll
    for name, value in (parent_session.conf.getAll | dict(settings)).items():
        if defaults.get(name) != value and session.conf.isModifiable(name):
            session.conf.set(name, value)
    stream_df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        parent_session.catalog.dropGlobalTempView(view_name)
