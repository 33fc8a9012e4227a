"""Anti-join against id sets that are too large to broadcast directly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import is_small
from starloom.storage.scratch import materialize

_MAX_BROADCAST_MASKS = 3_000_000


def exclude_ids(df: DataFrame, excluded_ids: DataFrame, id_column: str) -> DataFrame:
    """Return the rows whose id is not in ``excluded_ids``.

    Each range of 64 consecutive ids is packed into one bitmask, so far more sequential ids can be
    broadcast before a shuffle join is needed.
    """
    if is_small(df):
        return df.join(excluded_ids.select(id_column), id_column, "left_anti")
    word_index = F.shiftright(id_column, 6)
    bit = F.expr(f"shiftleft(1L, int(`{id_column}` & 63))")
    masks = materialize(
        excluded_ids.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit).alias("_mask")
        )
    )
    if masks.count() <= _MAX_BROADCAST_MASKS:
        masks = F.broadcast(masks)
    is_retained = F.coalesce(F.col("_mask").bitwiseAND(bit), F.lit(0)) == 0
    return (
        df.join(masks, word_index == F.col("_word"), "left")
        .where(is_retained)
        .select(df.columns)
    )
