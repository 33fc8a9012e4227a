"""Split a corpus into shards of nearly equal byte size, keeping identical texts together.

Groups of identical texts are sorted by digest, and shard boundaries are placed between groups to
minimize the largest shard: a binary search finds the minimum capacity at which greedy packing fits
in the requested number of shards.

The search never collects all groups. It runs on a summary of their end offsets, in which an
unresolved range may be split anywhere. Spark then refines only the ranges that were split, and the
search repeats until every boundary falls between two groups. The summary always allows a superset
of the valid boundaries, so the result is the exact optimum.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import prepare_document_bytes
from starloom.operators.numbering import add_running_totals
from starloom.storage.scratch import materialize


class BoundaryRange(NamedTuple):
    """Group end offsets from ``first`` to ``last`` that differ only in the lowest ``bits`` bits."""

    first: int
    last: int
    bits: int = 0


class BoundarySummary:
    """A summary of the known group end offsets, stored as sorted ranges."""

    def __init__(self, ranges: Iterable[BoundaryRange]):
        self.stretches = sorted(ranges)
        self._firsts = [span.first for span in self.stretches]
        self._total = self.stretches[-1].last

    def cuts(self, shards: int) -> list[int]:
        """Return the end offset of each shard.

        The capacity is recomputed for the remaining data after each boundary. This never increases
        it, and prevents unused capacity from accumulating in the last shards.
        """
        boundaries = []
        offset = 0
        capacity = max(self._total, 1)
        for remaining_shards in range(shards, 0, -1):
            if capacity > 1 and self._fits(offset, capacity - 1, remaining_shards):
                capacity = self._least_capacity(offset, capacity, remaining_shards)
            offset = self._fill(offset, capacity)
            boundaries.append(offset)
        return boundaries

    def stretches_across(self, boundaries: Iterable[int]) -> set[BoundaryRange]:
        """Return the ranges with a shard boundary strictly inside, where no group end is known."""
        candidates = (
            (self.stretches[bisect_right(self._firsts, boundary) - 1], boundary)
            for boundary in boundaries
        )
        return {
            span for span, boundary in candidates if span.first < boundary < span.last
        }

    def _least_capacity(self, start: int, max_capacity: int, shards: int) -> int:
        return bisect_left(
            range(max_capacity),
            True,
            1,
            key=lambda size: self._fits(start, size, shards),
        )

    def _fits(self, start: int, capacity: int, shards: int) -> bool:
        for _ in range(shards):
            start = self._fill(start, capacity)
        return start == self._total

    def _fill(self, start: int, capacity: int) -> int:
        """Return the end offset of the shard at ``start``. An oversized group gets its own shard."""
        limit = start + capacity
        if limit >= self._total:
            return self._total
        index = bisect_right(self._firsts, limit)
        end = min(self.stretches[index - 1].last, limit)
        return end if end > start else self._firsts[index]


def find_minimax_boundaries(
    group_ends_df: DataFrame, shards: int, zoom_bits: int = 12
) -> list[int]:
    """Return the end offset of each shard, given the running total ``end`` after each group.

    Each refinement pass collects at most ``2 ** zoom_bits`` rows per shard.
    """
    total = group_ends_df.agg(F.max("end")).first()[0] or 0
    summary = BoundarySummary(
        {BoundaryRange(0, 0), BoundaryRange(0, total, total.bit_length())}
    )
    while unresolved := summary.stretches_across(boundaries := summary.cuts(shards)):
        summary = BoundarySummary(
            set(summary.stretches) - unresolved
            | _refine_ranges(group_ends_df, unresolved, zoom_bits)
        )
    return boundaries


def assign_shards(docs: DataFrame, shards: int, row_overhead: int = 8) -> DataFrame:
    """Return each document's ``size``, ``text_crc32``, ``shard`` and zero-based ``slot`` in it.

    The size is the text's UTF-8 byte length plus ``row_overhead``. Null and empty texts form one
    group, with checksum 0. Within a group, slots are ordered by ``doc_id``. A group or text larger
    than the target shard size gets its own shard, and the rest are balanced across the other
    shards. If there are too few groups, the last shards stay empty. See ``llm.corpus`` for the
    handling of ids, duplicates, extra columns and empty tables.
    """
    if shards < 1 or row_overhead < 1:
        raise ValueError("shards and row_overhead must be positive")
    sizes_df = prepare_document_bytes(docs).select(
        "doc_id",
        (F.length("text").cast("long") + row_overhead).alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    increments = {"end": F.col("size"), "rank": F.lit(1)}
    cumulative_df = materialize(
        add_running_totals(materialize(sizes_df), [], ["digest", "doc_id"], increments)
    )
    group_ends_df = materialize(
        cumulative_df.groupBy("digest").agg(F.max("end").alias("end")).select("end")
    )
    boundaries = find_minimax_boundaries(group_ends_df, shards)

    ranks = dict(
        cumulative_df.where(F.col("end").isin(boundaries))
        .select("end", "rank")
        .collect()
    )
    first_ranks = F.lit([ranks.get(boundary, 0) + 1 for boundary in [0, *boundaries]])
    shard = F.size(
        F.filter(F.lit(boundaries), lambda boundary: boundary < F.col("end"))
    )
    slot = F.col("rank") - F.get(first_ranks, "shard")
    return cumulative_df.withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", "shard", slot.alias("slot")
    )


def _refine_ranges(
    group_ends_df: DataFrame, ranges: Iterable[BoundaryRange], zoom_bits: int
) -> set[BoundaryRange]:
    """Split each range by the next ``zoom_bits`` bits of its group end offsets."""
    prefixes_by_bits = defaultdict(list)
    for span in ranges:
        prefixes_by_bits[span.bits].append(span.first >> span.bits)
    refined_bits = [
        F.when(F.shiftright("end", bits).isin(prefixes), max(bits - zoom_bits, 0))
        for bits, prefixes in prefixes_by_bits.items()
    ]
    subranges_df = (
        group_ends_df.withColumn("bits", F.coalesce(*refined_bits))
        .dropna()
        .groupBy("bits", F.expr("shiftright(end, bits)"))
        .agg(F.min("end"), F.max("end"), F.count("*"))
    )
    refined_ranges = set()
    for bits, _, first, last, count in subranges_df.collect():
        if count > 2:
            refined_ranges.add(BoundaryRange(first, last, bits))
        else:
            refined_ranges |= {BoundaryRange(first, first), BoundaryRange(last, last)}
    return refined_ranges
