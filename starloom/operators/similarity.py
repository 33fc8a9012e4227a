"""Find all string pairs within edit distance 2, without an all-pairs comparison.

If a string is split into three segments, two edits leave one intact and shift it only slightly. So
only strings that share a segment need comparing (Li et al., "Pass-Join", 2011). When too many share
one, such as a common first name, that segment is removed and the remainder is split recursively
until the groups are small. No step loses a matching pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import Lookup, join_lookups, union_all
from starloom.storage.scratch import materialize

MAX_EDIT_DISTANCE = 2


def find_similar_text_pairs(
    df: DataFrame, block: str, text: str, max_group_size: int = 128
) -> DataFrame:
    """Return similar, unequal strings per block as ``block``, ``text``, ``other``, ``distance``.

    Each pair appears once, with ``text < other``. An edit inserts, deletes or replaces a code
    point. Groups above ``max_group_size`` are split again; this affects speed, never the result.
    """
    texts = materialize(
        df.select(block, text).dropna().distinct().toDF("block", "text")
    )
    # Each string probes for matches of equal or shorter length; `own` flags its indexed segments.
    probes = texts.select(
        "*",
        F.xxhash64("block").alias("group"),
        F.col("text").alias("rest"),
        F.explode(F.sequence(F.lit(0), F.lit(MAX_EDIT_DISTANCE))).alias("shorter"),
    ).withColumn("own", F.col("shorter") == 0)

    matches = []
    while True:
        segments = _block_by_segments(probes)
        oversized = materialize(
            segments.where(F.length("rest") - F.col("shorter") > MAX_EDIT_DISTANCE)
            .groupBy("group")
            .agg(F.count("*").alias("size"), F.bool_or("own").alias("owned"))
            .where(F.col("size") > max_group_size)
        )
        if oversized.isEmpty():
            return union_all([*matches, _verify_candidate_pairs(segments)]).distinct()
        segments = join_lookups(
            segments, [Lookup(oversized, ["group"], "left")], spread_by=["text"]
        )
        matches.append(_verify_candidate_pairs(segments.where("size IS NULL")))
        probes = materialize(segments.where("owned").select(probes.columns).distinct())
        # Near-identical strings stay in one group however often they are split, so raise the limit.
        max_group_size *= 2


def _block_by_segments(probes: DataFrame) -> DataFrame:
    """Assign each probe to one group per candidate segment, keeping the remainder in ``rest``.

    A match's first segment is probed at the start and its last at the end. The middle one is probed
    in place and after one insertion; a deletion there is an insertion for the other string.
    """
    segment, length_diff, shift, rest = map(
        F.col, ("piece", "shorter", "shift", "rest")
    )
    positions = F.expr(
        "inline(array((0, 0), (1, 0), (1, 1), (2 AS col1, shorter AS col2)))"
    )
    length = F.length(rest) - length_diff
    start = (length * segment / 3).cast("int") + shift
    end = (length * (segment + 1) / 3).cast("int") + shift
    return (
        probes.where(length >= 0)
        .select("*", positions.alias("piece", "shift"))
        .select(
            "block",
            "text",
            F.xxhash64(
                "group", length, segment, rest.substr(start + 1, end - start)
            ).alias("group"),
            F.concat(F.left(rest, start), F.substr(rest, end + 1)).alias("rest"),
            "shorter",
            (F.col("own") & (shift == 0)).alias("own"),
        )
    )


def _verify_candidate_pairs(segments: DataFrame) -> DataFrame:
    """Pair strings that share a segment, and keep those within ``MAX_EDIT_DISTANCE``."""
    indexed = segments.where("own").select(
        "group", "block", F.col("text").alias("other")
    )
    return (
        segments.select("group", "block", "text")
        .join(indexed, ["group", "block"])
        .where("text != other")
        .select(
            "block",
            F.least("text", "other").alias("text"),
            F.greatest("text", "other").alias("other"),
            F.levenshtein("text", "other", MAX_EDIT_DISTANCE).alias("distance"),
        )
        .where("distance > 0")
    )
