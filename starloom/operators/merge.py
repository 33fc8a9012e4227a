"""Insert, update and upsert as DataFrame transformations.

An upsert is a single full outer join that yields the unchanged, updated and inserted rows together.
Jobs use each row's merge action to rewrite only what has changed, and to report what they did.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import timestamp_literal
from starloom.operators.constraints import enforce_constraints
from starloom.operators.joins import Lookup, join_lookups
from starloom.operators.numbering import assign_identity, get_max_id
from starloom.operators.ranking import top_per_group
from starloom.operators.skew import find_hot_keys
from starloom.storage.scratch import materialize

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


class OnMatch(Enum):
    """When a source row overwrites a target row that has the same key."""

    ALWAYS = "always"
    IF_DIFFERENT = "if-different"
    IF_PREFERRED = "if-preferred"


@dataclass(frozen=True)
class SortPreference:
    """Ranks versions of a row by ``column``, descending or ascending. Nulls always rank last."""

    column: str
    greatest: bool = True

    def best_first(self) -> Column:
        return (F.desc_nulls_last if self.greatest else F.asc_nulls_last)(self.column)

    def beats(self, other: Column) -> Column:
        value = F.col(self.column)
        return F.coalesce(
            value > other if self.greatest else value < other, value.isNotNull()
        )


@dataclass(frozen=True)
class MergeRule:
    """The merge key, the attributes to update, and the precedence among versions of a row.

    With ``ordered_ids``, new rows are numbered in key order, so their ids are reproducible.
    """

    id_column: str
    key: tuple[str, ...]
    attributes: tuple[str, ...]
    prefer: tuple[SortPreference, ...]
    ordered_ids: bool = True


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], preferences: Sequence[SortPreference]
) -> DataFrame:
    """Keep the preferred row per key. Rows with a null in the key never match and are dropped."""
    order_by = [preference.best_first() for preference in preferences]
    return top_per_group(df.dropna(subset=list(key)), key, order_by)


def find_unmatched_rows(
    source: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return source rows whose key is not in ``target``. Duplicate target keys shuffle once."""
    return source.join(target.select(*key).distinct(), list(key), "left_anti")


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    rule: MergeRule,
    run_ts: datetime,
    on_match: OnMatch = OnMatch.ALWAYS,
) -> DataFrame:
    """Merge ``source`` into ``target``, leaving the ids of inserted rows null.

    Each row also gets an ``action`` and a ``previous`` struct with its prior attributes and load
    timestamp. If a key is duplicated in the target, the update applies to every duplicate.
    """
    key = list(rule.key)
    value_columns = [*rule.attributes, "load_dttm"]
    source_columns = dict.fromkeys(
        [*key, *rule.attributes, *(p.column for p in rule.prefer)]
    )
    deduped = deduplicate_by_key(source.select(*source_columns), key, rule.prefer)
    incoming = deduped.select(
        *key, *rule.attributes, timestamp_literal(run_ts).alias("load_dttm")
    )
    existing = target.select(
        rule.id_column, *key, F.struct(*value_columns).alias("previous")
    )
    action = (
        F.when(F.isnull("previous"), INSERTED)
        .when(F.isnotnull("load_dttm") & _should_update(rule, on_match), UPDATED)
        .otherwise(KEPT)
    )
    value_exprs = [
        f"if(action = '{KEPT}', previous.`{v}`, `{v}`) AS `{v}`" for v in value_columns
    ]
    joined = _salted_full_outer_join(existing, incoming, rule).withColumn(
        "action", action
    )
    return joined.selectExpr(rule.id_column, *key, *value_exprs, "previous", "action")


def assign_insert_ids(merged: DataFrame, rule: MergeRule, last_id: int) -> DataFrame:
    """Materialize the merge result and assign ids after ``last_id`` to the inserted rows."""
    if not rule.ordered_ids:
        return assign_identity(merged, rule.id_column, last_id).rows
    merged = materialize(merged)
    is_new = F.col("action") == INSERTED
    inserts = assign_identity(
        merged.where(is_new), rule.id_column, last_id, rule.key
    ).rows
    return merged.where(~is_new).unionByName(inserts)


def differs_from_previous(columns: Sequence[str]) -> Column:
    """Return a null-safe check that any of ``columns`` differs from its ``previous`` value."""
    return F.expr(
        " OR ".join(f"NOT (`{name}` <=> previous.`{name}`)" for name in columns)
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    rule: MergeRule,
    run_ts: datetime,
    on_match: OnMatch = OnMatch.ALWAYS,
) -> DataFrame:
    """Update matching target rows, even with nulls, and insert unmatched source rows.

    Ids never change, and nothing is deleted.
    """
    merged = merge_rows(target, source, rule, run_ts, on_match)
    return assign_insert_ids(merged, rule, get_max_id(target, rule.id_column)).select(
        target.columns
    )


def insert_rows(
    target: DataFrame,
    source: DataFrame,
    id_column: str,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Append ``source`` with new ids, in ``order_by`` order if given. Missing columns are null."""
    inserts = source.withColumn(id_column, F.lit(None).cast("long"))
    numbered = assign_identity(
        inserts, id_column, get_max_id(target, id_column), order_by
    ).rows
    return target.unionByName(numbered, allowMissingColumns=True).select(target.columns)


def update_from(target: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Update matching target rows with the columns of ``updates``, including null values.

    Updates with a null in the key match nothing. Duplicate update keys raise ``ConstraintError``.
    """
    columns = [name for name in updates.columns if name not in key]
    staged = materialize(
        updates.select(*key, F.struct(*columns).alias("_new")).dropna()
    )
    enforce_constraints(staged, [], key, "an update")
    joined = join_lookups(target, [Lookup(staged, key, "left")])
    new = F.col("_new")
    values = {
        name: F.when(new.isNull(), F.col(name)).otherwise(new[name]) for name in columns
    }
    return joined.withColumns(values).select(target.columns)


def compare_versions(before: DataFrame, after: DataFrame, id_column: str) -> DataFrame:
    """Return one row of counts: rows before and after, and rows inserted, removed or changed."""
    old, new = [
        df.select(id_column, F.struct(*before.columns).alias(name))
        for name, df in (("old", before), ("new", after))
    ]
    return old.join(new, id_column, "full").agg(
        F.count("old").alias("rows_before"),
        F.count("new").alias("rows_after"),
        F.count_if(F.isnull("old")).alias("rows_inserted"),
        F.count_if(F.isnull("new")).alias("rows_removed"),
        F.count_if(F.col("old") != F.col("new")).alias("rows_changed"),
    )


def _salted_full_outer_join(
    target: DataFrame, source: DataFrame, rule: MergeRule
) -> DataFrame:
    """Run a full outer join, salting the target's hot keys to spread them across tasks.

    A hot key's source row is replicated to every salt. The target row with the lowest id is pinned
    to salt 0, so only that replica can identify a new key. Other unmatched replicas are dropped.
    """
    key = list(rule.key)
    row_id = F.col(rule.id_column)
    (hot_keys,) = find_hot_keys(target, [key])
    if not hot_keys:
        return target.join(source, key, "full")
    min_ids = target.where(hot_keys.matches()).groupBy(key).agg(F.min(row_id)).collect()
    salt = F.when(row_id.isin([row[-1] for row in min_ids]), 0).otherwise(
        F.col("_salt")
    )
    salted = hot_keys.spread(target, [rule.id_column]).withColumn("_salt", salt)
    joined = salted.join(hot_keys.replicate(source), [*key, "_salt"], "full")
    return joined.where("previous IS NOT NULL OR _salt = 0")


def _should_update(rule: MergeRule, on_match: OnMatch) -> Column:
    if on_match is OnMatch.ALWAYS:
        return F.lit(True)
    if on_match is OnMatch.IF_DIFFERENT:
        return differs_from_previous(rule.attributes)
    comparisons = [
        F.when(differs_from_previous([p.column]), p.beats(F.col("previous")[p.column]))
        for p in rule.prefer
    ]
    return F.coalesce(*comparisons, F.lit(False))
