"""Detect and mask credentials, including those identifiable only from a combination of matches.

Some patterns are high-confidence on their own. Others, such as a username, host or short password,
are too common to report alone. These weak candidates are interval-joined to the other matches in
their scope (a paragraph or config file section) and reported only when a secret appears near an
identifier or endpoint. The implementation uses only built-in Spark functions.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.corpus import prepare_documents
from starloom.storage.scratch import materialize


class Rule(NamedTuple):
    """A detection rule that matches a ``label`` pattern followed by a ``value`` pattern, both ASCII.

    A match is certain if its value has at least ``certain_from`` characters, and weak otherwise.
    """

    kind: str
    role: str
    label: str
    value: str
    certain_from: int | None = None


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"[A-Za-z0-9+/_.=-]+"
_KEY_CHARACTER = r"[A-Za-z0-9+/_-]"
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]*(?::[0-9]{1,5})?"
_URL_USER = r"[A-Za-z0-9%_.~-]{1,64}"
_URL_PASSWORD = r"[A-Za-z0-9%_.~!$*+=-]{1,128}"
_MIXED_CHARACTER_LOOKAHEADS = "".join(
    f"(?={_KEY_CHARACTER}{{0,31}}[{chars}])" for chars in ("0-9", "A-Z", "a-z")
)


def _setting_pattern(names: str) -> str:
    return f"(?<![A-Za-z])(?i:{names}){_ASSIGNMENT_PATTERN}"


# One rule per credential component. Spans with the same start offset are sorted in this order.
RULES = (
    Rule(
        "assign",
        "secret",
        f"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}",
        _VALUE,
        6,
    ),
    Rule("access", "identifier", "", "AKIA[A-Z0-9]{16,}", 20),
    Rule("hex", "secret", "", "[0-9a-f]{24,}", 24),
    Rule(
        "key",
        "secret",
        _setting_pattern("pwd|pass|passphrase|(?:secret|access|account)_?key"),
        _VALUE,
    ),
    Rule(
        "opaque",
        "secret",
        "(?<![A-Za-z0-9+/_.=-])",
        f"{_MIXED_CHARACTER_LOOKAHEADS}{_KEY_CHARACTER}{{32,}}={{0,2}}",
    ),
    Rule("url_password", "secret", f"(?<=://){_URL_USER}:", f"{_URL_PASSWORD}(?=@)"),
    Rule("session", "identifier", "", "ASIA[A-Z0-9]{16,}"),
    Rule(
        "account",
        "identifier",
        _setting_pattern(
            "user|user_?name|uid|login|(?:user|client|key|account)[_ ]?s?id|account_?name"
        ),
        "[A-Za-z0-9@_.+-]+",
    ),
    Rule(
        "url",
        "endpoint",
        f"(?<=[A-Za-z0-9]://)(?:{_URL_USER}:{_URL_PASSWORD}@)?",
        _HOST,
    ),
    Rule(
        "host",
        "endpoint",
        _setting_pattern("host|host_?name|endpoint|server") + r"(?!\w+://)",
        _HOST,
    ),
)
_SCOPE_END = Rule("scope_end", "scope_end", "", r"\n(?=[\x20\t\r]*[\n\[])")

# Every certain match and every secret contains this pattern, so texts without it can be skipped.
_PREFILTER_PATTERN = f"[:=]|{_KEY_CHARACTER}{{20}}"
_SPAN_FIELDS = [
    "start",
    "rule",
    "end",
    "kind",
    "role",
    "certain",
    "value_byte",
    "end_byte",
]


def find_credentials(docs: DataFrame, max_gap: int = 200) -> DataFrame:
    """Return each document's ``doc_id``, ``text`` and ``spans``, with spans sorted by start and rule.

    A span has a ``kind``, a ``role``, and ``start`` and ``end`` in code points (end exclusive). It
    is either ``certain`` or linked to a complementary match within ``max_gap`` characters. Matches
    of the same kind are leftmost and non-overlapping; matches of different kinds may overlap.

    Null or empty texts have no spans. See ``llm.corpus`` for the handling of ids, duplicates, extra
    columns, long texts and empty tables.
    """
    return _with_spans(prepare_documents(docs), max_gap)


def mask_credentials(
    docs: DataFrame,
    mask: str = "<SECRET>",
    max_gap: int = 200,
    **extra_column_types: str,
) -> DataFrame:
    """Replace the value of each credential span with ``mask``, leaving its label intact.

    Adjacent or overlapping values share one mask. Texts without spans, including nulls, are unchanged.
    Appends the columns in ``extra_column_types``, then ``n_spans``. See ``find_credentials``.
    """
    prepared = prepare_documents(docs, **extra_column_types)
    packed = prepared.select(
        "doc_id", "text", F.struct("doc_id", *extra_column_types).alias("row")
    )
    masked_text = F.when(F.size("spans") > 0, _mask_spans(mask)).otherwise(
        F.col("text")
    )
    extra_columns = [F.col("row")[name].alias(name) for name in extra_column_types]
    return _with_spans(packed, max_gap).select(
        "doc_id",
        masked_text.alias("text"),
        *extra_columns,
        F.size("spans").alias("n_spans"),
    )


def _with_spans(docs: DataFrame, max_gap: int) -> DataFrame:
    if max_gap < 1:
        raise ValueError("max_gap must be positive")
    matches = materialize(_extract_matches(docs))
    confirmed = matches.where("certain").unionByName(
        _confirm_weak_candidates(matches, max_gap)
    )
    spans = F.sort_array(F.collect_set(F.struct(*_SPAN_FIELDS))).alias("spans")
    joined = docs.join(
        materialize(confirmed.groupBy("doc_id").agg(spans)), "doc_id", "left"
    )
    return joined.withColumn("spans", F.coalesce("spans", F.array()))


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Extract all rule matches with their offsets and scope, without shuffling the text."""
    matches = F.array(
        *[
            _match_rule(*indexed_rule)
            for indexed_rule in enumerate([*RULES, _SCOPE_END])
        ]
    )
    cumulative_window = Window.rowsBetween(Window.unboundedPreceding, 0)
    rule_window = cumulative_window.partitionBy("doc_id", "rule").orderBy("number")
    doc_window = cumulative_window.partitionBy("doc_id").orderBy("end", "rule")
    return (
        docs.where(F.col("text").rlike(_PREFILTER_PATTERN))
        .select("doc_id", F.inline(F.flatten(F.array_compact(matches))))
        .repartition("doc_id")
        .withColumns(
            {
                "end": F.sum("step").over(rule_window),
                "end_byte": F.sum("bytes").over(rule_window),
            }
        )
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("value_byte", F.col("end_byte") - F.col("value_length"))
        .withColumn(
            "scope", F.count_if(F.col("role") == _SCOPE_END.role).over(doc_window)
        )
        .where(F.col("role") != _SCOPE_END.role)
        .select("doc_id", "scope", *_SPAN_FIELDS)
    )


def _match_rule(rule_index: int, rule: Rule) -> Column:
    """Return an array of the rule's matches, or null if there are none.

    Spark does not report match offsets, so ``step`` holds the distance between consecutive match
    ends. ``\\G`` anchors each match to the end of the previous one, which keeps the scan linear.
    """
    pattern = F.lit(rf"\G(?s:.*?)({rule.label}({rule.value}))")
    groups = [
        F.regexp_extract_all("text", pattern, group).alias(name)
        for group, name in enumerate(["step", "whole", "value"])
    ]

    def build_match_struct(match: Column, match_index: Column) -> Column:
        value_length = F.length(match["value"])
        is_certain = (
            value_length >= rule.certain_from if rule.certain_from else F.lit(False)
        )
        return F.struct(
            F.lit(rule_index).alias("rule"),
            F.when(is_certain, rule.kind)
            .otherwise(f"linked_{rule.kind}")
            .alias("kind"),
            F.lit(rule.role).alias("role"),
            is_certain.alias("certain"),
            match_index.alias("number"),
            F.length(match["step"]).alias("step"),
            F.octet_length(match["step"]).alias("bytes"),
            F.length(match["whole"]).alias("length"),
            value_length.alias("value_length"),
        )

    has_match = F.col("text").rlike(rule.label + rule.value)
    return F.when(has_match, F.transform(F.arrays_zip(*groups), build_match_struct))


def _confirm_weak_candidates(matches: DataFrame, max_gap: int) -> DataFrame:
    """Return weak candidates with a complementary match nearby. The result may contain duplicates.

    The interval join runs as an equi-join on bins of ``max_gap`` characters. The bin width bounds
    the matches per bin, so the cost stays linear even for a text made up entirely of candidates.
    """

    def explode_bins(margin: int) -> Column:
        start = F.col("start") - margin
        end = F.col("end") + margin
        return F.explode(F.sequence(F.floor(start / max_gap), F.floor(end / max_gap)))

    weak = (
        matches.where("NOT certain")
        .withColumn("cell", explode_bins(max_gap))
        .alias("weak")
    )
    other = matches.withColumn("cell", explode_bins(0)).alias("other")
    join_condition = F.expr(
        f"""weak.doc_id = other.doc_id AND weak.scope = other.scope AND weak.cell = other.cell
        AND (weak.role = 'secret') != (other.role = 'secret')
        AND other.start <= weak.end + {max_gap} AND weak.start <= other.end + {max_gap}"""
    )
    return weak.join(other, join_condition, "left_semi").drop("cell")


def _mask_spans(mask: str) -> Column:
    """Mask the span values in the text, slicing by byte offset to avoid counting characters.

    With starts and ends sorted independently, the unmasked text lies between an end and the next start.
    """
    starts = F.array_append(
        F.sort_array(F.col("spans.value_byte")), F.octet_length("text") + 1
    )
    ends = F.array_prepend(F.sort_array(F.col("spans.end_byte")), F.lit(0).cast("long"))
    intervals = F.zip_with(
        ends, starts, lambda a, b: F.struct(a.alias("from"), b.alias("to"))
    )
    gaps = F.filter(
        intervals, lambda gap: (gap["from"] < gap["to"]) | (gap["from"] == 0)
    )

    def apply_mask(data: Column) -> Column:
        def extract_gap_text(gap: Column) -> Column:
            return F.substring(data, gap["from"] + 1, gap["to"] - gap["from"]).cast(
                "string"
            )

        return F.array_join(F.transform(gaps, extract_gap_text), mask)

    # Wrap the text in an array so that it is cast to binary once instead of once per gap.
    return F.transform(F.array(F.col("text").cast("binary")), apply_mask)[0]
