"""Generate candidate PII spans with labeler votes and additional classifier features (traits)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    flatten,
    floor,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tracklight.functions.columns import evaluate_once
from tracklight.llm.personal_data.kinds import COUNTER_CUES, PII_TYPES, PiiKind, any_of
from tracklight.llm.texts import document_key, let, sanitise_utf8

# Each labeler votes 1 (PII), -1 (not PII) or 0 (abstain).
LABELERS = ("format", "placeholder", "gazetteer", "cue", "counter_cue")
# Categorical features, each with a level from 0 to 3.
TRAITS = ("length", "digit_share", "lead_in")
TRAIT_LEVELS = 4

_CONTEXT_CHARACTERS = 40
# Matches a repeated character, sequential digits, or the same word twice.
_PLACEHOLDER = r"(?i)(\w)(?:[ .-]?\1){6}|1234567|^(\w++) \2$"


def generate_candidates_with_votes(docs: DataFrame) -> DataFrame:
    """Return one row per candidate span in each distinct document.

    Columns are the document ``key``, ``kind`` (an index into ``PII_TYPES``), ``start`` and ``end`` in code points, and
    the ``votes`` and ``traits`` arrays. Only the spans and a short context are shuffled, never the full text.
    """
    trigger_cols = {
        trigger: f"has_{i}"
        for i, trigger in enumerate(dict.fromkeys(kind.trigger for kind in PII_TYPES))
    }
    texts = docs.select(
        document_key().alias("key"), sanitise_utf8("text").alias("text")
    )
    texts = texts.withColumns(
        {name: col("text").rlike(trigger) for trigger, name in trigger_cols.items()}
    )
    match_arrays = [
        when(col(trigger_cols[kind.trigger]), _find_matches(kind, i))
        for i, kind in enumerate(PII_TYPES)
    ]
    matches = texts.select(
        "key",
        evaluate_once(flatten(array_compact(array(*match_arrays)))).alias("matches"),
    )
    matches = (
        matches.select("key", inline("matches"))
        .repartition("key")
        .dropDuplicates(["key", "kind", "rank"])
    )

    running_window = (
        Window.partitionBy("key", "kind")
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    spans = matches.withColumn(
        "end", F.sum(col("gap") + length("value")).over(running_window)
    )
    return spans.select(
        "key",
        "kind",
        (col("end") - length("value")).alias("start"),
        "end",
        _labeler_votes(col("value"), col("before")).alias("votes"),
        _extract_traits(col("value"), col("before")).alias("traits"),
    )


def _find_matches(kind: PiiKind, kind_index: int) -> Column:
    """Return the pattern's matches in ``text``, each with the length of the ``gap`` since the previous match."""

    def to_match_struct(pair: Column, rank: Column) -> Column:
        return struct(
            lit(kind_index).alias("kind"),
            rank.alias("rank"),
            pair["value"].alias("value"),
            length(pair["gap"]).alias("gap"),
            right(pair["gap"], lit(_CONTEXT_CHARACTERS)).alias("before"),
        )

    def with_gaps(values: Column) -> Column:
        gaps = F.slice(split("text", kind.pattern), 1, size(values))
        pairs = zip_with(
            values,
            gaps,
            lambda value, gap: struct(value.alias("value"), gap.alias("gap")),
        )
        return when(size(values) > 0, transform(pairs, to_match_struct))

    return let(regexp_extract_all("text", lit(kind.pattern), 0), with_gaps)


def _labeler_votes(value: Column, left_context: Column) -> Column:
    def vote_by_kind(vote_fn: Callable[[PiiKind], Column]) -> Column:
        return coalesce(
            *(when(col("kind") == i, vote_fn(kind)) for i, kind in enumerate(PII_TYPES))
        )

    def is_preceded_by(words: str) -> Column:
        """Return 1 if any of ``words`` is among the three words before the span, otherwise 0."""
        return left_context.rlike(
            rf"(?iu)(?<!\p{{L}}){any_of(words)}(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*+$"
        ).cast("int")

    votes = {
        "format": vote_by_kind(
            lambda kind: when(
                kind.is_well_formed(value), int(kind.is_distinctive)
            ).otherwise(-1)
        ),
        "placeholder": -value.rlike(_PLACEHOLDER).cast("int"),
        "gazetteer": vote_by_kind(
            lambda kind: (
                value.rlike(kind.gazetteer).cast("int") if kind.gazetteer else lit(0)
            )
        ),
        "cue": vote_by_kind(lambda kind: is_preceded_by(kind.cues)),
        "counter_cue": -is_preceded_by(COUNTER_CUES),
    }
    return array(*(votes[labeler] for labeler in LABELERS))


def _extract_traits(value: Column, left_context: Column) -> Column:
    traits = {
        "length": least(floor(length(value) / 8), lit(TRAIT_LEVELS - 1)),
        "digit_share": ceil(
            (TRAIT_LEVELS - 1) * regexp_count(value, lit("[0-9]")) / length(value)
        ),
        "lead_in": when(left_context.rlike(r"""[=:] ?["']?$"""), 3)
        .when(left_context.rlike(r"(?:^|[.!?]\s|\n)$"), 2)
        .when(left_context.endswith(" "), 1)
        .otherwise(0),
    }
    return array(*(traits[trait].cast("int") for trait in TRAITS))
