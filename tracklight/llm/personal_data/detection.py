"""Detect PII spans and redact them from text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    format_string,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from tracklight.functions.columns import as_column
from tracklight.llm.frames import PassthroughColumns
from tracklight.llm.personal_data.candidates import (
    LABELERS,
    generate_candidates_with_votes,
)
from tracklight.llm.personal_data.kinds import PII_TYPES
from tracklight.llm.personal_data.label_model import SpanModel
from tracklight.llm.texts import document_key, let, sanitise_utf8
from tracklight.operators.lookup import Lookup
from tracklight.sources.folders import stored


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit the labeler accuracies and span classifier on a corpus, for inspection or reuse on another corpus."""
    return SpanModel.fit(generate_candidates_with_votes(docs))


def find_personal_data(
    docs: DataFrame, model: SpanModel | None = None, min_probability: float = 0.6
) -> DataFrame:
    """Return one row per PII span: document ``key``, ``kind``, ``start``, ``end``, ``is_base`` and ``probability``.

    Offsets are in code points, and ``end`` is exclusive. Well-formed spans of the base PII types are always reported
    and may overlap each other. Spans of other types are reported if they score at least ``min_probability`` and
    overlap no base span. The classifier is fitted on ``docs`` unless ``model`` is given. Null and empty texts have no
    spans, duplicate rows are reported once, and other columns are ignored.
    """
    candidates = stored(generate_candidates_with_votes(docs))
    scored = (model or SpanModel.fit(candidates)).with_probability(candidates)
    is_base_kind = lit([kind.is_base for kind in PII_TYPES])[col("kind")]
    is_base = col("is_base")
    is_well_formed = col("votes")[LABELERS.index("format")] > 0
    accepted = scored.withColumn("is_base", is_base_kind).filter(
        when(is_base, is_well_formed).otherwise(col("probability") >= min_probability)
    )
    doc_window = Window.partitionBy("key")
    prev_base_end = F.max(when(is_base, col("end"))).over(doc_window.orderBy("start"))
    next_base_start = F.min(when(is_base, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps_base = (
        (prev_base_end > col("start")) | (next_base_start < col("end"))
    ).eqNullSafe(True)
    spans = accepted.withColumn("overlaps_base", overlaps_base).filter(
        is_base | ~col("overlaps_base")
    )
    return spans.select(
        "key",
        _kind_names()[col("kind")].alias("kind"),
        "start",
        "end",
        "is_base",
        "probability",
    )


def with_personal_data(
    docs: DataFrame, model: SpanModel | None = None, min_probability: float = 0.6
) -> DataFrame:
    """Add a ``spans`` array of ``find_personal_data`` results, sorted by ``PII_TYPES`` order and then by start.

    All rows are kept, including duplicates. The array is empty for null and empty texts. Other columns pass through.
    """
    rank = array_position(_kind_names(), col("kind")).alias("rank")
    ranked_span = struct(
        rank, struct("kind", "start", "end", "is_base", "probability").alias("span")
    )
    spans_by_doc = find_personal_data(docs, model, min_probability).groupBy("key")
    spans_by_doc = spans_by_doc.agg(
        sort_array(collect_list(ranked_span))["span"].alias("spans")
    )
    passthrough = PassthroughColumns(docs)
    keyed_docs = passthrough.rows.withColumn(
        "key", document_key(passthrough["doc_id"], passthrough["text"])
    )
    return passthrough.restore(
        Lookup(spans_by_doc).join(keyed_docs, ["key"]), spans=coalesce("spans", array())
    )


def redacted(text: Column | str, spans: Column | str) -> Column:
    """Replace each span with its PII type in brackets. Overlapping spans are merged and use the first span's type."""
    spans = as_column(spans)
    sorted_spans = sort_array(
        transform(spans, lambda span: struct(span["start"], span["end"], span["kind"]))
    )
    ends = concat(array(lit(0).cast("long")), sort_array(spans["end"]))

    def replace_spans(doc: Column) -> Column:
        def slice_gap(gap_index: Column, end: Column) -> Column:
            """Return the text from ``ends[gap_index]`` to ``end``, or null if it would start after ``end``."""
            start = doc["ends"][gap_index]
            gap_chars = F.slice(
                doc["characters"], (start + 1).cast("int"), (end - start).cast("int")
            )
            return when(start <= end, array_join(gap_chars, ""))

        def redact_span(span: Column, index: Column) -> Column:
            return concat(
                slice_gap(index, span["start"]),
                format_string("[%s]", upper(span["kind"])),
            )

        trailing_text = slice_gap(size(spans), size(doc["characters"]))
        return concat(
            array_join(transform(sorted_spans, redact_span), ""), trailing_text
        )

    doc_struct = struct(
        split(sanitise_utf8(text), "").alias("characters"), ends.alias("ends")
    )
    return when(size(spans) > 0, let(doc_struct, replace_spans)).otherwise(
        as_column(text)
    )


def _kind_names() -> Column:
    return lit([kind.name for kind in PII_TYPES])
