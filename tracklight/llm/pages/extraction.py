"""Infer and apply per-host wrappers. Inference does not shuffle the raw pages."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    lower,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)

from tracklight.llm.frames import PassthroughColumns
from tracklight.llm.pages.content import main_text
from tracklight.llm.pages.tokens import parse_page
from tracklight.llm.pages.wrappers import (
    Term,
    compact_wrapper,
    generalised,
    fold_long_sequences,
    wrapper_of,
)
from tracklight.llm.texts import sanitise_utf8
from tracklight.llm.udfs import make_scalar_udf
from tracklight.operators.lookup import Lookup

# A host's pages are aligned in groups of roughly this size, and the resulting wrappers are merged the same way.
_MERGE_GROUP_SIZE = 128
_WRAPPER_CACHE_SIZE = 256
_WRAPPERS_PER_BATCH = 256


def infer_wrappers(pages: DataFrame, max_terms: int = 5000) -> DataFrame:
    """Infer one ``wrapper`` (a ``Term`` as JSON) per ``host`` with multiple ``pages`` (``url``, ``html``).

    Every distinct page is used once. Large hosts are aligned by a tree reduction over small groups, in an order that
    depends only on page content. Page-specific class and id names are generalised to their tag. If a wrapper still
    exceeds ``max_terms``, only its rarely shared parts are collapsed into slots, so every host keeps its template.
    """
    page_wrapper_udf = make_scalar_udf(
        lambda: lambda html: wrapper_of(parse_page(html)).to_json(), "string"
    )
    df = pages.select(
        _extract_host(col("url")).alias("host"), sanitise_utf8("html").alias("html")
    )
    host_counts = Lookup(
        df.groupBy("host").count().filter((col("host") != "") & (col("count") > 1))
    )
    max_page_count = host_counts.table.agg(F.max("count")).first()[0] or 1
    df = df.select(
        "host",
        xxhash64("html").alias("order"),
        page_wrapper_udf(col("html")).alias("wrapper"),
    )
    df = host_counts.join(df, ["host"], "inner").withColumn(
        "strand", pmod("order", ceil(col("count") / _MERGE_GROUP_SIZE))
    )
    wrappers = _merge_wrappers(df, max_terms)
    pages_per_group = _MERGE_GROUP_SIZE
    while pages_per_group < max_page_count:
        regrouped = wrappers.withColumns(
            {"order": col("strand"), "strand": floor(col("strand") / _MERGE_GROUP_SIZE)}
        )
        wrappers = _merge_wrappers(regrouped, max_terms)
        pages_per_group = pages_per_group * _MERGE_GROUP_SIZE
    return wrappers.select("host", "wrapper")


def with_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add a ``text`` column with each page's article, excluding template, menus, adverts, forms and reader comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    ``wrappers`` are inferred from the pages if not provided. Extraction falls back to the page's own structure when
    its host has no wrapper or its url is null, and for any part the wrapper does not match. Null and empty pages
    yield an empty string, and duplicate pages yield identical text. Ties between containers go to the first one.
    Other columns pass through, and an empty DataFrame stays empty.
    """

    def make_extractor() -> Callable[[dict], str]:
        parse_wrapper = lru_cache(maxsize=_WRAPPER_CACHE_SIZE)(Term.from_json)
        return lambda page: main_text(
            parse_page(page["html"]), page["wrapper"] and parse_wrapper(page["wrapper"])
        )

    wrapper_lookup = Lookup(
        (infer_wrappers(pages) if wrappers is None else wrappers).select(
            "host", "wrapper"
        )
    )
    passthrough = PassthroughColumns(pages)
    df = wrapper_lookup.join(
        passthrough.rows.withColumn("host", _extract_host(passthrough["url"])), ["host"]
    )
    page = struct(sanitise_utf8(passthrough["html"]).alias("html"), "wrapper")
    return passthrough.restore(df, text=make_scalar_udf(make_extractor, "string")(page))


def _extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or an empty string if it has none."""
    return lower(
        regexp_extract(
            sanitise_utf8(url), r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1
        )
    )


def _merge_wrappers(df: DataFrame, max_terms: int) -> DataFrame:
    """Merge wrappers by ``host`` and ``strand`` (the merge group), compacting results that exceed ``max_terms``."""

    def merge_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (host, group_id), group_rows in groupby(rows, itemgetter("host", "strand")):
            wrapper = reduce(
                generalised, (Term.from_json(row["wrapper"]) for row in group_rows)
            )
            yield {
                "host": host,
                "strand": group_id,
                "wrapper": compact_wrapper(
                    fold_long_sequences(wrapper), max_terms
                ).to_json(),
            }

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"host": pa.string(), "strand": pa.int64(), "wrapper": pa.string()}
        )
        for merged_rows in batched(merge_groups(batches), _WRAPPERS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(merged_rows), schema)

    # Duplicate pages share a merge group, so they are deduplicated before the shuffle.
    partitioned_df = (
        df.select("host", "strand", "order", "wrapper")
        .distinct()
        .repartition("host", "strand")
    )
    sorted_df = partitioned_df.sortWithinPartitions("host", "strand", "order")
    return sorted_df.mapInArrow(
        merge_partition, "host string, strand long, wrapper string"
    )
