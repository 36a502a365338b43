"""Detect benchmark contamination in training texts using spaced seeds and built-in Spark functions.

A *mask* such as ``1101`` selects a subset of the words in a span, and the hash of the selected words is a *seed*
(Ma, Tromp and Li, 2002). Joining corpus seeds to benchmark seeds yields candidate alignments, which are then verified
word by word. The masks are chosen so that at least one matches wherever the allowed substitutions fall (Kucherov, Noe
and Roytberg, 2005), so the result is identical to an exhaustive search of all alignments.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode_outer,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tracklight.functions.columns import evaluate_once
from tracklight.llm.frames import PassthroughColumns
from tracklight.llm.texts import document_key, hash_words, let
from tracklight.operators.lookup import Lookup
from tracklight.sources.folders import checkpoint_with_metrics, stored

# Words are runs of letters and digits, so matching ignores punctuation and formatting.
_WORD = r"[\p{L}\p{M}\p{N}]+"
# Bloom filter for large benchmarks: the maximum number of 64-bit blocks, and the bits each seed sets in its block.
_FILTER_BLOCKS, _BITS_PER_SEED = 1 << 22, 4


@dataclass(frozen=True)
class SpacedSeeds:
    """Define an overlap as ``window`` aligned words of a text and an item with at most ``substitutions`` mismatches.

    Positions past the end of either count as mismatches. For items shorter than the window, the allowed substitutions
    scale with length but never leave fewer matching words than a mask selects, so the shortest items must match in
    full. An insertion or deletion ends an overlap; a new one may start after it.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = (
        "1111011",
        "11010111",
        "110111001",
        "11100001011",
        "110100000111",
    )

    def __post_init__(self) -> None:
        if not all(
            mask and set(mask) <= {"0", "1"} and mask[0] == mask[-1] == "1"
            for mask in self.masks
        ):
            raise ValueError("a mask consists of 0 and 1, and begins and ends with 1")
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.picks
            for shift in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(
            range(self.window), min(self.substitutions, self.window)
        ):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks would miss an overlap with substitutions at {mismatches}"
                )

    @property
    def picks(self) -> list[list[int]]:
        """The word offsets selected by each mask."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    def needed(self, length: int) -> int:
        """Return the minimum number of matches required within one window for an item of ``length`` words."""
        effective_window = min(length, self.window)
        return max(
            effective_window - effective_window * self.substitutions // self.window,
            min(length, *map(len, self.picks)),
        )

    def further_picks(self, lengths: Iterable[int]) -> dict[tuple[int, ...], list[int]]:
        """Return the extra masks needed to find every overlap with short items, mapped to the ``lengths`` they cover."""
        base_masks, extra_masks = self.picks, {}
        min_weight = min(map(len, base_masks))

        def has_hit(offsets: Iterable[int], matches: tuple[int, ...]) -> bool:
            return any(
                all(start + offset in matches for offset in offsets)
                for start in matches
            )

        for length in sorted(length for length in lengths if 0 < length < self.window):
            for matches in combinations(range(length), self.needed(length)):
                if not any(has_hit(offsets, matches) for offsets in base_masks):
                    new_mask = tuple(pos - matches[0] for pos in matches[:min_weight])
                    selected_mask = next(
                        (
                            mask
                            for mask in extra_masks
                            if len(mask) == len(new_mask) and has_hit(mask, matches)
                        ),
                        new_mask,
                    )
                    extra_masks.setdefault(selected_mask, set()).add(length)
        return {
            offsets: sorted(covered_lengths)
            for offsets, covered_lengths in extra_masks.items()
        }


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per alignment in which a document overlaps a ``benchmark`` item (``item_id``, ``text``).

    Each row has the document's ``key``, the ``item_id``, the overlap's ``doc_start``, ``item_start`` and ``length`` in
    words, and the match count ``equal_words``. Null and empty texts on either side never match, and duplicate rows
    are reported once. Only documents with a seed hit are tokenized a second time.
    """
    texts = docs.select(document_key().alias("key"), "text")
    items = benchmark.select(
        document_key("item_id").alias("item"), hash_words("text", _WORD).alias("words")
    )
    effective_window = least(size("words"), lit(seeds.window))
    items, metrics = checkpoint_with_metrics(
        items.distinct(), lengths=collect_set(effective_window)
    )
    extra_masks = seeds.further_picks(metrics["lengths"] or [])
    mask_offsets = [*seeds.picks, *extra_masks]
    mask_conditions = {
        mask_id: effective_window.isin(lengths)
        for mask_id, lengths in enumerate(extra_masks.values(), len(seeds.masks))
    }
    index = Lookup(
        _with_seeds(items, mask_offsets, mask_conditions).select(
            "seed", "item", col("place").alias("item_place")
        )
    )
    corpus_seeds = _with_seeds(
        texts.select("key", hash_words("text", _WORD).alias("words")), mask_offsets, {}
    )
    if not index.is_small:
        corpus_seeds = stored(_apply_bloom_filter(corpus_seeds, index.table))
    hits = index.join(corpus_seeds, ["seed"], "inner")
    alignments = hits.groupBy(
        "key", "item", (col("place") - col("item_place")).alias("shift")
    ).agg(
        greatest(F.min("item_place") - seeds.window, lit(0)).alias("begin"),
        (F.max("item_place") + seeds.window).alias("end"),
    )
    hit_context = struct(
        col("item.doc_id").alias("item_id"),
        "shift",
        "begin",
        F.slice("words", col("begin") + 1, col("end") - col("begin")).alias("stretch"),
        get(
            lit([seeds.needed(length) for length in range(seeds.window + 1)]),
            effective_window,
        ).alias("needed"),
    )
    candidates = (
        Lookup(items)
        .join(alignments, ["item"])
        .groupBy("key")
        .agg(collect_list(hit_context).alias("around"))
    )

    def verify_alignments(words: Column) -> Column:
        return array_compact(
            transform(
                "around",
                lambda alignment: _overlap_span(alignment, words, seeds.window),
            )
        )

    candidate_docs = Lookup(candidates).join(texts, ["key"], "inner")
    candidate_docs = candidate_docs.select(
        "key",
        evaluate_once(let(hash_words("text", _WORD), verify_alignments)).alias(
            "overlaps"
        ),
    )
    return candidate_docs.select("key", inline("overlaps")).distinct()


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add ``contaminated``, the sorted ``item_ids`` that a row overlaps, and the ``equal_words`` of its best overlap.

    All rows are preserved, including duplicates. Null and empty texts are never flagged, and an empty benchmark flags
    nothing. Other columns pass through.
    """
    overlaps_by_doc = find_overlaps(docs, benchmark, seeds).groupBy("key")
    overlaps_by_doc = overlaps_by_doc.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("equal_words").alias("equal"),
    )
    passthrough = PassthroughColumns(docs)
    keyed = passthrough.rows.withColumn(
        "key", document_key(passthrough["doc_id"], passthrough["text"])
    )
    return passthrough.restore(
        Lookup(overlaps_by_doc).join(keyed, ["key"]),
        contaminated=col("equal").isNotNull(),
        item_ids=coalesce("item_ids", array()),
        equal_words=coalesce("equal", lit(0)),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop rows that overlap any benchmark item, preserving the input schema."""
    passthrough = PassthroughColumns(docs)
    input_df = passthrough.rows.withColumns(
        {"doc_id": passthrough["doc_id"], "text": passthrough["text"]}
    )
    return passthrough.restore(
        with_contamination(input_df, benchmark, seeds).filter(~col("contaminated"))
    )


def _with_seeds(
    df: DataFrame, mask_offsets: list[Sequence[int]], mask_conditions: dict[int, Column]
) -> DataFrame:
    """Explode ``words`` into one ``seed`` row per position (``place``) and mask that fits at that position.

    A mask whose index is in ``mask_conditions`` is applied only to rows that satisfy its condition.
    """
    words, pos = col("words"), col("place")
    hashes = [
        when(
            pos + offsets[-1] < size(words),
            xxhash64(lit(mask_id), *(get(words, pos + k) for k in offsets)),
        )
        for mask_id, offsets in enumerate(mask_offsets)
    ]
    hashes = [
        when(mask_conditions[mask_id], seed) if mask_id in mask_conditions else seed
        for mask_id, seed in enumerate(hashes)
    ]
    other_cols = [name for name in df.columns if name != "words"]
    # Use an outer explode; otherwise Catalyst would insert a filter that tokenizes every text again.
    exploded = df.select("*", posexplode_outer(words).alias("place", "word"))
    return exploded.select(
        *other_cols, "place", explode(array(*hashes)).alias("seed")
    ).dropna(subset="seed")


def _apply_bloom_filter(df: DataFrame, index: DataFrame) -> DataFrame:
    """Prefilter rows with a Bloom filter of the index's seeds to avoid shuffling every corpus seed in the join."""
    seed, one = col("seed"), lit(1).cast("long")
    block = pmod(shiftright(seed, 6 * _BITS_PER_SEED), _FILTER_BLOCKS).alias("block")
    bit_positions = [
        shiftright(seed, 6 * bit).bitwiseAND(63).cast("int")
        for bit in range(_BITS_PER_SEED)
    ]
    bitmask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    filter_blocks = broadcast(
        index.groupBy(block).agg(bit_or(bitmask).alias("set_bits"))
    )
    joined = df.select("*", block).join(filter_blocks, "block")
    return joined.filter(bitmask.bitwiseAND(col("set_bits")) == bitmask).select(
        df.columns
    )


def _overlap_span(alignment: Column, words: Column, window: int) -> Column:
    """Return the span from an alignment's first to last window with enough matching words, or null if there is none."""
    begin = alignment["begin"]
    min_matches = alignment["needed"]

    def position_if_match(word: Column, offset: Column) -> Column:
        return when(
            word == get(words, alignment["shift"] + begin + offset), begin + offset
        )

    def find_span(matches: Column) -> Column:
        def index_if_window_start(pos: Column, i: Column) -> Column:
            return when(get(matches, i + min_matches - 1) - pos < window, i)

        def build_overlap(start_indices: Column) -> Column:
            first = array_min(start_indices)
            last = array_max(start_indices) + min_matches - 1
            overlap = struct(
                alignment["item_id"].alias("item_id"),
                (matches[first] + alignment["shift"]).alias("doc_start"),
                matches[first].alias("item_start"),
                (matches[last] - matches[first] + 1).alias("length"),
                (last - first + 1).alias("equal_words"),
            )
            return when(first.isNotNull(), overlap)

        return let(transform(matches, index_if_window_start), build_overlap)

    return let(
        array_compact(transform(alignment["stretch"], position_if_match)), find_span
    )
