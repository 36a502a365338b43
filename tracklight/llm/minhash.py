"""Fingerprint documents with one-permutation MinHash, using built-in Spark functions and no shuffle.

Each shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its minimum hash (Li, Owen and
Zhang, 2012). An empty bin probes other bins in its own random order and copies the value of the first non-empty one
(optimal densification; Shrivastava, 2017). Only the low bits of each bin are stored, and the similarity estimate
corrects for the resulting chance collisions (b-bit MinHash; Li and Koenig, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_min,
    array_repeat,
    bit_count,
    coalesce,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tracklight.functions.columns import as_column
from tracklight.llm.texts import hash_words, let

# After this many misses, ranking the few non-empty bins is cheaper than further probing.
_DIRECT_PROBES = 12


@dataclass(frozen=True)
class MinHash:
    """A fingerprint format: ``bins`` values of ``bits`` bits over shingles of ``shingle_words`` lowercased words.

    A shorter text forms a single shingle. Null, empty and blank texts share one fingerprint, so they are similar only
    to each other.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError("bits must be 1, 2, 4, 8, 16 or 32")
        if self.bins.bit_count() != 1 or self.bins * self.bits < 64:
            raise ValueError(
                "bins must be a power of two, and the fingerprint at least 64 bits long"
            )
        if self.shingle_words < 1:
            raise ValueError("a shingle needs at least one word")

    def fingerprint(self, text: Column | str) -> Column:
        """Return the low bits of all bins, packed into an array of 64-bit integers."""
        hashes = sort_array(let(hash_words(text), self._shingle_hashes))
        minima = let(hashes, self._bin_minima)
        return let(
            minima,
            lambda bin_minima: let(
                self._by_bin(bin_minima), lambda bins: self._packed(bins, bin_minima)
            ),
        )

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingle sets from their fingerprints."""
        mismatch_counts = zip_with(
            as_column(left),
            as_column(right),
            lambda a, b: self._differing_bins(a.bitwiseXOR(b)),
        )
        match_rate = (
            1
            - aggregate(mismatch_counts, lit(0), lambda acc, count: acc + count)
            / self.bins
        )
        collision_prob = 0.5**self.bits
        return let(
            (match_rate - collision_prob) / (1 - collision_prob),
            lambda estimate: when(estimate < 0, 0.0).otherwise(estimate),
        )

    def _shingle_hashes(self, words: Column) -> Column:
        """Hash each shingle. Out-of-range words are null and skipped by the hash, so every text has at least one."""
        starts = sequence(lit(0), greatest(size(words) - self.shingle_words, lit(0)))
        return transform(
            starts,
            lambda start: xxhash64(
                *(get(words, start + k) for k in range(self.shingle_words))
            ),
        )

    def _bin(self, value: Column) -> Column:
        """Return a hash's bin index. Indices increase with the signed hash, so sorted hashes are grouped by bin."""
        return (shiftright(value, 65 - self.bins.bit_length()) + self.bins // 2).cast(
            "int"
        )

    def _bin_minima(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda value, i: ~self._bin(value).eqNullSafe(
                self._bin(get(sorted_hashes, i - 1))
            ),
        )

    def _by_bin(self, minima: Column) -> Column:
        """Expand the minima into an array indexed by bin, with nulls for the empty bins between them."""

        def left_pad_with_nulls(value: Column, i: Column) -> Column:
            gap = self._bin(value) - coalesce(self._bin(get(minima, i - 1)) + 1, lit(0))
            return array_append(array_repeat(lit(None).cast("long"), gap), value)

        return flatten(transform(minima, left_pad_with_nulls))

    def _densified(self, bin_index: Column, bins: Column, minima: Column) -> Column:
        """Return the bin's minimum, falling back to the first non-empty bin in a probe order shared by all texts."""
        probes = [
            get(bins, pmod(F.hash(bin_index, lit(attempt)), self.bins))
            for attempt in range(_DIRECT_PROBES)
        ]
        ranked = transform(
            minima,
            lambda value: struct(
                xxhash64(bin_index, self._bin(value)), value.alias("value")
            ),
        )
        fallback = coalesce(*probes, array_min(ranked)["value"])
        # Rehash with the bin index so that copies of one minimum collide independently, as the correction assumes.
        return coalesce(get(bins, bin_index), xxhash64(fallback, bin_index))

    def _packed(self, bins: Column, minima: Column) -> Column:
        bins_per_word = 64 // self.bits

        def pack_bin(word: Column, bin_index: Column) -> Column:
            low_bits = self._densified(bin_index, bins, minima).bitwiseAND(
                (1 << self.bits) - 1
            )
            return shiftleft(word, self.bits).bitwiseOR(low_bits)

        return transform(
            sequence(lit(0), lit(self.bins - 1), lit(bins_per_word)),
            lambda start: aggregate(
                sequence(start, start + bins_per_word - 1),
                lit(0).cast("long"),
                pack_bin,
            ),
        )

    def _differing_bins(self, xor_bits: Column) -> Column:
        """Count differing bins by ORing each bin's bits into its lowest bit and taking the popcount of those bits."""
        for step in range(self.bits.bit_length() - 1):
            xor_bits = xor_bits.bitwiseOR(shiftrightunsigned(xor_bits, 1 << step))
        low_bit_mask = (
            -1
            if self.bits == 1
            else sum(1 << shift for shift in range(0, 64, self.bits))
        )
        return bit_count(xor_bits.bitwiseAND(lit(low_bit_mask).cast("long")))


def with_fingerprints(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add a ``fingerprint`` column. Rows are independent, so duplicates and empty inputs need no special handling."""
    return docs.withColumn("fingerprint", minhash.fingerprint("text"))


def fingerprint_hex(fingerprint: Column | str) -> Column:
    """Format a packed fingerprint as a lowercase hex string."""
    return lower(
        array_join(
            transform(as_column(fingerprint), lambda word: lpad(F.hex(word), 16, "0")),
            "",
        )
    )
