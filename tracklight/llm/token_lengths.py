"""Exact token counting and a token length histogram for analysing context limits."""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import partial
from pathlib import Path

import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, when

from tracklight.llm.texts import sanitise_utf8
from tracklight.llm.udfs import make_scalar_udf
from tracklight.operators.ordered import KeyedOrder, running_sum
from tracklight.sources.folders import checkpoint, checkpoint_with_metrics

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Splits text before byte-level BPE merges. Defined here because rank files do not include the pattern.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's regex engine overflows its stack on a run of about a million characters of the same class.
_MAX_SAFE_TEXT_LENGTH = 500_000

TokenCounter = Callable[[Column], Column]


def make_token_counter(vocabulary: str | Path | None = None) -> TokenCounter:
    """Return a function that maps a text column to its token count. Null and empty texts count as 0.

    ``vocabulary`` is a ``.tiktoken`` rank file, a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model``.
    It defaults to the 50k byte-level BPE vocabulary in ``TOKENIZER_DIR`` and is shipped to executors in the task
    closure. No special tokens are added, and special-token strings in the input are encoded as ordinary text.
    """
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY)
    loaders = {
        ".tiktoken": _make_tiktoken_counter,
        ".json": _make_huggingface_counter,
        ".model": _make_sentencepiece_counter,
    }
    if path.suffix not in loaders:
        raise ValueError(
            f"{path.name} is none of the vocabulary formats {sorted(loaders)}"
        )
    count_udf = make_scalar_udf(
        partial(loaders[path.suffix], path.read_bytes()), "long"
    )
    return lambda text: count_udf(sanitise_utf8(text))


class LengthHistogram:
    """Document counts by exact token length. The corpus is tokenized once, and all queries reuse the result.

    Every row is counted, including duplicates. Null and empty texts have length 0, and other columns are ignored.
    Empty input gives an empty histogram, zero totals and null quantiles.
    """

    def __init__(self, docs: DataFrame, count_tokens: TokenCounter) -> None:
        lengths = docs.select(count_tokens(col("text")).alias("n_tokens"))
        bins = lengths.groupBy("n_tokens").agg(count("*").alias("documents"))
        bins = bins.withColumns(
            {
                "tokens": col("n_tokens") * col("documents"),
                "descending": -col("n_tokens"),
            }
        )
        bins, totals = checkpoint_with_metrics(
            bins, bars=count("*"), documents=F.sum("documents"), tokens=F.sum("tokens")
        )
        self.documents: int = totals["documents"] or 0
        self.tokens: int = totals["tokens"] or 0
        suffix_sums = KeyedOrder(bins, [], ["descending"], totals["bars"]).with_running(
            bins,
            documents_at_least=running_sum("documents"),
            tokens_at_least=running_sum("tokens"),
        )
        self._bars = checkpoint(
            suffix_sums.select(
                "n_tokens",
                "documents",
                "tokens",
                "documents_at_least",
                "tokens_at_least",
            )
        )

    def table(self) -> DataFrame:
        """Return one row per length, with its suffix sums, its quantile and the effect of truncating to that length."""
        num_longer = col("documents_at_least") - col("documents")
        return self._bars.select(
            "*",
            ((self.documents - num_longer) / max(self.documents, 1)).alias("quantile"),
            num_longer.alias("documents_cut"),
            self._kept(
                col("n_tokens"), col("documents_at_least"), col("tokens_at_least")
            ).alias("tokens_kept"),
            lit(self.documents).cast("long").alias("total_documents"),
            lit(self.tokens).cast("long").alias("total_tokens"),
        )

    def quantiles(self, shares: Sequence[float]) -> dict[float, int | None]:
        """For each share, return the smallest length that covers at least that fraction of the documents."""
        if not all(0 <= share <= 1 for share in shares):
            raise ValueError("shares must be from 0 to 1")
        cumulative_count = self.documents - col("documents_at_least") + col("documents")
        ranks = [math.ceil(Fraction(str(share)) * self.documents) for share in shares]
        lengths = [
            F.min(when(cumulative_count >= rank, col("n_tokens"))) for rank in ranks
        ]
        return dict(zip(shares, self._bars.agg(array(*lengths)).first()[0]))

    def truncated_totals(self, limits: Sequence[int]) -> dict[int, int]:
        """For each context limit, return the total token count after truncating every document to it."""
        if any(limit < 0 for limit in limits):
            raise ValueError("limits must not be negative")

        def sum_above(limit: int, suffix_sum_col: str) -> Column:
            return coalesce(
                F.max(when(col("n_tokens") > limit, col(suffix_sum_col))), lit(0)
            )

        totals = [
            self._kept(
                lit(limit),
                sum_above(limit, "documents_at_least"),
                sum_above(limit, "tokens_at_least"),
            )
            for limit in limits
        ]
        return dict(zip(limits, self._bars.agg(array(*totals)).first()[0]))

    def _kept(
        self, limit: Column, long_doc_count: Column, long_doc_tokens: Column
    ) -> Column:
        return self.tokens - long_doc_tokens + limit * long_doc_count


def _make_tiktoken_counter(content: bytes) -> Callable[[str], int]:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    no_split_encoding = tiktoken.Encoding(
        "uncut", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
    )

    def count_tokens(text: str) -> int:
        if len(text) <= _MAX_SAFE_TEXT_LENGTH:
            return len(encoding.encode_ordinary(text))
        return sum(
            len(no_split_encoding.encode_ordinary(match[0]))
            for match in regex.finditer(_PRETOKENIZER_PATTERN, text)
        )

    return count_tokens


def _make_huggingface_counter(content: bytes) -> Callable[[str], int]:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _make_sentencepiece_counter(content: bytes) -> Callable[[str], int]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))
