"""Text column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    lower,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from tracklight.functions.columns import as_column

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """Cast to string, replacing null with an empty string."""
    return coalesce(as_column(text).cast("string"), lit(""))


def sanitise_utf8(text: Column | str) -> Column:
    """Like ``text_or_empty``, but also replace invalid UTF-8 bytes so that Python can decode the text."""
    return make_valid_utf8(text_or_empty(text))


def word_count(text: Column | str) -> Column:
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")


def hash_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Return a 64-bit hash for each word of the lower-cased text."""
    return transform(
        regexp_extract_all(lower(text_or_empty(text)), lit(pattern), 0),
        lambda w: xxhash64(w),
    )


def document_key(
    doc_id: Column | str = "doc_id", text: Column | str = "text"
) -> Column:
    """Build a compact, null-safe document join key that distinguishes different texts with the same id."""
    return struct(
        as_column(doc_id).alias("doc_id"),
        xxhash64(text_or_empty(text)).alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside array lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]
