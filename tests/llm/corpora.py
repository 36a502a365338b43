"""Small test corpora. All text is synthetic, including the low-quality and toxic samples."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.frames import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

_SYLLABLES = [
    "ba",
    "del",
    "fo",
    "gun",
    "ka",
    "lim",
    "me",
    "nor",
    "pu",
    "ra",
    "sen",
    "ti",
    "vo",
    "zé",
]
WORDS = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(_SYLLABLES, repeat=length)
]
INSULTS = ["idiot", "stupid", "loser", "moron", "worthless"]


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of synthetic words, sampling short words more often."""
    words = [
        rng.choice(WORDS[: rng.choice([14, 210, len(WORDS)])]) for _ in range(num_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def generate_junk(rng: random.Random, num_words: int) -> str:
    """Generate low-quality text: all caps, a pipe-delimited list, or a few repeated words."""
    words = generate_prose(rng, num_words).split()
    all_caps = (word.upper() + "!!" for word in words)
    repeated = (words[i // 20] for i in range(num_words))
    return rng.choice([" ".join(all_caps), " | ".join(words), " ".join(repeated)])


def replace_words(text: str, positions: Iterable[int]) -> str:
    words = text.split()
    for position in positions:
        words[position] = f"other{position}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of texts with ids starting at 0.

    The shuffle makes expressions run in tasks instead of being folded by the optimizer.
    """
    return make_df(spark, enumerate(texts), "doc_id long, text string").repartition(2)


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables for the corpus queries as Parquet. Tables not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
