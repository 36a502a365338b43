"""Brute-force reference implementations used to verify the operators."""

from __future__ import annotations

import re
from collections.abc import Mapping

import xxhash


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def jaccard(left: str | None, right: str | None, width: int = 5) -> float:
    def get_shingles(text: str | None) -> set:
        words = split_words((text or "").lower())
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }

    return len(get_shingles(left) & get_shingles(right)) / len(
        get_shingles(left) | get_shingles(right)
    )


def simhash(text: str | None, width: int = 4) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - width + 1, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[start : start + width]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(
    fingerprints: Mapping[int, int], max_distance: int = 4
) -> dict[int, int]:
    """Map each key to its component's smallest key. Edges join fingerprints at Hamming distance <= ``max_distance``."""
    component_ids: dict[int, int] = {}
    for root in sorted(fingerprints):
        frontier = [root] if component_ids.setdefault(root, root) == root else []
        while frontier:
            current = fingerprints[frontier.pop()]
            for key, candidate in fingerprints.items():
                if (
                    key not in component_ids
                    and ((current ^ candidate) % 2**64).bit_count() <= max_distance
                ):
                    component_ids[key] = root
                    frontier.append(key)
    return component_ids


def capped_shares(
    sizes: Mapping, weights: Mapping, budget: float, max_epochs: float
) -> dict:
    """Allocate a budget by weight, capping each source at ``max_epochs`` epochs and redistributing the excess."""
    targets, uncapped = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if weights.get(source)
    }
    while uncapped:
        scale = budget / sum(weights[source] for source in uncapped)
        capped = {
            source
            for source in uncapped
            if scale * weights[source] > max_epochs * sizes[source]
        }
        targets |= {
            source: min(scale * weights[source], max_epochs * sizes[source])
            for source in uncapped
        }
        budget -= sum(targets[source] for source in capped)
        uncapped = uncapped - capped if capped else set()
    return targets


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def find_base_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Find spans of the base PII types using simple regexes and validators."""
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 13 <= len(digits) <= 19 and _passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def has_overlap(
    text: str | None, item: str | None, window: int = 13, max_substitutions: int = 3
) -> bool:
    """Check whether any alignment of the text and the benchmark item has enough matching words in one window."""
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    span_length = min(len(item_words), window)
    min_matches = (
        span_length
        if span_length < 7
        else span_length - span_length * max_substitutions // window
    )
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= offset + i < len(doc_words) and doc_words[offset + i] == word
            for i, word in enumerate(item_words)
        ]
        if any(
            sum(matches[start : start + window]) >= min_matches
            for start in range(len(item_words))
        ):
            return True
    return False
