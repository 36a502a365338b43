"""Normalize leetspeak, inserted spacing and repeated characters with a noisy channel model.

Each character can be kept, replaced with a letter it resembles or masks, or deleted as a repeat or inserted
separator. These candidates form a lattice, and the Viterbi algorithm finds the most likely path under a character
language model combined with the channel costs. Unambiguous words skip the search. So does a space between two longer
fragments, where the costs of keeping and deleting it are compared directly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from tracklight.llm.character_model import (
    NUM_CONTEXTS,
    GAP,
    NGRAM_ORDER,
    OTHER_LETTER,
    NUM_SYMBOLS,
    CharacterModel,
    symbol_of,
)
from tracklight.llm.texts import sanitise_utf8
from tracklight.llm.udfs import make_scalar_udf

# Leetspeak digits and symbols, mapped to the letters they can represent.
_LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
# Cyrillic and Greek homoglyphs, mapped to the Latin letters they resemble.
_HOMOGLYPHS = {
    "а": "a",
    "е": "e",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
    "ѕ": "s",
    "і": "i",
    "ј": "j",
    "α": "a",
    "ι": "i",
    "ν": "v",
    "ο": "o",
    "ρ": "p",
    "υ": "u",
}
_CHARACTER_SUBSTITUTIONS = _LEET | _HOMOGLYPHS
# An asterisk inside a word may also mask a vowel.
_MASK, _MASKED = "*", "aeiou"
_SEPARATORS = " .-_*"
# Between single characters, any run of whitespace and non-leetspeak symbols is a separator.
_SPACER = r"(?:[^\w@$!+|]|_)"
_APOSTROPHES = ("'", "’")
# Soft hyphen and zero-width characters.
_INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

# Channel costs, as negative log-odds (natural log).
_LEET_COST = 1.0
_MASK_COST = 1.0
_EXCLAMATION_AS_LETTER_COST = 4.0
_SYMBOL_INSIDE_WORD_COST = 8.0
_SYMBOL_AFTER_WORD_COST = 4.0
_DOUBLED_COST = 6.0
_STRETCHED_COST = 0.5
_INSERTED_SEPARATOR_COST = 5.0
_INSERTED_SPACE_COST = 8.0
_GAP_BETWEEN_SINGLES_COST = 2.0

# Three or more single characters with separators between them. The match starts at the first separator for speed.
_SINGLE_CHARACTER = r"[\w@$!+|](?![^\W_]|[@$])"
_SPACED_WORD_TAIL = re.compile(
    rf"[\W_](?<![\w@$!]..)(?<=[\w@$!+|][^@$!]){_SPACER}*+{_SINGLE_CHARACTER}(?:(?:{_SPACER}++|[+|]){_SINGLE_CHARACTER})++",
    re.DOTALL,
)
_SPACED_WORD_TOKEN = re.compile(rf"({_SPACER}++|(?<=[^\W_])[+|](?=[^\W_]))|.")
_MIXED_SCRIPTS = re.compile(rf"[{''.join(_HOMOGLYPHS)}](?:[a-z]|(?<=[a-z].))")
# A token is ambiguous if it has a leetspeak character, a doubled letter, a symbol before a letter, or mixed scripts.
_AMBIGUOUS = re.compile(
    rf"[\d@$!+|_{_INVISIBLE}]|(\w)\1|[.*-]\w|{_MIXED_SCRIPTS.pattern}"
)
# Treat three or more identical symbols after a word as decoration, and three consecutive doubled letters as deliberate.
_TRAILING_SYMBOL_RUN = re.compile(r"(?<=[^@$])(?:@{3,}+|\${3,}+)\Z")
_ALL_DOUBLED = re.compile(r"(.)\1(.)\2(.)\3")
_REPEAT = re.compile(r"(.)(?=\1)")
_LETTER = re.compile(r"[^\W\d_]")
_TOKEN_CACHE_SIZE = 1 << 19


class _Candidate(NamedTuple):
    """A candidate decoding of one character. A repeat emits nothing and is only valid directly after its ``symbol``."""

    text: str
    symbol: int | None
    cost: float
    is_repeat: bool = False


def deobfuscate_text(text: Column | str, model: CharacterModel) -> Column:
    """Return the most likely deobfuscated text, lowercased and single-spaced. Null becomes an empty string."""
    return make_scalar_udf(partial(restorer, model), "string")(sanitise_utf8(text))


def restorer(model: CharacterModel, distinct: bool = False) -> Callable[[str], str]:
    """Build the Python function behind ``deobfuscate_text``, for use in a task. Spans with no letters are unchanged.

    With ``distinct``, each unique token is restored once, in arbitrary order, which is enough for word membership
    checks. The fragments of a merged word are then emitted alongside it, so an incorrect merge cannot hide a word.
    """
    costs = memoryview(model.costs)
    get_candidates = lru_cache(maxsize=_TOKEN_CACHE_SIZE)(_build_candidates)
    remove_inserted_spaces = _make_space_remover(model)
    # Cache of recently seen tokens, with replacements for the few that decoding changes.
    seen: set[str] = set()
    replacements: dict[str, str] = {}

    @lru_cache(maxsize=_TOKEN_CACHE_SIZE)
    def should_keep_repeat(context: str, suffix: str) -> bool:
        return (
            _cost_given_context(context, suffix, costs)
            < _cost_given_context(context, suffix[1:], costs) + _DOUBLED_COST
        )

    def can_skip_decoding(word: str) -> bool:
        """Check that doubled letters are the only ambiguity, are far enough apart to score separately, and are all kept."""
        if not word.isalpha() or _MIXED_SCRIPTS.search(word):
            return False
        padded = " " * (NGRAM_ORDER - 1) + word + " "
        repeats = [match.end() for match in _REPEAT.finditer(padded, NGRAM_ORDER - 1)]
        are_independent = len(repeats) < 2 or all(
            right - left >= NGRAM_ORDER for left, right in pairwise(repeats)
        )
        return are_independent and all(
            should_keep_repeat(
                padded[pos - NGRAM_ORDER + 1 : pos], padded[pos : pos + NGRAM_ORDER]
            )
            for pos in repeats
        )

    @lru_cache(maxsize=_TOKEN_CACHE_SIZE)
    def decode(span: str) -> str:
        if can_skip_decoding(span) or not _LETTER.search(span):
            return span
        return _viterbi(starmap(get_candidates, _channel_costs(span)), costs)

    def decode_spaced_words(text: str) -> Iterator[str]:
        cursor = 0
        for match in _SPACED_WORD_TAIL.finditer(text):
            start = max(match.start() - 1, cursor)
            yield text[cursor:start] + decode(text[start : match.end()])
            cursor = match.end()
        yield text[cursor:]

    def restore(text: str) -> str:
        if len(seen) > _TOKEN_CACHE_SIZE:
            seen.clear()
            replacements.clear()
        tokens = "".join(decode_spaced_words(text.lower())).split()
        unique_tokens = set(tokens)
        unseen = unique_tokens - seen
        seen.update(unseen)
        for token in filter(_AMBIGUOUS.search, unseen):
            word = _TRAILING_SYMBOL_RUN.sub("", token).rstrip(",.:;?")
            if _AMBIGUOUS.search(word) and decode(word) != word:
                replacements[token] = decode(word) + token[len(word) :]
        decoded_text = " ".join(
            tokens
            if replacements.keys().isdisjoint(unique_tokens)
            else map(replacements.get, tokens, tokens)
        )
        merged_text = remove_inserted_spaces(decoded_text)
        if not distinct:
            return merged_text
        words = map(replacements.get, unique_tokens, unique_tokens)
        return " ".join(
            words if merged_text == decoded_text else {*words, *merged_text.split()}
        )

    return restore


def _make_space_remover(model: CharacterModel) -> Callable[[str], str]:
    """Build a function that removes likely inserted spaces between Latin letters. Scoring is vectorized over all spaces."""
    lookup_cost = model.costs.take
    symbols_by_code = np.full(0x110000, -1, dtype=np.int8)
    context_size = NGRAM_ORDER - 1
    offsets = np.arange(2 * context_size + 1)[:, None]

    def find_inserted_spaces(text: str) -> list[int]:
        codes = np.frombuffer(
            (" " * context_size + text + " " * context_size).encode("utf-32-le"), "<u4"
        )
        spaces = np.flatnonzero(codes[context_size:-context_size] == ord(" "))
        context_codes = codes.take(spaces + offsets)
        symbols = symbols_by_code.take(context_codes)
        if symbols.min(initial=0) < 0:
            for code in set(context_codes[symbols < 0].tolist()):
                symbols_by_code[code] = symbol_of(chr(code))
            symbols = symbols_by_code.take(context_codes)
        symbols = symbols.astype(np.int32)
        merged_ngram = symbols[0]
        split_ngram = 0
        in_word = True
        for symbol in symbols[1:context_size]:
            merged_ngram = (merged_ngram * NUM_SYMBOLS + symbol) * (symbol != GAP)
        gain = lookup_cost(merged_ngram * NUM_SYMBOLS + GAP)
        for symbol in symbols[context_size + 1 :]:
            merged_ngram = merged_ngram % NUM_CONTEXTS * NUM_SYMBOLS + symbol
            split_ngram = split_ngram * NUM_SYMBOLS + symbol
            gain += (lookup_cost(split_ngram) - lookup_cost(merged_ngram)) * in_word
            in_word &= symbol != GAP
        candidates = np.flatnonzero(gain > _INSERTED_SPACE_COST)
        neighbors = (symbols[context_size - 1], symbols[context_size + 1])
        return [
            spaces[i]
            for i in candidates
            if all(GAP < neighbor[i] < OTHER_LETTER for neighbor in neighbors)
        ]

    def remove_inserted_spaces(text: str) -> str:
        while spaces := find_inserted_spaces(text):
            text = "".join(
                text[start + 1 : end]
                for start, end in pairwise([-1, *spaces, len(text)])
            )
        return text

    return remove_inserted_spaces


def _cost_given_context(context: str, characters: str, costs: memoryview) -> float:
    """Return the language model cost of ``characters`` within a word, given a full-length preceding ``context``."""
    ngram, total = 0, 0.0
    for pos, character in enumerate(context + characters):
        ngram = ngram % NUM_CONTEXTS * NUM_SYMBOLS + symbol_of(character)
        total += costs[ngram] if pos >= len(context) else 0.0
    return total


def _channel_costs(
    span: str,
) -> Iterator[tuple[str, float, float | None, float | None]]:
    """Yield each character with its keep, deletion and substitution costs. None means the edit is not allowed."""
    is_spaced = _SPACED_WORD_TAIL.fullmatch(span, 1) is not None
    is_all_doubled = _ALL_DOUBLED.search(span) is not None
    is_mixed_script = _MIXED_SCRIPTS.search(span) is not None
    last_alnum_pos = next(
        pos for pos in reversed(range(len(span))) if span[pos].isalnum()
    )
    may_be_exclamation = not is_spaced and _LEET.keys().isdisjoint(
        span[: last_alnum_pos + 1]
    )
    for pos, character, is_separator in _split_lattice_columns(span, is_spaced):
        previous = span[pos - 1] if pos else " "
        if is_separator and character in _APOSTROPHES:
            yield character, 0.0, _INSERTED_SEPARATOR_COST, None
        elif is_separator or character in _INVISIBLE:
            yield character, _GAP_BETWEEN_SINGLES_COST, 0.0, None
        elif character == "!" and may_be_exclamation and pos > last_alnum_pos:
            yield character, 0.0, None, _EXCLAMATION_AS_LETTER_COST
        elif is_spaced and character in "+|":
            yield character, 0.0, None, _LEET_COST
        elif character == _MASK and previous.isalpha() and pos < last_alnum_pos:
            yield character, _SYMBOL_INSIDE_WORD_COST, _INSERTED_SEPARATOR_COST, _MASK_COST
        elif character in _SEPARATORS:
            yield character, 0.0, _INSERTED_SEPARATOR_COST, None
        else:
            keep_cost, repeat_cost = 0.0, None
            if character in _LEET and not character.isdigit():
                trailing_cost = _SYMBOL_AFTER_WORD_COST if character in "@$" else 0.0
                keep_cost = (
                    _SYMBOL_INSIDE_WORD_COST if pos < last_alnum_pos else trailing_cost
                )
            elif character in _HOMOGLYPHS and is_mixed_script:
                keep_cost = _SYMBOL_INSIDE_WORD_COST
            may_repeat = character.isalpha() and (
                previous == character or previous in _LEET or is_spaced
            )
            if may_repeat or character in _LEET:
                is_stretched = (
                    is_all_doubled or character * 3 in span[max(pos - 2, 0) : pos + 3]
                )
                # The model cannot distinguish non-Latin letters, so it cannot score their doubling.
                if is_stretched or symbol_of(character) != OTHER_LETTER:
                    repeat_cost = _STRETCHED_COST if is_stretched else _DOUBLED_COST
            yield character, keep_cost, repeat_cost, (
                _LEET_COST if is_mixed_script or character in _LEET else None
            )


def _split_lattice_columns(
    span: str, is_spaced: bool
) -> Iterator[tuple[int, str, bool]]:
    """Yield each lattice column's position and text, and whether it is a separator between two single characters."""
    if is_spaced:
        return (
            (match.start(), match[0], match[1] is not None)
            for match in _SPACED_WORD_TOKEN.finditer(span)
        )
    return ((pos, character, False) for pos, character in enumerate(span))


def _build_candidates(
    character: str, as_itself: float, as_nothing: float | None, as_letter: float | None
) -> list[_Candidate]:
    """Build one lattice column from a character's keep, deletion and substitution costs."""
    candidates = [_Candidate(character, symbol_of(character[0]), as_itself)]
    if as_letter is not None:
        substitutes = (
            _MASKED
            if character == _MASK
            else _CHARACTER_SUBSTITUTIONS.get(character, "")
        )
        candidates += [
            _Candidate(letter, symbol_of(letter), as_letter) for letter in substitutes
        ]
    if character == _MASK or (
        as_nothing is not None and as_letter is None and not character.isalnum()
    ):
        return [*candidates, _Candidate("", None, as_nothing)]
    letters = [
        candidate
        for candidate in candidates
        if candidate.text.isalpha() and as_nothing is not None
    ]
    return candidates + [
        _Candidate("", letter.symbol, letter.cost + as_nothing, is_repeat=True)
        for letter in letters
    ]


def _viterbi(lattice: Iterator[list[_Candidate]], costs: memoryview) -> str:
    """Return the lowest-cost decoding. States are model contexts; paths are linked lists of (previous path, text)."""
    states: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
    for candidates in lattice:
        next_states: dict[int, tuple[float, tuple | None]] = {}
        for context, (path_cost, path) in states.items():
            for text, symbol, cost, is_repeat in candidates:
                if is_repeat and context % NUM_SYMBOLS != symbol:
                    continue
                next_context = context
                if text and (context or symbol != GAP):
                    ngram = context * NUM_SYMBOLS + symbol
                    cost = cost + costs[ngram]
                    next_context = 0 if symbol == GAP else ngram % NUM_CONTEXTS
                if (
                    next_context not in next_states
                    or path_cost + cost < next_states[next_context][0]
                ):
                    next_states[next_context] = (path_cost + cost, (path, text))
        states = next_states

    def final_cost(context: int) -> float:
        return states[context][0] + (
            costs[context * NUM_SYMBOLS + GAP] if context else 0.0
        )

    path = states[min(states, key=final_cost)][1]
    reversed_parts = []
    while path is not None:
        path, text = path
        reversed_parts.append(text)
    return "".join(reversed(reversed_parts))
