"""Tests for toxicity scoring and deobfuscation. All insults and intentionally obfuscated spellings are synthetic."""

from __future__ import annotations

import random
import re
from itertools import groupby, product

import numpy as np
import pytest

from tests.frames import evaluate, make_df, collect_rows, collect_values
from tests.llm.corpora import INSULTS, documents, generate_prose, replace_words
from tracklight.llm.character_model import NUM_SYMBOLS, CharacterModel, symbol_of
from tracklight.llm.deobfuscation import deobfuscate_text, restorer
from tracklight.llm.toxicity import ToxicityModel

DISGUISES = {
    "none": lambda word: word,
    "leetspeak": lambda word: word.translate(str.maketrans("oies", "0135")),
    "symbols": lambda word: word.translate(str.maketrans("is", "!$")),
    "spaces": " ".join,
    "dots": lambda word: ".".join(word).upper(),
    "stretched": lambda word: word[:2] + word[2] * 5 + word[3:],
    "doubled": lambda word: "".join(letter * 2 for letter in word),
    "no_width": "\u200b".join,
    "cyrillic": lambda word: word.translate(str.maketrans("op", "ор")),
    "masked": lambda word: re.sub(r"\B[aeiou]", "*", word, count=1),
    "spaced_leetspeak": lambda word: "-".join(word.replace("o", "0")),
    "final_sign": lambda word: re.sub("t$", "+", word),
    "spaced_signs": lambda word: " ".join(word.replace("t", "+")),
    "slashes": "/".join,
    "bars": "|".join,
    "tabs": "\t".join,
    "line_feeds": "\n".join,
    "wide_spaces": "   ".join,
    "two_pieces": lambda word: f"{word[:3]} {word[3:]}",
}


def _generate_toxic_text(rng, obfuscate):
    return " ".join(
        f"{generate_prose(rng, 15)} {obfuscate(insult)}"
        for insult in rng.sample(INSULTS, 2)
    )


def _make_labels_df(spark, labels):
    return make_df(spark, enumerate(labels), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        (
            _generate_toxic_text(rng, str)
            if n % 5 == 0
            else generate_prose(rng, 40) + " a good book, well-known"
        )
        for n in range(500)
    ]
    return ToxicityModel.fit(
        documents(spark, texts),
        _make_labels_df(spark, [int(n % 5 == 0) for n in range(500)]),
    )


@pytest.mark.parametrize("disguise", DISGUISES)
def test_restores_obfuscated_words(model, disguise):
    restore = restorer(model.characters)
    assert [restore(f"ka {DISGUISES[disguise](word)}, ra") for word in INSULTS] == [
        f"ka {w}, ra" for w in INSULTS
    ]


def test_deobfuscation_preserves_plain_text_numbers_and_punctuation(spark, model):
    texts = [
        generate_prose(random.Random(2), 500),
        "a good book!! well-known",
        "in 2015, 3.14 + $100",
        "stupid$$$ idiot!!",
    ]
    texts += ["ссора, россия", "*ka* **ra** 3*4"]
    assert evaluate(
        spark, deobfuscate_text("input", model.characters), [*texts, None]
    ) == [*texts, ""]


def test_deobfuscation_preserves_exclamation_marks_and_symbols_between_words(model):
    texts = [
        "! ".join(generate_prose(random.Random(5), 300).split()),
        "ka | ra | idiot",
        "ka + ra/loser",
        "stupid idiot moron",
    ]
    assert list(map(restorer(model.characters), texts)) == texts


def test_distinct_mode_returns_merged_word_and_its_fragments(model):
    assert sorted(
        restorer(model.characters, distinct=True)("ka stu pid ka").split()
    ) == ["ka", "pid", "stu", "stupid"]


def test_doubled_letters_decode_to_minimum_cost_spelling(model):
    def compute_cost(spelling, word):
        symbols = [0, 0, 0, *map(symbol_of, spelling), 0]
        ngram_indices = [
            np.ravel_multi_index(symbols[i : i + 4], (NUM_SYMBOLS,) * 4)
            for i in range(len(spelling) + 1)
        ]
        return model.characters.costs[ngram_indices].sum(dtype=float) + 6 * (
            len(word) - len(spelling)
        )

    restore = restorer(model.characters)
    for (
        word
    ) in "good well goodbook worthless worthlless iddiot iidiot idiott sstupidd bookka wellgoodraa".split():
        run_variants = [{letter, "".join(run)} for letter, run in groupby(word)]
        assert restore(word) == min(
            map("".join, product(*run_variants)),
            key=lambda spelling: compute_cost(spelling, word),
        )


def test_classifies_held_out_texts_under_every_obfuscation(spark, model):
    rng = random.Random(3)
    toxic_texts = [
        _generate_toxic_text(rng, obfuscate)
        for obfuscate in DISGUISES.values()
        for _ in range(5)
    ]
    toxic_texts.append(f"{generate_prose(rng, 50_000)} {toxic_texts[-1]}")
    clean_texts = [
        None,
        "",
        "x1" * 20_000,
        "b " * 20_000,
        generate_prose(rng, 50_000),
        *(generate_prose(rng, 40) for _ in range(40)),
    ]
    scored = collect_rows(
        model.score(documents(spark, toxic_texts + clean_texts)),
        "doc_id",
        "score",
        "predicted",
    )
    assert [predicted for _, _, predicted in scored] == [1] * len(toxic_texts) + [
        0
    ] * len(clean_texts)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scored
    )


def test_character_model_counts_all_texts_and_probabilities_sum_to_one(spark):
    costs = CharacterModel.fit(
        documents(spark, ["Ab, áb!", None, "ab ac " * 200_000])
    ).costs.reshape(-1, NUM_SYMBOLS)
    assert np.exp(-costs).sum(axis=1) == pytest.approx(1, abs=1e-4)
    probs_after_a = np.exp(-costs[symbol_of("a")].astype(float))
    assert probs_after_a[symbol_of("b")] / probs_after_a[
        symbol_of("c")
    ] == pytest.approx(200_002 / 200_000, abs=1e-6)


def test_scores_are_zero_without_toxic_training_examples(spark):
    docs_df = documents(spark, ["idiot", "ka"])
    assert collect_values(
        ToxicityModel.fit(docs_df, _make_labels_df(spark, [None])).score(docs_df),
        "score",
    ) == [0, 0]


def test_detects_unseen_inflections_by_stem(spark, model):
    texts = [
        _generate_toxic_text(random.Random(n), lambda word: word + "ish")
        for n in range(10)
    ]
    assert collect_values(model.score(documents(spark, texts)), "predicted") == [
        1
    ] * len(texts)


def test_vocabulary_excludes_benign_words_from_toxic_near_duplicates(spark):
    rng = random.Random(4)
    duplicated_text = f"{generate_prose(rng, 200)} harmless idiot"
    texts = [
        _generate_toxic_text(rng, str) if n % 5 == 0 else generate_prose(rng, 40)
        for n in range(300)
    ]
    texts += [replace_words(duplicated_text, [n]) for n in range(150)]
    labels_df = _make_labels_df(
        spark, [int(n % 5 == 0 or n >= 300) for n in range(len(texts))]
    )
    vocabulary = ToxicityModel.fit(documents(spark, texts), labels_df).vocabulary
    assert set(INSULTS) <= vocabulary.keys() and "harmless" not in vocabulary


def test_vocabulary_excludes_common_words_weakly_correlated_with_toxicity(spark):
    labels = [int(n % 5 == 0) for n in range(3000)]
    texts = [
        f"{n} {'idiot' * is_toxic} {'you' * (is_toxic or n % 2)}"
        for n, is_toxic in enumerate(labels)
    ]
    vocabulary = ToxicityModel.fit(
        documents(spark, texts), _make_labels_df(spark, labels)
    ).vocabulary
    assert "idiot" in vocabulary and "you" not in vocabulary
