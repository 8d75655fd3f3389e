import random

import numpy as np
import pytest

from cepmill.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_models,
)
from cepmill.llm.suffix_automaton import (
    build_automaton_edges,
    build_transition_table,
    find_phrase_starts,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, make_corpus
from tests.support import values

SYLLABLES = {
    "aa": ["ta", "ke", "mi", "no"],
    "bb": ["atk", "emn", "io"],
    "cc": ["жа", "ло", "ми"],
}


def generate_text(language, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def languages(spark):
    labels = [*SYLLABLES] * 5 + ["aa"] * 20
    texts = [generate_text(label, 80, seed) for seed, label in enumerate(labels)]
    docs = make_corpus(
        spark, [*texts, "unlabelled", None, "123"], lang=[*labels, None, "dd", "ee"]
    )
    return train_language_models(docs, sample_docs=10, sample_bytes=4000)


@pytest.mark.parametrize(
    "known", [b"a", b"ab" * 150, bytes(random.Random(1).choices(b"abc", k=900))]
)
def test_phrase_starts_match_greedy_parse_across_lanes(known):
    text = bytes(random.Random(2).choices(b"abcd", k=700)) + known * 2 + b"ab" * 900
    expected, start = [0], 0
    for end in range(1, len(text)):
        if text[start : end + 1] not in known:
            expected.append(start := end)
    transitions = build_transition_table(
        build_automaton_edges(known), np.arange(256), 128
    )
    assert (
        list(
            np.flatnonzero(
                find_phrase_starts(transitions, np.frombuffer(text, np.uint8))
            )
        )
        == expected
    )


def test_parses_long_periodic_text_in_linear_time():
    transitions = build_transition_table(
        build_automaton_edges(b"aaa"), np.arange(256), 128
    )
    starts = find_phrase_starts(transitions, np.full(3_000_000, ord("a"), np.uint8))
    assert starts[::3].all() and starts.sum() == 1_000_000


def test_trains_only_on_labelled_text_with_letters_within_sample_limit(languages):
    assert [model.name for model in languages] == ["aa", "bb", "cc"]
    assert all(3000 < model.size <= 4000 for model in languages)


@pytest.mark.parametrize("banner_words", [30, 300])
def test_header_and_footer_boilerplate_does_not_affect_predictions(spark, banner_words):
    banner = generate_text("cc", banner_words)
    labels = ["aa", "bb"] * 10
    texts = [
        f"{banner}\n{generate_text(label, 60, seed)}\n{banner}"
        for seed, label in enumerate(labels)
    ]
    models = train_language_models(
        make_corpus(spark, texts, lang=labels), sample_bytes=2000
    )
    holdout_docs = make_corpus(
        spark, [generate_text("aa", 20, 99), generate_text("bb", 20, 99)]
    )
    assert [
        row["lang_pred"]
        for row in collect_sorted_by_id(identify_languages(holdout_docs, models))
    ] == ["aa", "bb"]


def test_prediction_uses_full_text_and_ignores_case(spark, languages):
    texts = [generate_text(name, 6, 99).upper() + "!!" for name in SYLLABLES]
    texts.append(f"{generate_text('aa', 20_000)} {generate_text('bb', 500_000)}")
    actual = collect_sorted_by_id(
        identify_languages(make_corpus(spark, texts, lang=["cc"] * 4), languages)
    )
    assert [row["lang_pred"] for row in actual] == ["aa", "bb", "cc", "bb"]
    assert all(0.99 < row["score"] <= 1 for row in actual)


def test_texts_without_letters_are_undetermined(spark, languages):
    actual = collect_sorted_by_id(
        identify_languages(make_corpus(spark, EDGE_CASE_TEXTS), languages)
    )
    for row, text in zip(actual, EDGE_CASE_TEXTS, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert (row["lang_pred"] != "und") == (0 < row["score"] <= 1) == has_letter


def test_tied_scores_resolve_to_first_language(spark, languages):
    identical_models = [languages[0], languages[0]._replace(name="zz")]
    (row,) = collect_sorted_by_id(
        identify_languages(make_corpus(spark, ["take"]), identical_models)
    )
    assert (row["lang_pred"], row["score"]) == ("aa", 0.5)


def test_filter_drops_unknown_scripts_and_unwanted_languages(spark, languages):
    docs = make_corpus(
        spark, [generate_text("aa", 9), generate_text("bb", 9), "日本語", "42", None]
    )
    assert values(filter_by_language(docs, languages), "doc_id") == [0, 1]
    assert values(filter_by_language(docs, languages, wanted=["bb"]), "doc_id") == [1]


def test_unlabelled_corpus_is_undetermined_and_filter_keeps_texts_with_letters(spark):
    docs = make_corpus(spark, ["abc", "42"])
    assert train_language_models(docs) == []
    assert values(identify_languages(docs, []), "lang_pred") == ["und", "und"]
    assert values(filter_by_language(docs, []), "doc_id") == [0]


def test_training_raises_when_labels_exceed_max_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_language_models(make_corpus(spark, "abc", lang="xyz"), max_languages=2)
