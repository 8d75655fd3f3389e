"""Tests for PII sanitization. All names, addresses and numbers are synthetic."""

import math
import random
import re

import pytest

from cepmill.llm.identifiers import IDENTIFIER_KINDS
from cepmill.llm.sanitization import sanitize
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, make_corpus


def passes_luhn(digits):
    digit_sums = (
        sum(divmod(int(digit) * (1 + n % 2), 10))
        for n, digit in enumerate(digits[::-1])
    )
    return 12 <= len(digits) <= 19 and sum(digit_sums) % 10 == 0


def identifiers_by_brute_force(text):
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda value: max(map(int, value.split("."))) <= 255),
        (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: passes_luhn(re.sub("[^0-9]", "", value)),
        ),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(re.findall("[0-9]", value)) <= 15,
        ),
    ]
    spans = sorted(
        (match.start(), kind_index, match.end())
        for kind_index, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return [
        (IDENTIFIER_KINDS[kind_index], start, end) for start, kind_index, end in spans
    ]


def revealing_terms_by_brute_force(texts, min_support):
    """Return each text's spans of terms whose PMI with one of its emails exceeds 90% of that email's self-information."""
    tokens = [re.findall("[a-z0-9]+", text) for text in texts]
    forms = [{*words, *(f"{word[:3]}*" for word in words)} for words in tokens]
    entities = [set(re.findall(r"\S+@\S+", text)) for text in texts]

    def discloses_entity(form, entity):
        cooccurrences = [
            text
            for text, f, e in zip(texts, forms, entities)
            if form in f and entity in e
        ]
        self_information = math.log(
            len(texts) / sum(entity in doc_entities for doc_entities in entities)
        )
        pmi = self_information + math.log(
            len(cooccurrences) / sum(form in doc_forms for doc_forms in forms)
        )
        return len(set(cooccurrences)) >= min_support and pmi / self_information > 0.9

    def iter_spans(text, doc_entities):
        masked_text = re.sub(r"\S+@\S+", lambda match: " " * len(match[0]), text)
        for term in re.finditer("[a-z0-9]+", masked_text):
            if any(discloses_entity(term[0], entity) for entity in doc_entities):
                prefix_discloses = any(
                    discloses_entity(f"{term[0][:3]}*", entity)
                    for entity in doc_entities
                )
                yield "removed" if prefix_discloses else "generalised", *term.span()

    return [
        list(iter_spans(text, doc_entities))
        for text, doc_entities in zip(texts, entities)
    ]


def spans_of(row):
    return [tuple(span.values()) for span in row["spans"]]


def test_identifiers_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        *"@@..++--_ (😀é\n",
        "ab",
        "a@b.c",
        "0",
        "255",
        "256",
        "1.2.",
        "4111 1111 1111 1111",
    ]
    fragments += ["555-0100", "000000"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0" * 30 + "1.2.3.4",
        "1.2.3.4@a.b",
    ]
    texts += EDGE_CASE_TEXTS
    actual = collect_sorted_by_id(
        sanitize(make_corpus(spark, texts), min_support=len(texts))
    )
    assert list(map(spans_of, actual)) == list(map(identifiers_by_brute_force, texts))
    assert {span[0] for row in actual for span in spans_of(row)} == set(
        IDENTIFIER_KINDS
    )
    assert all(
        row["text"] == (text or "")
        for row, text in zip(actual, texts)
        if not row["spans"]
    )


def test_handles_very_long_runs_and_many_matches(spark):
    texts = [
        "1 " * 200_000,
        "1" * 400_000 + ".",
        "a" * 400_000 + " @",
        "a@b" + ".c" * 200_000,
    ]
    contacts = "".join(f"😀 user{n}@example.org\n" for n in range(20_000))
    texts += [contacts, f"{contacts}{'.' * 2000}"]
    actual = collect_sorted_by_id(sanitize(make_corpus(spark, texts)))
    assert [len(row["spans"]) for row in actual] == [0, 0, 0, 1, 20_000, 20_000]
    assert actual[5]["text"] == "😀 [EMAIL]\n" * 20_000 + "." * 2000


def test_quasi_identifiers_are_generalised_or_removed(spark, tight_limits):
    texts = [
        "😀 the Harpist of Zyxville: ann@example.org, once",
        "write to ANN@example.org in Zyxville, the harpist",
        *["Bo Li keeps the quokka"] * 8,
        "quokka! bo li",
        *["the lone 10.0.0.1 and +0000 0000 0000 with a zebra"] * 2,
        *(
            f"write to the hardware shop of number {n} in town, it keeps"
            for n in range(30)
        ),
    ]
    actual = collect_sorted_by_id(
        sanitize(make_corpus(spark, texts), names=["bo li", "a.b"])
    )
    assert [row["text"] for row in actual] == [
        "😀 the har* of [REMOVED]: [EMAIL], once",
        "write to [EMAIL] in [REMOVED], the har*",
        *["[NAME] keeps the [REMOVED]"] * 8,
        "[REMOVED]! [NAME]",
        *["the lone [IP] and [PHONE] with a zebra"] * 2,
        *texts[13:],
    ]
    assert spans_of(actual[0]) == [
        ("generalised", 6, 13),
        ("removed", 17, 25),
        ("email", 27, 42),
    ]


@pytest.mark.parametrize("min_support", [1, 2])
def test_quasi_identifiers_match_brute_force(spark, min_support):
    rng, texts = random.Random(2), []
    for _ in range(150):
        words = ["".join(rng.choices("abcd", k=rng.randint(2, 6))) for _ in range(12)]
        for n in rng.sample(range(40), rng.choice([0, 0, 1, 2])):
            words += [
                f"u{n}@example.org",
                *rng.sample([f"abc{n}", f"{n}xyz", "the"], 2),
            ]
        texts += [" ".join(rng.sample(words, len(words)))] * rng.choice([1, 1, 1, 3])
    actual = collect_sorted_by_id(
        sanitize(make_corpus(spark, texts), min_support=min_support)
    )
    term_spans = [
        [span for span in spans_of(row) if span[0] != "email"] for row in actual
    ]
    assert term_spans == revealing_terms_by_brute_force(texts, min_support)
    assert {span[0] for spans in term_spans for span in spans} == {
        "generalised",
        "removed",
    }


def test_generalises_all_rare_terms_in_very_long_text(spark):
    long_text = " ".join(f"word{n}" for n in range(60_000))
    texts = [f"{long_text} a@example.org", "word", *EDGE_CASE_TEXTS]
    actual = [
        row["text"]
        for row in collect_sorted_by_id(
            sanitize(make_corpus(spark, texts), min_support=1)
        )
    ]
    assert actual == ["wor* " * 60_000 + "[EMAIL]", *(text or "" for text in texts[1:])]


def test_entity_in_every_document_has_no_quasi_identifiers(spark):
    actual = collect_sorted_by_id(
        sanitize(make_corpus(spark, ["ask a@example.org", "a@example.org: ask"]))
    )
    assert [row["text"] for row in actual] == ["ask [EMAIL]", "[EMAIL]: ask"]
