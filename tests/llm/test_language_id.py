"""Test language identification against a reference implementation and on held-out texts."""

import math
import re
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from swipelake.llm import language_id
from swipelake.llm.language_id import fit_language_model, identify_languages
from tests.comparing import collect_rows
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_doc_id,
    documents,
    make_numbered_docs,
    make_edge_case_rows,
    generate_prose,
)

MIN_SHARE = 1e-3
TRAINING_ROWS = [
    (n, generate_prose(n, 300, lang), lang)
    for n, lang in enumerate(list(SYLLABLES) * 4)
]
TEXTS = [
    generate_prose(100 + n, 1 + n, lang) for n, lang in enumerate(list(SYLLABLES) * 5)
]
TEXTS += [
    "na",
    "KARITOMUSENALOPI",
    "qöq",
    "ka-zu,42да",
    "漢字",
    "qqq",
    "zu " * 9 + "ka " * 99,
]


def features(word, order):
    padded = f" {word} "
    ngrams = [padded[i : i + order] for i in range(len(padded) - order + 1)]
    return [ngram for ngram in ngrams if ngram != " "] if order else [word]


def tokenize(text):
    return re.findall(r"[^\W\d_]+", text.lower())


def predict_reference_language(text):
    feature_scores = defaultdict(dict)
    for lang in SYLLABLES:
        words = tokenize(
            " ".join(text for _, text, label in TRAINING_ROWS if label == lang)
        )
        for order in range(5):
            counts = Counter(
                feature for word in words for feature in features(word, order)
            )
            total = counts.total()
            for feature, count in counts.items():
                if count / total >= MIN_SHARE:
                    feature_scores[order, feature][lang] = math.log(
                        count / total * 10 / MIN_SHARE
                    )

    def score_word(word, lang):
        for order in (0, 4, 3, 2, 1):
            if matches := [
                feature_scores[order, f]
                for f in features(word, order)
                if (order, f) in feature_scores
            ]:
                return fmean(entry.get(lang, 0) for entry in matches)
        return 0

    mean_scores = {
        lang: fmean(score_word(word, lang) for word in tokenize(text))
        for lang in sorted(SYLLABLES)
    }
    best_lang = max(mean_scores, key=mean_scores.get)
    return best_lang, 1 / sum(
        math.exp(score - mean_scores[best_lang]) for score in mean_scores.values()
    )


@pytest.fixture(scope="module")
def model(spark):
    unlabelled_row = (99, "qqq " * 500, None)
    return fit_language_model(
        documents(spark, [*TRAINING_ROWS, unlabelled_row]), min_share=MIN_SHARE
    )


def test_predictions_match_reference(spark, model):
    actual = collect_by_doc_id(
        identify_languages(make_numbered_docs(spark, TEXTS), model)
    )
    for n, text in enumerate(TEXTS):
        lang, score = predict_reference_language(text)
        assert (actual[n]["lang_pred"], actual[n]["score"]) == (
            lang,
            pytest.approx(score, rel=1e-4),
        )


def test_held_out_predictions_ignore_existing_labels(spark, model):
    langs = list(SYLLABLES) * 20
    mislabelled_rows = [
        (n, generate_prose(500 + n, 20, lang), "zu") for n, lang in enumerate(langs)
    ]
    actual = collect_by_doc_id(
        identify_languages(documents(spark, mislabelled_rows), model)
    )
    assert [actual[n]["lang_pred"] for n in range(len(langs))] == langs


def test_texts_without_letters_are_undetermined(spark, model):
    result_df = identify_languages(
        make_numbered_docs(spark, [None, "", "12 + 3", "\u0301", "😀"]), model
    )
    assert {
        (row["lang_pred"], row["score"])
        for row in collect_by_doc_id(result_df).values()
    } == {("und", 0.0)}


def test_join_fallback_matches_broadcast_predictions(spark, model, monkeypatch):
    docs = make_numbered_docs(spark, TEXTS).union(
        documents(spark, [*make_edge_case_rows(), (12, "\u0301")])
    )
    expected = collect_rows(identify_languages(docs, model).sort("doc_id", "score"))
    monkeypatch.setattr(language_id, "MAX_BROADCAST_ENTRIES", 0)
    monkeypatch.delattr(language_id, "_as_arrays")
    actual = collect_rows(identify_languages(docs, model).sort("doc_id", "score"))
    assert actual == [
        (n, lang, pytest.approx(score, rel=1e-5)) for n, lang, score in expected
    ]
