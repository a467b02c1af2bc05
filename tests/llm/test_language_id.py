"""Test Kneser-Ney models against a reference implementation and check held-out accuracy."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from pleamar.llm.language_id import fit_identifier
from pleamar.llm.queries import document_languages
from tests.llm.corpora import (
    SYLLABLES,
    holdout_fold,
    make_df,
    edge_case_rows,
    generate_text,
)

LABELLED = "doc_id long, text string, lang string"


def reference_cross_entropy(training_text, text, order):
    def extract_ngrams(chars):
        padded = " " * (order - 1) + chars + " "
        return [padded[start : start + order] for start in range(len(chars) + 1)]

    counts = {order: Counter(extract_ngrams(training_text))}
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(ngram[1:] for ngram in counts[k + 1])

    def probability(ngram):
        if not ngram:
            return 2**-16
        successor_counts = [
            n for seen, n in counts[len(ngram)].items() if seen[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        discounted_count = max(counts[len(ngram)][ngram] - 0.75, 0)
        return (
            discounted_count + 0.75 * len(successor_counts) * probability(ngram[1:])
        ) / sum(successor_counts)

    return -sum(math.log2(probability(ngram)) for ngram in extract_ngrams(text)) / (
        len(text) + 1
    )


def predict_languages(spark, identifier, rows):
    predictions_df = make_df(spark, rows).select(
        "doc_id", identifier.identify(col("text"))
    )
    return dict(predictions_df.collect())


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (n, generate_text(n, 20 + n, lang), lang)
        for lang in SYLLABLES
        for n in range(60)
    ]
    invalid_rows = [(0, None, "xx"), (1, "123", "yy"), (2, "unlabelled", None)]
    return fit_identifier(make_df(spark, rows + rows[:1] * 90 + invalid_rows, LABELLED))


def test_cross_entropy_matches_interpolated_kneser_ney(spark):
    training_text = "the cat sat on the mat and the rät ran"
    texts = ["the rat sat", "zebra", "a"]
    model = fit_identifier(
        make_df(spark, [(0, training_text.title() + "!", "en")], LABELLED), order=3
    )
    expected = [reference_cross_entropy(training_text, text, 3) for text in texts]
    assert model.cross_entropies(texts)[0][:, 0] == pytest.approx(expected, rel=1e-5)


def test_accepts_known_languages_and_rejects_unknown_ones(spark, identifier):
    langs = list(SYLLABLES) * 20
    rows = [(n, generate_text(f"new{n}", 3 + n, lang)) for n, lang in enumerate(langs)]
    unknown_lang_rows = [
        (100, "это совсем другой язык " * 5),
        (101, "why would anybody expect this " * 9),
    ]
    predictions = predict_languages(spark, identifier, rows + unknown_lang_rows)
    assert [(predictions[n].lang, predictions[n].rejected) for n, _ in rows] == [
        (x, False) for x in langs
    ]
    for doc_id, _ in unknown_lang_rows:
        assert predictions[doc_id].rejected and predictions[doc_id].score < 0.5
        assert predictions[doc_id].lang in SYLLABLES


def test_handles_edge_cases_and_scores_full_text(spark, identifier):
    mixed_lang_text = (
        f"{generate_text(0, 30_000, 'aa')} {generate_text(0, 120_000, 'bb')}"
    )
    predictions = predict_languages(
        spark,
        identifier,
        [*edge_case_rows(), (1, "12 + 3 \u0301"), (2, mixed_lang_text)],
    )
    assert list(identifier.models) == list(SYLLABLES)
    assert {predictions[n] for n in (901, 902, 903, 1)} == {("und", 0.0, None, True)}
    assert [predictions[n].lang for n in (906, 907, None, 2)] == [
        "aa",
        "aa",
        "aa",
        "bb",
    ]
    assert all(0 <= prediction.score <= 1 for prediction in predictions.values())


def test_breaks_ties_by_language_code(spark):
    model = fit_identifier(
        make_df(spark, [(0, "same", "zz"), (1, "same", "aa")], LABELLED)
    )
    assert predict_languages(spark, model, [(0, "same")])[0][:2] == ("aa", 0.5)


def test_predicts_undetermined_without_training_data(spark):
    model = fit_identifier(make_df(spark, [], LABELLED))
    assert predict_languages(spark, model, [(0, "text")])[0].lang == "und"
    assert predict_languages(spark, model, []) == {}


def test_held_out_accuracy_on_sample_data(spark, larger_sample_dir):
    docs_df = spark.read.parquet(f"{larger_sample_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    predictions = (
        document_languages(spark, larger_sample_dir).join(docs_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (holdout_fold(row.doc_id, 4) == 2) for row in predictions
    )
    is_correct = [
        row.lang_pred == row.lang and not row.rejected
        for row in predictions
        if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_downsamples_training_texts_to_stay_within_max_ngrams(spark):
    rows = [
        (n, generate_text(n, 12, lang), lang) for n in range(20) for lang in SYLLABLES
    ]
    labelled_df = make_df(spark, rows, LABELLED)

    def count_ngrams(identifier):
        return sum(len(model.ngrams) for model in identifier.models.values())

    max_ngrams = count_ngrams(fit_identifier(labelled_df)) - 1
    capped_model = fit_identifier(labelled_df, max_ngrams=max_ngrams)
    assert max_ngrams / 2 < count_ngrams(capped_model) <= max_ngrams
    assert labelled_df.filter(
        capped_model.identify(col("text")).lang != col("lang")
    ).isEmpty()
    with pytest.raises(ValueError, match="lower the order"):
        fit_identifier(labelled_df, texts_per_language=2, max_ngrams=10)
