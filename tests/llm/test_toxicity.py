"""Test the clause grammar and held-out toxicity accuracy. All abusive text is synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pleamar.llm.clause_grammar import (
    ABUSE_SYMBOLS,
    SYMBOLS,
    build_transducers,
    build_grammar,
)
from pleamar.llm.queries import toxicity_scores
from pleamar.llm.toxicity import ToxicityModel
from tests.llm.corpora import holdout_fold, make_df, edge_case_rows, generate_text

GRAMMAR = build_grammar()
LABELS = "doc_id long, toxic int"
INVENTED_INSULTS = ["zorg", "blorf", "grümp", "snarx"]


@given(st.lists(st.sampled_from(SYMBOLS), max_size=12))
def test_composed_grammar_matches_transducers_run_sequentially(symbols):
    output_symbols, total_weight = symbols, 0
    for transducer in build_transducers():
        output_symbols, weight = transducer.run(output_symbols)
        total_weight += weight
    assert GRAMMAR.run(symbols) == (output_symbols, pytest.approx(total_weight))
    assert total_weight == 0 or ABUSE_SYMBOLS & set(symbols)


def test_classifies_by_clause_context_rather_than_keywords(spark):
    expected = {
        "You are an idiot.": ("insult", True),
        "IDIOT, YOU!": ("insult", True),
        "Not now, you moron": ("insult", True),
        "I will kill you": ("threat", True),
        "Ich werde dich töten": ("threat", True),
        "Te voy a matar": ("threat", True),
        "You should die": ("threat", True),
        "Just go kill yourself": ("threat", True),
        "You should kill yourself": ("threat", True),
        "I want to hurt your family": ("threat", True),
        "Your children will suffer": ("threat", True),
        "This game will kill your battery": (None, False),
        "I am sorry that I hurt you": (None, False),
        "Mit ihr werden die Kinder spielen": (None, False),
        "He said nothing. You idiot": ("insult", True),
        "You are not an idiot.": (None, False),
        "I don't think you're a moron": (None, False),
        "I will never hurt you": (None, False),
        "I will kill the process": (None, False),
        "He said I will kill you": (None, False),
        "She called me an idiot": ("cited", False),
        'The word "idiot" is Greek': ("cited", False),
    }
    texts = list(expected)
    scored_rows = (
        ToxicityModel().score(make_df(spark, list(enumerate(texts)))).collect()
    )
    assert expected == {
        texts[row.doc_id]: (
            row.clauses[0].kind if row.clauses else None,
            row.score >= 0.5,
        )
        for row in scored_rows
    }


def test_scores_edge_cases_and_detects_abuse_at_end_of_long_text(spark):
    long_text = f"{generate_text(0, 200_000, 'cc')} You idiot"
    scored_rows = (
        ToxicityModel()
        .score(make_df(spark, [*edge_case_rows(), (1, long_text)]))
        .collect()
    )
    non_toxic_scores = {row.score for row in scored_rows if row.doc_id != 1}
    assert (
        len(scored_rows) == len(edge_case_rows()) + 1
        and len(non_toxic_scores) == 1
        and 0 < min(non_toxic_scores) < 0.5
    )
    (clause,) = next(row.clauses for row in scored_rows if row.doc_id == 1)
    assert long_text[clause.start : clause.end] == "You idiot"


def labelled_corpus():
    docs, labels = [], []
    for doc_id in range(400):
        rng = random.Random(doc_id)
        words = generate_text(doc_id, 80).split()
        for _ in range(3 * (doc_id % 6 == 0)):
            words.insert(rng.randrange(80), rng.choice(INVENTED_INSULTS))
        docs.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(doc_id % 6 == 0)))
    return docs, labels


def test_learns_insults_but_not_benign_words_from_toxic_near_duplicates(spark):
    docs, labels = labelled_corpus()
    duplicated_text = f"{generate_text('copied', 200)} {INVENTED_INSULTS[0]}"
    docs += [
        (n, f"{duplicated_text} {n}") for n in range(1000, 1200)
    ] + edge_case_rows()
    labels += [(n, 1) for n in range(1000, 1200)] + [
        (901, 1),
        (902, None),
        (None, 1),
        (1, 0),
    ]
    model = ToxicityModel.fit(make_df(spark, docs), make_df(spark, labels, LABELS))
    assert model.learned_words == dict.fromkeys(INVENTED_INSULTS, "insult")


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    docs, labels = labelled_corpus()
    corrupted_labels = [
        (n, 1 - toxic if holdout_fold(n, 5) == 0 else toxic) for n, toxic in labels
    ]
    make_df(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, corrupted_labels, LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    scored_rows = toxicity_scores(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.held_out, r.predicted) for r in scored_rows} == {
        n: (holdout_fold(n, 5) == 0, toxic) for n, toxic in labels
    }


def test_fit_on_empty_input_returns_seed_model(spark):
    model = ToxicityModel.fit(make_df(spark, []), make_df(spark, [], LABELS))
    assert model == ToxicityModel() and model.score(make_df(spark, [])).isEmpty()


def test_held_out_accuracy_on_sample_data(spark, larger_sample_dir):
    labels_df = spark.read.parquet(f"{larger_sample_dir}/labels.parquet")
    predictions_df = (
        toxicity_scores(spark, larger_sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert predictions_df.selectExpr("avg(int(predicted = toxic))").first()[0] > 0.92
