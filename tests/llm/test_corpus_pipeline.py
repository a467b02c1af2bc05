"""Per-stage and end-to-end tests for the corpus pipeline. The password is a dummy value."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import DOCUMENTS, make_df, edge_case_rows, generate_text

BENCHMARK_ITEM = generate_text("benchmark", 30)
TEXT_WITH_SECRET = f"{generate_text('secret', 200)} password=swordfish99 ka"
CLEAN_DOCS = [(n, generate_text(n, 150)) for n in range(60)]
BAD_DOCS = [
    (100, "это совсем другой язык " * 20),
    (101, CLEAN_DOCS[0][1].upper()),
    (102, f"{generate_text('leak', 80)} {BENCHMARK_ITEM}"),
    (None, f"{BENCHMARK_ITEM} {generate_text('anonymous leak', 80)}"),
    (103, TEXT_WITH_SECRET),
]
ROWS = CLEAN_DOCS + BAD_DOCS + edge_case_rows()


def documents(spark, rows):
    def add_metadata(doc_id, text):
        is_clean = doc_id is not None and doc_id < 100
        source = f"source{doc_id % 2}" if is_clean else None
        return (
            doc_id,
            text,
            "aa" if is_clean else None,
            source,
            text and len(text) or None,
        )

    return make_df(spark, [add_metadata(*row) for row in rows], DOCUMENTS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, ROWS).write.parquet(f"{path}/documents.parquet")
    items = make_df(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string")
    items.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("language_id", [100, 901, 902, 903, 905]),
        ("simhash_near_dedup", [101, 902, 903, 907, 908]),
        ("benchmark_decontamination", [102, None]),
    ],
)
def test_filter_stage_drops_only_expected_documents(spark, folder, stage, dropped):
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter(
        "NOT doc_id <=> 904"
    )
    filtered = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    before = Counter(docs.collect())
    after = Counter(filtered.collect())
    assert filtered.dtypes == docs.dtypes and after <= before
    assert Counter(row.doc_id for row in (before - after).elements()) == Counter(
        dropped
    )


def test_redaction_changes_only_the_text_with_a_secret(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    redacted = corpus_pipeline.redact_secrets(spark, docs, folder)
    rows = redacted.collect()
    (changed,) = (Counter(rows) - Counter(docs.collect())).elements()
    assert redacted.dtypes == docs.dtypes and len(rows) == len(ROWS)
    assert changed.text == TEXT_WITH_SECRET.replace("swordfish99", "[REDACTED]")
    assert changed.n_chars == len(changed.text)


def test_pipeline_outputs_only_documents_that_pass_every_stage(spark, folder):
    segments = corpus_pipeline.run(spark, folder).collect()
    texts = dict(ROWS) | {103: TEXT_WITH_SECRET.replace("swordfish99", "[REDACTED]")}
    ids = {segment.doc_id for segment in segments}
    assert ids >= set(range(60)) and not ids & {100, 101, 102, 901, 902, 903, 908}
    words = {doc_id: texts[doc_id].split() for doc_id in ids}
    for segment in segments:
        assert (
            segment.text.split()
            == words[segment.doc_id][segment.start : segment.start + segment.taken]
        )


def test_every_stage_handles_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), folder).isEmpty()
