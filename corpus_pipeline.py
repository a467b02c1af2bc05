"""Build a training mix: language ID, deduplication, decontamination, redaction and source mixing.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
preserve their input columns, regardless of name. Documents are keyed by both ID and text, so rows
with null or duplicate IDs are each evaluated on their own text. Empty input produces empty output.
As a side effect, the stages lower the session's Arrow batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size, struct, xxhash64

from pleamar.llm import decontamination, mixing, simhash
from pleamar.llm.frames import broadcast_if_small
from pleamar.llm.language_id import fit_identifier
from pleamar.llm.queries import read_table, repeating_weights
from pleamar.llm.secret_scan import SecretLedger, redact
from pleamar.scratch import MaterializedBatch, materialize, scratch_folder

_DOC_ID_BYTES = 96


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a language identifier trained on the corpus's own labels.

    Texts that are null or contain no letters are rejected. A null ``lang`` only excludes a document
    from training. A corpus with no labels has no known languages, so the result is empty.
    """
    _use_small_batches(spark)
    return docs.filter(~fit_identifier(docs).identify(col("text"))["rejected"])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each group of near duplicates."""
    _use_small_batches(spark)
    wrapped = _wrap_documents(docs)
    components = simhash.find_near_duplicates(
        wrapped, shingle_words=3, pivots=simhash.Pivots(2)
    )
    is_canonical = (col("doc_id") == col("component_id")).alias("stays")
    duplicates = (
        components.groupBy("doc_id", is_canonical)
        .count()
        .filter("NOT stays OR count > 1")
    )
    duplicates = broadcast_if_small(
        materialize(duplicates, "duplicates"), _DOC_ID_BYTES
    )
    unique_docs = wrapped.join(duplicates, "doc_id", "left_anti")
    canonical_docs = wrapped.join(duplicates.filter("stays"), "doc_id", "left_semi")
    return unique_docs.union(canonical_docs.dropDuplicates(["doc_id"])).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Null texts are kept."""
    _use_small_batches(spark)
    wrapped = _wrap_documents(docs)
    leaks = decontamination.find_leaks_by_text_hash(
        wrapped, read_table(spark, sf_dir, "benchmark")
    )
    contaminated_ids = broadcast_if_small(
        materialize(leaks.select("doc_id").distinct(), "leaks"), _DOC_ID_BYTES
    )
    return wrapped.join(contaminated_ids, "doc_id", "left_anti").select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` where the text changed. No rows are dropped."""
    _use_small_batches(spark)
    wrapped = _wrap_documents(docs)
    scanned = SecretLedger(scratch_folder(spark, "secret-ledger")).scan(
        wrapped, ["doc_id"]
    )
    findings = (
        scanned.filter("size(findings) > 0").select("doc_id", "findings").distinct()
    )
    findings = materialize(findings, "secrets").rows
    n_findings = findings.agg(F.sum(size("findings"))).first()[0] or 0
    joined = wrapped.join(
        broadcast_if_small(MaterializedBatch(findings, n_findings), 2 * _DOC_ID_BYTES),
        "doc_id",
        "left",
    )
    redacted = joined.withColumn("text", redact(col("row.text"), col("findings")))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", expr("IF(findings IS NULL, row.n_chars, length(text))")
        )
    return redacted.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row per document chunk, with its ``taken`` words as ``text``.

    ``shard``, ``slot`` and ``position`` define the read order. Documents without words produce no
    chunks, and duplicate rows each produce their own. Extra input columns are dropped.
    """
    doc_key = struct("doc_id", "lang", xxhash64("text").alias("wording"))
    wrapped = docs.select(doc_key.alias("doc_id"), "text", "source")
    mix = mixing.plan_mix(wrapped, repeating_weights, mixing.word_count(col("text")))
    return mixing.with_texts(mix, wrapped).selectExpr(
        *(
            "doc_id.doc_id",
            "text",
            "doc_id.lang",
            "source",
            "bigint(length(text)) AS n_chars",
        ),
        *("shard", "slot", "position", "epoch", "start", "end - start AS taken"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name).rows
    return docs


def _use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batch size: executors keep several off-heap copies of a batch across stages."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select a composite ``doc_id`` and ``text``, nesting the ``row`` to avoid name collisions."""
    is_null = col("doc_id").isNull().alias("is_null")
    doc_key = struct(is_null, "doc_id", xxhash64("text").alias("wording"))
    return docs.select(doc_key.alias("doc_id"), "text", struct("*").alias("row"))
