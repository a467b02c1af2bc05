"""Corpus-wide n-gram counts, looked up for every position of every document.

One row per n-gram would shuffle many times the size of the corpus, so documents are stored once as
blocks of dictionary-encoded tokens. Each block sends its distinct n-grams, pre-aggregated and
packed, to the shards that own their hash ranges. Each shard sums the counts and responds to every
block in the key order of its request. An n-gram is therefore sent once per block regardless of its
frequency, and no count table is broadcast. N-grams are identified by 64-bit hashes.

The numbers of blocks and shards both grow with the corpus. To avoid many small messages, the
fan-out of each requester (``asker``) is capped at about a thousand shards. Beyond that, requests go
through relays, each of which merges many requests for one hash range and forwards them to its
subranges.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, monotonically_increasing_id
from pyspark.sql.types import ArrayType, StructType

from pleamar.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    pack,
    segment_sums,
    rebatch_by_text_bytes,
    unpack,
)
from pleamar.llm.characters import HASH_MULTIPLIER, mix64
from pleamar.llm.frames import sanitize_text
from pleamar.scratch import scratch_folder

# Corpus splits (``part``). Training documents are KEPT or DELETED; UNSEEN ones are only scored.
KEPT, DELETED, UNSEEN = range(3)

BLOCK_BYTES = 8 << 20
SHARD_TOKENS = 1_500_000
FAN_OUT_BITS = 10

_BLOCKS_SCHEMA = (
    "part int, n_tokens long, lengths binary, vocabulary binary, codes binary"
)
_REQUESTS_SCHEMA = "shard long, asker long, part int, key_steps binary, counts binary"
_RESPONSES_SCHEMA = (
    "asker long, shard long, n_types long, counts binary, kept_counts binary"
)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class TokenBlocks:
    """A tokenised corpus in scratch storage. Each block holds whole documents from one split.

    Text is split on ASCII whitespace with A-Z lowercased, and an end token is appended to each
    document. ``n_tokens`` holds the token count per split.
    """

    def __init__(self, docs: DataFrame, part: Column):
        self._spark = docs.sparkSession
        self._path = scratch_folder(self._spark, "token-blocks").path
        doc_ids_type = ArrayType(docs.schema["doc_id"].dataType)
        blocks = docs.select("doc_id", sanitize_text(), part.alias("part")).mapInArrow(
            partial(_build_blocks, block_bytes=BLOCK_BYTES),
            StructType.fromDDL(_BLOCKS_SCHEMA).add("doc_ids", doc_ids_type),
        )
        blocks.withColumn("block", monotonically_increasing_id()).write.parquet(
            self._path
        )
        self.rows = self._spark.read.parquet(self._path)
        self.n_tokens = Counter(
            dict(self.rows.groupBy("part").sum("n_tokens").collect())
        )

    def count_ngrams(self, max_order: int) -> DataFrame:
        """Count n-grams and return the stored responses per ``order``, ``block`` and ``shard``.

        Summing ``n_types`` for an order gives its number of distinct training n-grams.
        """
        orders = range(1, max_order + 1)
        responses = [
            self._count(order).withColumn("order", lit(order)) for order in orders
        ]
        return reduce(DataFrame.union, responses)

    def _count(self, order: int) -> DataFrame:
        blocks = _create_shuffle_cleanup_session(self._spark).read.parquet(self._path)
        # Number of leading hash bits used as the shard key at each relay level and the final level.
        n_bits = max((self.n_tokens.total() // SHARD_TOKENS).bit_length(), 1)
        n_levels = math.ceil(n_bits / FAN_OUT_BITS)
        prefix_lengths = [
            n_bits * level // n_levels for level in range(1, n_levels + 1)
        ]
        emit_requests = partial(
            _emit_count_requests, order=order, prefix=prefix_lengths[0]
        )
        path = scratch_folder(self._spark, "ngram-counts").path
        _resolve_count_requests(
            blocks.drop("doc_ids").mapInArrow(emit_requests, _REQUESTS_SCHEMA),
            prefix_lengths,
        ).write.parquet(path)
        responses = self._spark.read.schema(_RESPONSES_SCHEMA).parquet(path)
        return responses.withColumnRenamed("asker", "block")


class Block:
    """One row of ``TokenBlocks``, unpacked inside a task."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        lengths, vocabulary, codes = (
            unpack(row[name][0].as_py()) for name in ("lengths", "vocabulary", "codes")
        )
        self.lengths = lengths.astype(np.int64)
        self.first_positions = lengths_to_offsets(self.lengths)[:-1]
        self._tokens = vocabulary[codes]

    def ngrams(self, order: int) -> np.ndarray:
        """Hash the n-gram ending at each position, padding the start of each document."""
        keys = self._tokens
        for _ in range(order - 1):
            keys = mix64(
                self.before(keys, 1) * np.uint64(HASH_MULTIPLIER) + self._tokens
            )
        return keys

    def before(self, values: np.ndarray, fill_value: float) -> np.ndarray:
        """Lag ``values`` by one position within each document, starting with ``fill_value``."""
        shifted = np.roll(values, 1)
        shifted[self.first_positions] = fill_value
        return shifted

    def counts(self, answers: pa.Table, order: int, column: str) -> np.ndarray:
        """Look up the corpus count of the n-gram ending at each position in this block's responses."""
        packed_counts = answers.filter(pc.field("order") == order).sort_by("shard")[
            column
        ]
        return _unpack_column(packed_counts)[
            np.unique(self.ngrams(order), return_inverse=True)[1]
        ]


def _create_shuffle_cleanup_session(spark: SparkSession) -> SparkSession:
    """Clone the session with per-query shuffle cleanup, so shuffle files do not accumulate."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    return session


def _build_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffers = defaultdict(list)
    for chunk in rebatch_by_text_bytes(batches):
        for part in chunk["part"].unique().to_pylist():
            buffers[part].append(chunk.filter(pc.equal(chunk["part"], part)))
            if sum(docs.nbytes for docs in buffers[part]) >= block_bytes:
                yield _encode_block(pa.concat_batches(buffers.pop(part)))
    for chunks in buffers.values():
        yield _encode_block(pa.concat_batches(chunks))


def _encode_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(docs["text"]))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    n_words = segment_sums(is_word, tokens.value_lengths().to_numpy())
    encoded = tokens.flatten().dictionary_encode()
    # Code 0 is the end token. It is hashed as the empty string, which is never a word.
    codes = np.insert(encoded.indices.to_numpy()[is_word] + 1, np.cumsum(n_words), 0)
    words = [b"", *encoded.dictionary.cast(pa.binary()).to_pylist()]
    return pa.record_batch(
        {
            "part": docs["part"][:1],
            "n_tokens": [len(codes)],
            "lengths": [pack(n_words + 1)],
            "vocabulary": [
                pack(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64))
            ],
            "codes": [pack(codes)],
            "doc_ids": to_list_array(docs["doc_id"], [len(docs)]),
        }
    )


def _resolve_count_requests(
    requests: DataFrame, prefix_lengths: list[int]
) -> DataFrame:
    """Resolve requests sharded by the first hash prefix length, relaying through any others."""
    prefix_length, *remaining_lengths = prefix_lengths
    if not remaining_lengths:
        return requests.groupBy("shard").applyInArrow(
            _aggregate_counts, _RESPONSES_SCHEMA
        )
    n_salts = 1 << (remaining_lengths[-1] - prefix_length)
    relay_id = expr(
        f"(shard * {n_salts} + pmod(xxhash64(asker), {n_salts})) * 3 + part"
    )
    relay_requests = requests.withColumn("relay", relay_id)

    def forward_requests(asked: pa.Table) -> pa.Table:
        merged = _MergedRequests(asked)
        counts = np.bincount(merged.places, merged.counts)
        return _build_request_table(
            asked["relay"][0],
            asked["part"][0],
            merged.keys,
            counts,
            remaining_lengths[0],
        )

    responses = _resolve_count_requests(
        relay_requests.groupBy("relay").applyInArrow(
            forward_requests, _REQUESTS_SCHEMA
        ),
        remaining_lengths,
    )
    cogrouped = relay_requests.groupBy("relay").cogroup(responses.groupBy("asker"))
    return cogrouped.applyInArrow(_route_responses, _RESPONSES_SCHEMA)


class _MergedRequests:
    """Requests merged into distinct ``keys``. ``places`` maps each requested key to its index."""

    def __init__(self, asked: pa.Table):
        keys = [np.cumsum(unpack(deltas.as_py())) for deltas in asked["key_steps"]]
        self._asked = asked
        self._sizes = list(map(len, keys))
        self.keys, self.places = np.unique(np.concatenate(keys), return_inverse=True)
        self.counts = _unpack_column(asked["counts"])
        self.parts = np.repeat(asked["part"].to_numpy(), self._sizes)

    def answers(
        self, training_counts: np.ndarray, kept_counts: np.ndarray | None, n_types: int
    ) -> pa.Table:
        """Return the counts for each request's keys. Only the first response carries ``n_types``."""
        key_indices = np.split(self.places, np.cumsum(self._sizes)[:-1])
        deleted_mask = self._asked["part"].to_numpy() == DELETED
        packed_kept_counts = [
            pack(kept_counts[indices]) if is_deleted else None
            for indices, is_deleted in zip(key_indices, deleted_mask)
        ]
        return pa.table(
            {
                "asker": self._asked["asker"],
                "shard": self._asked["shard"],
                "n_types": np.pad([n_types], (0, len(key_indices) - 1)),
                "counts": [pack(training_counts[indices]) for indices in key_indices],
                "kept_counts": pa.array(packed_kept_counts, pa.binary()),
            }
        )


def _emit_count_requests(
    batches: Iterator[pa.RecordBatch], order: int, prefix: int
) -> Iterator[pa.RecordBatch]:
    for row in (
        batch[index : index + 1] for batch in batches for index in range(len(batch))
    ):
        keys, counts = np.unique(Block(row).ngrams(order), return_counts=True)
        yield from _build_request_table(
            row["block"][0], row["part"][0], keys, counts, prefix
        ).to_batches()


def _build_request_table(
    requester_id: pa.Scalar,
    part: pa.Scalar,
    keys: np.ndarray,
    counts: np.ndarray,
    prefix: int,
) -> pa.Table:
    shards, starts = np.unique(keys >> (64 - prefix), return_index=True)
    key_deltas = [
        np.diff(shard_keys, prepend=np.uint64(0))
        for shard_keys in np.split(keys, starts[1:])
    ]
    return pa.table(
        {
            "shard": shards.astype(np.int64),
            "asker": pa.repeat(requester_id, len(shards)),
            "part": pa.repeat(part, len(shards)),
            "key_steps": list(map(pack, key_deltas)),
            "counts": list(map(pack, np.split(counts, starts[1:]))),
        }
    )


def _aggregate_counts(asked: pa.Table) -> pa.Table:
    merged = _MergedRequests(asked)
    training_counts = np.bincount(
        merged.places, merged.counts * (merged.parts != UNSEEN)
    )
    kept_counts = np.bincount(merged.places, merged.counts * (merged.parts == KEPT))
    return merged.answers(
        training_counts, kept_counts, np.count_nonzero(training_counts)
    )


def _route_responses(asked: pa.Table, answers: pa.Table) -> pa.Table:
    answers = answers.sort_by("shard")
    kept_counts = (
        None
        if answers["kept_counts"].null_count
        else _unpack_column(answers["kept_counts"])
    )
    n_types = answers["n_types"].to_numpy().sum()
    return _MergedRequests(asked).answers(
        _unpack_column(answers["counts"]), kept_counts, n_types
    )


def _unpack_column(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([unpack(packed.as_py()) for packed in column]).astype(
        np.float64
    )
