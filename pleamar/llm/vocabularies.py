"""Adapters that return token character spans for tiktoken, Hugging Face and SentencePiece."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization pattern for byte-level BPE vocabularies, whose rank files do not include it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The regex engine stores a backtracking point per repetition and fails at one million. This
# equivalent pattern avoids the limit by matching long whitespace runs in chunks.
_CHUNKED_SPLIT_PATTERN = SPLIT_PATTERN.replace(
    r"\s+(?!\S)", r"(?:\s{4096})*\s{1,4096}(?!\S)"
)

SpanEncoder = Callable[[str], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a ``.tiktoken``, ``.json`` or ``.model`` file, serialized to executors."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, file: str, folder: str | None = None) -> Vocabulary:
        """Read a local file, resolving relative paths against ``folder`` or ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), file)
        if path.suffix not in _LOADERS:
            raise ValueError(f"{path.name} is none of {', '.join(_LOADERS)}")
        return cls(path.suffix, path.read_bytes())

    def span_encoder(self) -> SpanEncoder:
        """Return a function that maps text to token start and end offsets, in code points.

        Special tokens are neither added nor recognized. A token containing part of a multi-byte
        character spans the whole character.
        """
        return _LOADERS[self.suffix](self.content)


def _load_tiktoken_encoder(content: bytes) -> SpanEncoder:
    pairs = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=_CHUNKED_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
    token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
        sizes = token_bytes[encoding.encode_to_numpy(text, disallowed_special=())]
        ends = np.cumsum(sizes)
        if text.isascii():
            return ends - sizes, ends
        cumulative_chars = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return cumulative_chars[ends - sizes] - 1, cumulative_chars[ends - 1]

    return encode_spans


def _load_huggingface_encoder(content: bytes) -> SpanEncoder:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Disable post-processors: they add special tokens, and some trim whitespace from token spans.
    tokenizer.post_processor = None
    return lambda text: _offsets_to_spans(
        tokenizer.encode(text, add_special_tokens=False).offsets, text
    )


def _load_sentencepiece_encoder(content: bytes) -> SpanEncoder:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: _offsets_to_spans(
        model.encode(text, out_type="offset_mapping")["offsets"], text
    )


def _offsets_to_spans(
    offsets: list[tuple[int, int]], text: str
) -> tuple[np.ndarray, np.ndarray]:
    """Convert offsets to start and end arrays, extending zero-width tokens over the next character.

    For example, all but the last byte token of a multi-byte character have zero width.
    """
    starts, ends = np.array(offsets, np.int64).reshape(-1, 2).T
    starts = np.minimum(starts, len(text) - 1)
    return starts, np.maximum(ends, starts + 1)


_LOADERS = {
    ".tiktoken": _load_tiktoken_encoder,
    ".json": _load_huggingface_encoder,
    ".model": _load_sentencepiece_encoder,
}
