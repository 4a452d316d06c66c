"""Exact token counts for documents of any length, using overlapping chunks.

A tokenizer needs about 100 bytes of memory per character, so large documents are encoded in overlapping chunks.
Tokens near a chunk's edges may be wrong, so two chunks are spliced only at an offset in their overlap that

- is a pre-tokenizer boundary in any context, so that neither side's tokens depend on the other side,
- is further from both edges than the length of the longest special token, and
- starts the same token in both encodings.

If no such offset exists, the overlap is doubled until one is found or the first chunk reaches the end of the document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.llm.batches import apply_text_udf
from hearthline.llm.encoders import Encoder, TokenizerFile


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size and initial overlap, in characters. These settings never affect the resulting token ids."""

    chunk_chars: int = 32_768
    overlap_chars: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.overlap_chars < self.chunk_chars:
            raise ValueError("the overlap must be positive and shorter than a chunk")


@dataclass(frozen=True)
class _Chunk:
    start: int
    end: int
    ids: np.ndarray
    token_starts: np.ndarray

    def token_at(self, offset: int) -> int | None:
        index = int(np.searchsorted(self.token_starts, offset))
        return (
            index
            if index < len(self.ids) and self.token_starts[index] == offset
            else None
        )


def count_tokens(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Add or replace ``n_bytes`` (UTF-8) and ``n_tokens``, computed from the ``text`` column.

    No special tokens are added, and null text is treated as empty. Preserves all rows and requires no shuffle.
    """

    def make_token_counter():
        encoder = tokenizer.encoder()
        return lambda texts: pa.array(
            [
                sum(map(len, encode_in_chunks(encoder, text, chunking)))
                for text in texts.to_pylist()
            ],
            pa.int64(),
        )

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return documents.withColumns(
        {
            "n_bytes": n_bytes,
            "n_tokens": apply_text_udf(make_token_counter, "long", "text"),
        }
    )


def encode_in_chunks(
    encoder: Encoder, text: str, chunking: ChunkingConfig = ChunkingConfig()
) -> Iterator[np.ndarray]:
    """Yield arrays of token ids whose concatenation equals ``encoder.ids(text)``."""
    if len(text) <= chunking.chunk_chars:
        yield encoder.ids(text)
        return

    def encode_chunk(start: int, end: int) -> _Chunk:
        ids, token_starts = encoder.ids_and_starts(text[start:end])
        return _Chunk(start, min(end, len(text)), ids, token_starts + start)

    left = encode_chunk(0, chunking.chunk_chars)
    last_boundary = 0
    first_token = 0
    overlap = chunking.overlap_chars
    while left.end < len(text):
        right = encode_chunk(
            max(left.end - overlap, last_boundary),
            left.end + chunking.chunk_chars - chunking.overlap_chars,
        )
        boundary = _find_common_boundary(encoder, text, left, right)
        if boundary is None:
            left = encode_chunk(left.start, left.end + overlap)
            overlap = 2 * overlap
        else:
            yield left.ids[first_token : left.token_at(boundary)]
            left = right
            last_boundary = boundary
            first_token = right.token_at(boundary)
            overlap = chunking.overlap_chars
    yield left.ids[first_token:]


def _find_common_boundary(
    encoder: Encoder, text: str, left: _Chunk, right: _Chunk
) -> int | None:
    margin = encoder.longest_special + 1
    for boundary in encoder.stable_boundary.finditer(
        text, right.start + margin, max(left.end - margin, 0)
    ):
        left_index = left.token_at(boundary.start())
        right_index = right.token_at(boundary.start())
        if (
            left_index is not None
            and right_index is not None
            and left.ids[left_index] == right.ids[right_index]
        ):
            return boundary.start()
    return None
