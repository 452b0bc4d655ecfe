"""Harmonic bin packing of tokenised documents into training sequences, based on Lee and Lee (1985).

A piece whose length is in (capacity / (k + 1), capacity / k] belongs to size class k, and a sequence of that class
holds exactly k pieces. No search for a fitting sequence is needed, so partitions pack independently with no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storepulse.functions.nulls import null_to_empty
from storepulse.llm.blocks import RaggedArray, WordCache, iter_block_slices, split_words
from storepulse.llm.vocabularies import (
    encode_texts,
    load_tokenizer,
    read_vocabulary,
    make_word_encoder,
)

_PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, row_id long"
_ID_BYTES = 4
_PIECES_PER_BATCH = 2048
# Row and sequence ids use this many low bits for a counter and the high bits for the partition id.
_COUNT_BITS = 33


class Piece(NamedTuple):
    """A contiguous slice of one input row's token ``ids``, beginning at token offset ``start``."""

    doc_id: int | None
    row_id: int
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, begin: int, end: int) -> Piece:
        return Piece(
            *self[:3], self.start + begin, self.ids[begin * _ID_BYTES : end * _ID_BYTES]
        )


@dataclass(frozen=True)
class HarmonicPackingConfig:
    """Settings for packing pieces into sequences.

    ``slack`` is the maximum fraction of a slot that a piece may leave as padding. A piece that would leave more is
    split at the slot size of the next class, and the remainder is packed separately; a slack of 0.5 disables this.
    Pieces too short for the first ``classes`` size classes are concatenated instead, as are the pieces of sequences
    still open at the end of the input.
    """

    capacity: int = 2048
    classes: int = 12
    slack: float = 0.05

    def __post_init__(self) -> None:
        if not 1 <= self.classes <= self.capacity:
            raise ValueError("the number of classes must be between 1 and the capacity")

    def fill(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Yield each sequence as soon as it is complete, keeping at most one open sequence per size class."""
        open_sequences: dict[int, list[Piece]] = defaultdict(list)
        buffer: list[Piece] = []
        remaining = self.capacity

        def append_to_buffer(piece: Piece) -> Iterator[list[Piece]]:
            nonlocal buffer, remaining
            if piece.length >= remaining:
                yield [*buffer, piece.part(0, remaining)]
                buffer, remaining, piece = (
                    [],
                    self.capacity,
                    piece.part(remaining, piece.length),
                )
            if piece.length:
                buffer.append(piece)
                remaining -= piece.length

        for piece in chain.from_iterable(map(self.cut, documents)):
            size_class = self.capacity // piece.length
            if size_class > self.classes:
                yield from append_to_buffer(piece)
                continue
            open_sequences[size_class].append(piece)
            if len(open_sequences[size_class]) == size_class:
                yield open_sequences.pop(size_class)
        for piece in chain.from_iterable(open_sequences.values()):
            yield from append_to_buffer(piece)
        if buffer:
            yield buffer

    def cut(self, document: Piece) -> Iterator[Piece]:
        """Split a document into pieces that each fill a slot of their size class to within ``slack``."""
        offset = 0
        while offset < document.length:
            length = min(document.length - offset, self.capacity)
            size_class = self.capacity // length
            if size_class <= self.classes and length < (1 - self.slack) * (
                self.capacity // size_class
            ):
                length = self.capacity // (size_class + 1)
            yield document.part(offset, offset + length)
            offset += length


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    config: HarmonicPackingConfig = HarmonicPackingConfig(),
    by_word: bool = False,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece with its ``ids`` encoded as little-endian uint32.

    Each document is encoded with the ``tokenizers`` file ``vocabulary`` and terminated with ``end_id``; a null or
    empty text yields only that id. ``start`` and ``doc_tokens`` locate the piece in its document, ``sequence_id`` and
    ``offset`` in its sequence. Duplicate rows are packed separately and distinguished by ``row_id``. Row and sequence
    ids are unique but not consecutive. A partition's sequences depend only on its own rows, so task retries are safe.

    Set ``by_word`` for a vocabulary that discards whitespace. Each distinct word is then tokenised once per task.
    """
    vocabulary_bytes = read_vocabulary(vocabulary)
    schema = StructType.fromDDL(_PIECES_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    if (
        by_word
        and load_tokenizer(vocabulary_bytes)
        .encode(" \t\n\v\f\r", add_special_tokens=False)
        .ids
    ):
        raise ValueError(
            "this vocabulary has tokens for white space, so it cannot be applied word by word"
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << _COUNT_BITS
        documents = _tokenize_batches(
            batches, _make_encoder(vocabulary_bytes, by_word), end_id, count(first_id)
        )
        rows = (
            (
                piece.doc_id,
                piece.start,
                piece.length,
                piece.ids,
                piece.doc_tokens,
                sequence_id,
                offset,
                piece.row_id,
            )
            for sequence_id, pieces in enumerate(config.fill(documents), first_id)
            for piece, offset in zip(
                pieces, accumulate((piece.length for piece in pieces), initial=0)
            )
        )
        while batch := list(islice(rows, _PIECES_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch)), arrow_schema)

    return docs.select(
        "doc_id", F.make_valid_utf8(null_to_empty("text")).alias("text")
    ).mapInArrow(pack_partition, schema)


def assemble_sequences(
    pieces: DataFrame, capacity: int = HarmonicPackingConfig.capacity, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``n_tokens``, ``piece_offsets`` and ``ids`` concatenated in order.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", F.hex("ids").alias("digits")))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    padding = F.repeat(
        F.lit(pad_id.to_bytes(_ID_BYTES, "little").hex()), pad_length.cast("int")
    )
    ids = F.unhex(F.concat(F.array_join("pieces.digits", ""), padding))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        ids.alias("ids"),
    )


def _make_encoder(
    vocabulary: bytes, by_word: bool
) -> Callable[[pa.Array], RaggedArray]:
    if not by_word:
        tokenizer = load_tokenizer(vocabulary)
        return lambda texts: RaggedArray.of(encode_texts(tokenizer, texts.to_pylist()))
    word_cache = WordCache(make_word_encoder(vocabulary))

    def encode_by_word(texts: pa.Array) -> RaggedArray:
        words = split_words(texts)
        return words.expand(word_cache(words.distinct))

    return encode_by_word


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
    encode: Callable[[pa.Array], RaggedArray],
    end_id: int,
    row_ids: Iterator[int],
) -> Iterator[Piece]:
    for block in (
        batch[block_slice]
        for batch in batches
        for block_slice in iter_block_slices(batch["text"])
    ):
        tokens = encode(block["text"])
        with_eos = RaggedArray(
            np.insert(tokens.values.astype("<u4"), tokens.offsets()[1:], end_id),
            tokens.lengths + 1,
        )
        for doc_id, ids in zip(block["doc_id"].to_pylist(), with_eos.lists()):
            yield Piece(doc_id, next(row_ids), len(ids), 0, ids.tobytes())
