"""Sampled, lossless SentencePiece segmentations for subword regularisation (Kudo)."""

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64
from sentencepiece import SentencePieceProcessor

from tabclass.functions.columns import column
from tabclass.llm.batches import (
    as_bytes,
    value_lengths,
    apply_per_chunk,
    lengths_to_offsets,
)
from tabclass.llm.frames import with_struct_fields
from tabclass.llm.piece_lattice import build_lattice, sample_pieces

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()
# Low enough that byte fallback is only used when no piece covers a character.
_BYTE_LOG_WEIGHT = -1000.0
# The lattice takes about 40 bytes of memory per byte of text.
_CHUNK_BYTES = 2**19


@dataclass(frozen=True)
class PieceVocabulary:
    """A SentencePiece vocabulary with byte fallback.

    Attributes:
        spellings: UTF-8 bytes of each piece, indexed by piece id.
        log_probabilities: Log probability of each normal (non-special) piece, keyed by piece id.
        byte_ids: Ids of the 256 byte-fallback pieces.
        prefix: Dummy prefix that the model prepends to each text.
    """

    spellings: tuple[bytes, ...]
    log_probabilities: dict[int, float]
    byte_ids: tuple[int, ...]
    prefix: bytes = b" "

    @classmethod
    def load(cls, path: str | None = None) -> "PieceVocabulary":
        """Load a model with byte fallback, defaulting to `DEFAULT_MODEL` in `$TOKENIZER_DIR`.

        Unigram model scores are already log probabilities. BPE model scores are only ranks, so
        probabilities are derived from the piece order using Zipf's law.
        """
        model = SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        byte_ids = tuple(model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256))
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError("lossless encoding needs a model with byte fallback")
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        scores = np.array([model.get_score(piece_id) for piece_id in normal_ids])
        if (scores == scores.round()).all():
            weights = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(weights / weights.sum())

        spellings = {
            i: model.id_to_piece(i).replace(_SPACE_MARK, " ").encode()
            for i in normal_ids
        }
        spellings |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        spellings[model.unk_id()] = _REPLACEMENT_BYTES
        has_prefix = model.encode("a", out_type=str)[0].startswith(_SPACE_MARK)
        return cls(
            tuple(spellings.get(piece_id, b"") for piece_id in ids),
            dict(zip(normal_ids, scores.tolist(), strict=True)),
            byte_ids,
            b" " if has_prefix else b"",
        )


def encode_pieces(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    alpha: float = 0.5,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a sampled segmentation as `piece_ids` and a round-trip check as `lossless`.

    Segmentations are sampled in proportion to their probability raised to the power `alpha`, so 0
    samples uniformly. The result depends only on `seed`, the row id and the text, which makes it
    deterministic across retries and clusters. Pass the epoch as the seed. Null ids are treated
    like any other id.

    Texts are not normalised. Null text yields null `piece_ids`; empty text yields an empty array.
    """
    if alpha < 0:
        raise ValueError("expected alpha >= 0")
    spellings = vocabulary.spellings
    prefix = vocabulary.prefix
    log_weights = np.full(len(spellings), _BYTE_LOG_WEIGHT * max(alpha, 1))
    for piece_id, log_probability in vocabulary.log_probabilities.items():
        log_weights[piece_id] = alpha * log_probability
    piece_to_id = {
        spellings[i]: i for i in (*vocabulary.byte_ids, *vocabulary.log_probabilities)
    }
    # Safe to broadcast: the size of these tables depends only on the vocabulary.
    tables = build_lattice(piece_to_id, log_weights), _build_decoding_table(vocabulary)
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(tables)

    def encode(texts: pa.Array, seeds: pa.Array) -> tuple:
        lattice, table = broadcast_tables.value
        prefixed = [text and prefix + text for text in as_bytes(texts)]
        ids, offsets = sample_pieces(
            lattice, prefixed, seeds.to_numpy().view(np.uint64)
        )
        piece_ids = pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids, mask=texts.is_null()
        )
        pairs = zip(
            _decode_piece_ids(piece_ids, table, prefix), texts.to_pylist(), strict=True
        )
        return piece_ids, [decoded == original for decoded, original in pairs]

    inputs = column(text_column).cast("binary"), xxhash64(lit(seed), column(id_column))
    schema = "piece_ids array<int>, lossless boolean"
    return with_struct_fields(
        docs, apply_per_chunk(encode, schema, *inputs, max_size=_CHUNK_BYTES)
    )


def decode_pieces(
    df: DataFrame, vocabulary: PieceVocabulary, ids_column: str = "piece_ids"
) -> DataFrame:
    """Decode each array of piece ids into a `decoded` text column.

    Null arrays decode to null and control pieces to the empty string. Null ids, unknown ids and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """
    table = _build_decoding_table(vocabulary)
    prefix = vocabulary.prefix

    def decode(piece_ids: pa.Array) -> tuple:
        texts = _decode_piece_ids(piece_ids, table, prefix)
        return (
            [None if text is None else text.decode(errors="replace") for text in texts],
        )

    return with_struct_fields(
        df, apply_per_chunk(decode, "decoded string", column(ids_column))
    )


def _build_decoding_table(vocabulary: PieceVocabulary) -> pa.Array:
    return pa.array([*vocabulary.spellings, _REPLACEMENT_BYTES], pa.binary())


def _decode_piece_ids(
    piece_ids: pa.Array, table: pa.Array, prefix: bytes
) -> list[bytes | None]:
    ids = piece_ids.flatten().fill_null(-1).to_numpy()
    unknown_id = len(table) - 1
    pieces = table.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
    offsets = lengths_to_offsets(value_lengths(piece_ids)).astype(np.int32)
    texts = pc.binary_join(
        pa.ListArray.from_arrays(offsets, pieces, mask=piece_ids.is_null()), b""
    )
    return [text and text.removeprefix(prefix) for text in texts.to_pylist()]
