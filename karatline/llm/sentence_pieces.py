"""Batched SentencePiece encoding and decoding, without a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.llm.arrays import (
    list_array,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    struct_array,
)
from karatline.llm.corpus import (
    with_batch_columns,
    with_text_columns,
    read_documents,
    read_tokenizer_file,
)
from karatline.llm.piece_lattice import Lattice
from karatline.llm.piece_model import SPACE_MARK, PieceType, PieceModel
from karatline.llm.texts import PackedTexts

_UNKNOWN_TEXT = " ⁇ "
# Larger chunks have a lower proportion of distinct words to encode.
_CHUNK_BYTES = 8 << 20
_LATTICE_BYTES = 1 << 18
_DECODE_CHUNK_IDS = 1 << 19


def load_piece_model(path: str | None = None) -> PieceModel:
    """Read a model file of the submitting machine; by default `piece_bpe_32k.model` in `$TOKENIZER_DIR`."""
    return PieceModel.parse(read_tokenizer_file(path, "piece_bpe_32k.model"))


class _Encoder:
    def __init__(self, model: PieceModel) -> None:
        self._lattice = Lattice(model)
        self._adds_space = model.adds_space
        self._unknown = model.unknown_id
        self._byte_ids = model.ids_of(PieceType.BYTE)

    def __call__(self, batch: pa.Array) -> pa.ListArray:
        """Encode each distinct word once, with its leading spaces, since no piece extends from a word into a space."""
        normalized = pc.replace_substring(
            batch.cast(pa.string()).fill_null(""), SPACE_MARK, " "
        )
        if self._adds_space:
            normalized = pc.binary_join_element_wise(
                pc.if_else(pc.equal(normalized, ""), "", " "), normalized, ""
            )
        texts = PackedTexts.of(normalized)
        is_space = texts.data == ord(" ")
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[texts.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = (
            PackedTexts(texts.data, word_offsets)
            .to_arrow()
            .view(pa.large_string())
            .dictionary_encode()
        )
        chunks = chunk_slices(
            np.asarray(pc.binary_length(words.dictionary)), _LATTICE_BYTES
        )
        encoded_dictionary = pa.chunked_array(
            [self._cut(words.dictionary[chunk]) for chunk in chunks],
            pa.list_(pa.int32()),
        )
        ids_by_word = encoded_dictionary.combine_chunks().take(words.indices)
        return list_array(
            np.asarray(ids_by_word.offsets)[
                np.searchsorted(word_offsets, texts.offsets)
            ],
            ids_by_word.values,
        )

    def _cut(self, words: pa.Array) -> pa.ListArray:
        data = PackedTexts.of(words).data
        word_ends = np.cumsum(pc.utf8_length(words))
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        chars = np.insert(code_points + 1, word_ends, 0)
        starts, ids = self._lattice.best_path(chars)
        is_separator = chars[starts] == 0
        counts = (~is_separator).astype(np.int64)
        unknown_indices = np.flatnonzero((ids == self._unknown) & ~is_separator)
        if len(self._byte_ids):
            # Byte fallback: encode out-of-vocabulary characters as their UTF-8 bytes.
            char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
            char_indices = (
                starts[unknown_indices] - np.cumsum(is_separator)[unknown_indices]
            )
            counts[unknown_indices] = byte_lengths = np.diff(char_offsets)[char_indices]
            ids = np.repeat(ids, counts)
            ids[ids == self._unknown] = self._byte_ids[
                data[concat_ranges(char_offsets[char_indices], byte_lengths)]
            ]
        else:
            counts[unknown_indices[1:][np.diff(unknown_indices) == 1]] = 0
            ids = np.repeat(ids, counts)
        return list_array(
            np.append(0, np.cumsum(counts)[is_separator]), ids.astype(np.int32)
        )


class _Decoder:
    def __init__(self, model: PieceModel) -> None:
        special_texts = {PieceType.CONTROL: "", PieceType.UNKNOWN: _UNKNOWN_TEXT}
        piece_bytes = [
            special_texts.get(piece_type, piece).encode()
            for piece, piece_type in zip(model.pieces, model.kinds.tolist())
        ]
        for byte, piece_id in enumerate(model.ids_of(PieceType.BYTE)):
            piece_bytes[piece_id] = bytes([byte])
        self._spellings = pa.array(piece_bytes, pa.binary())
        self._unknown = model.unknown_id
        self._is_control = model.kinds == PieceType.CONTROL
        self._has_added_space = np.array(
            [model.adds_space and piece.startswith(" ") for piece in model.pieces]
        )

    def __call__(self, sequences: pa.ListArray) -> pa.Array:
        lengths = np.asarray(sequences.value_lengths().fill_null(0))
        chunks = chunk_slices(lengths, _DECODE_CHUNK_IDS)
        return pa.array(
            [
                text
                for chunk in chunks
                for text in self._texts(sequences[chunk], lengths[chunk])
            ],
            pa.string(),
        )

    def _texts(self, sequences: pa.ListArray, lengths: np.ndarray) -> list[str]:
        ids = np.asarray(sequences.flatten().fill_null(-1))
        offsets = lengths_to_offsets(lengths)
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown)
        pieces = PackedTexts.of(self._spellings.take(ids))
        non_control_indices = np.append(
            np.flatnonzero(~self._is_control[ids]), len(ids)
        )
        first_indices = non_control_indices[
            np.searchsorted(non_control_indices, offsets[:-1])
        ]
        has_dummy_prefix = (first_indices < offsets[1:]) & self._has_added_space[
            np.append(ids, self._unknown)[first_indices]
        ]
        content = pieces.data.tobytes()
        starts = pieces.offsets[offsets[:-1]]
        ends = pieces.offsets[offsets[1:]]
        return [
            content[start:end].decode(errors="replace")
            for start, end in zip(starts + has_dummy_prefix, ends)
        ]


def encode_pieces(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Add each text's piece `ids`, their count `n_tokens`, and a `lossless` round-trip flag.

    The ids match those of the SentencePiece library, without BOS or EOS tokens. A null or empty
    text has no ids. Decoding is lossy only for a literal "▁", which becomes a space, and for
    out-of-vocabulary characters if the model has no byte pieces.
    """
    encode, decode = _Encoder(model), _Decoder(model)

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        ids = encode(texts)
        return struct_array(
            ids=ids,
            n_tokens=ids.value_lengths(),
            lossless=pc.equal(decode(ids), texts.fill_null("")),
        )

    return with_text_columns(
        documents,
        encode_batch,
        "ids array<int>, n_tokens bigint, lossless boolean",
        _CHUNK_BYTES,
    )


def decode_pieces(sequences: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the `ids` column and add the result as `text`.

    An empty or null array decodes to an empty string. Control pieces are skipped, a null or
    out-of-range id decodes to " ⁇ ", and invalid UTF-8 bytes become the replacement character.
    """
    decode = _Decoder(model)

    def decode_batches(batches: Iterator[pa.ListArray]) -> Iterator[pa.StructArray]:
        return (struct_array(text=decode(batch)) for batch in batches)

    return with_batch_columns(sequences, F.col("ids"), decode_batches, "text string")


def query_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's piece ids and whether they decode back to the original text."""
    encoded_df = encode_pieces(read_documents(spark, folder), load_piece_model())
    return encoded_df.select("doc_id", "n_tokens", "lossless", "ids")
