"""A stub ONNX sentence encoder that maps each token to a fixed embedding."""

from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

# ONNX TensorProto.DataType values.
_FLOAT, _INT64 = 1, 7


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Serialize (field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            data = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2) + _encode_varint(len(data)) + data
            )
    return encoded


def _encode_value_info(name: str, element_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
    )


def write_tiny_encoder(
    model_dir: Path, embeddings: Mapping[str, Sequence[float]]
) -> None:
    """Write tokenizer.json and model.onnx to `model_dir`.

    The first token in `embeddings` also serves as the unknown and padding token.
    """
    tokenizer = Tokenizer(
        models.WordLevel(
            {token: token_id for token_id, token in enumerate(embeddings)},
            next(iter(embeddings)),
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.enable_truncation(2)
    tokenizer.save(str(model_dir / "tokenizer.json"))

    embedding_matrix = np.array(list(embeddings.values()), np.float32)
    weights = _encode_message(
        *((1, dim) for dim in embedding_matrix.shape),
        (2, _FLOAT),
        (8, "table"),
        (9, embedding_matrix.tobytes())
    )
    gather_node = _encode_message(
        (1, "table"), (1, "input_ids"), (2, "tokens"), (4, "Gather")
    )
    io_fields = (11, _encode_value_info("input_ids", _INT64)), (
        12,
        _encode_value_info("tokens", _FLOAT),
    )
    graph = _encode_message((1, gather_node), (2, "tiny"), (5, weights), *io_fields)
    (model_dir / "model.onnx").write_bytes(
        _encode_message((1, 8), (8, _encode_message((2, 13))), (7, graph))
    )
