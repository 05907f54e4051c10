"""Writes minimal ONNX models directly as protocol buffers, so adapters can be tested without downloading weights."""

import numpy as np

FLOAT, INT64 = 1, 7


def _encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_field(field_number, value):
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    value = value.encode() if isinstance(value, str) else value
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value


def _fields(field_number, values):
    return b"".join(_encode_field(field_number, value) for value in values)


def make_node(op_type, inputs, output, **int_attributes):
    attributes = [
        _encode_field(1, name) + _encode_field(3, value) + _encode_field(20, 2)
        for name, value in int_attributes.items()
    ]
    return (
        _fields(1, inputs)
        + _encode_field(2, output)
        + _encode_field(4, op_type)
        + _fields(5, attributes)
    )


def _make_tensor(name, values):
    values = np.asarray(values)
    elem_type, dtype = (INT64, "<i8") if values.dtype.kind == "i" else (FLOAT, "<f4")
    return (
        _fields(1, values.shape)
        + _encode_field(2, elem_type)
        + _encode_field(8, name)
        + _encode_field(9, values.astype(dtype).tobytes())
    )


def _make_value_info(name, elem_type):
    return _encode_field(1, name) + _encode_field(
        2, _encode_field(1, _encode_field(1, elem_type))
    )


def write_model(path, nodes, inputs, outputs, **constants):
    """Write an ONNX model to ``path``. ``inputs`` maps names to element types; all ``outputs`` are floats."""
    graph = (
        _fields(1, nodes)
        + _encode_field(2, "test")
        + _fields(5, (_make_tensor(name, values) for name, values in constants.items()))
        + _fields(
            11,
            (_make_value_info(name, elem_type) for name, elem_type in inputs.items()),
        )
        + _fields(12, (_make_value_info(name, FLOAT) for name in outputs))
    )
    path.write_bytes(
        _encode_field(1, 8)
        + _encode_field(7, graph)
        + _encode_field(8, _encode_field(2, 18))
    )
    return str(path)
