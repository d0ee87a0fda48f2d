"""Column expressions shared by the operators."""

from roadlens.functions.columns import (
    argmax_first,
    clip,
    decide_binary,
    file_id_from_path,
    finite_or_null,
    nan_to_null,
    one_hot,
    wrap_degrees,
)

__all__ = [
    "argmax_first",
    "clip",
    "decide_binary",
    "file_id_from_path",
    "finite_or_null",
    "nan_to_null",
    "one_hot",
    "wrap_degrees",
]
