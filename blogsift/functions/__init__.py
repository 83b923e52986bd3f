"""Column expressions built only from Spark's built-in functions."""

from blogsift.functions.hashing import java_hash, term_bucket
from blogsift.functions.sampling import keyed_split
from blogsift.functions.text import (
    field,
    is_kept,
    label_field,
    message_field,
    split_words,
    strip_brackets,
    tokenize_words,
)

__all__ = [
    "field",
    "is_kept",
    "java_hash",
    "keyed_split",
    "label_field",
    "message_field",
    "split_words",
    "strip_brackets",
    "term_bucket",
    "tokenize_words",
]
