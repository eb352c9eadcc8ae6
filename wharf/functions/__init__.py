"""Column expressions used by the operators."""

from wharf.functions.crypto import decrypt_hex, encrypt_hex
from wharf.functions.render import (
    TIMESTAMP_FORMAT,
    id_text,
    parse_timestamp,
    render,
    timestamp_text,
)
from wharf.functions.text import (
    concat_label,
    newlines_prefixed,
    newlines_removed,
    newlines_to_space,
    replace_invalid_chars,
)

__all__ = [
    "TIMESTAMP_FORMAT",
    "concat_label",
    "decrypt_hex",
    "encrypt_hex",
    "id_text",
    "newlines_prefixed",
    "newlines_removed",
    "newlines_to_space",
    "parse_timestamp",
    "render",
    "replace_invalid_chars",
    "timestamp_text",
]
