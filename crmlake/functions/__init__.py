"""Column expressions used across the warehouse: parsing, casting and keys."""

from crmlake.functions.timestamps import parse_timestamp, strict_timestamp
from crmlake.functions.values import (
    json_array_elements,
    json_member,
    strict_int,
    strict_long,
    surrogate_key,
    text_flag,
)

__all__ = [
    "json_array_elements",
    "json_member",
    "parse_timestamp",
    "strict_int",
    "strict_long",
    "strict_timestamp",
    "surrogate_key",
    "text_flag",
]
