"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from tarmac.functions.numbers import (
    is_missing_text,
    is_readable_number,
    lenient_float,
    lenient_int,
    lenient_number,
)

__all__ = [
    "is_missing_text",
    "is_readable_number",
    "lenient_float",
    "lenient_int",
    "lenient_number",
]
