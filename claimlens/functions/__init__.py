"""Column-level helpers shared by the layer builders."""

from claimlens.functions.numeric import decimal_text, finite, parse_count, parse_double, parse_quantity, rounded_count, safe_divide
from claimlens.functions.text import blank_to_null, decode, strip_spaces

__all__ = [
    "blank_to_null",
    "decimal_text",
    "decode",
    "finite",
    "parse_count",
    "parse_double",
    "parse_quantity",
    "rounded_count",
    "safe_divide",
    "strip_spaces",
]
