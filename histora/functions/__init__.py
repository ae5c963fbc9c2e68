"""Column expressions and small DataFrame helpers shared by the operators."""

from histora.functions.fingerprint import row_hash, row_hash32, version_id, upper_full
from histora.functions.numbering import dense_number, max_key
from histora.functions.timestamps import SENTINEL, inclusive_end, ts_lit

__all__ = [
    "row_hash",
    "row_hash32",
    "version_id",
    "upper_full",
    "dense_number",
    "max_key",
    "SENTINEL",
    "inclusive_end",
    "ts_lit",
]
