"""Column expressions shared by the operators.

All of them are built from Spark's own SQL functions, so they run inside
whole-stage code generation and work the same in batch and streaming plans.
"""

from logweave.functions.text import (
    decode_utf8, glob_to_regex, is_blank, is_integer_text, split_fields, to_long_strict,
)
from logweave.functions.applog import (
    epoch_ms_day, log_field_count, log_fields, log_payload, log_prefix, payload_is_valid,
)
from logweave.functions.times import stamp_day, stamp_epoch_ms
from logweave.functions.sketch import approx_distinct

__all__ = [
    "decode_utf8", "glob_to_regex", "is_blank", "is_integer_text", "split_fields",
    "to_long_strict", "epoch_ms_day", "log_field_count", "log_fields", "log_payload", "log_prefix",
    "payload_is_valid", "stamp_day", "stamp_epoch_ms", "approx_distinct",
]
