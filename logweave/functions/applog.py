"""Pieces of a raw app log line: ``<server_time>|<json payload>``.

Fields are cut at ``|`` the way the JVM's ``String.split`` does (trailing
empty fields dropped), but only the first two fields and whether a third
exists are ever needed, so they are found with string positions instead of
materializing the split of a possibly 64 KB line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.functions.text import is_blank, split_fields, to_long_strict
from logweave.functions.times import epoch_ms_to_timestamp, stamp_day

LOG_SEPARATOR = "|"



def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _only_separators(text: Column) -> Column:
    # Used only on rare branches: the trim scans the whole text.
    return F.rtrim(text, F.lit(LOG_SEPARATOR)) == F.lit("")


def _cuts(line: Column) -> tuple[Column, Column]:
    first = F.instr(line, LOG_SEPARATOR)
    second = F.call_function("locate", F.lit(LOG_SEPARATOR), line, first + 1)
    return first, second


def log_prefix(line: Column | str) -> Column:
    """Field 1 (the server time), or null when the line has no fields."""
    line = _as_col(line)
    first, _ = _cuts(line)
    return (F.when(first == 0, line)
            .when((first == 1) & _only_separators(line), F.lit(None).cast("string"))
            .otherwise(F.substring(line, F.lit(1), first - 1)))


def log_payload(line: Column | str) -> Column:
    """Field 2 (the JSON payload), or null when there are fewer than two fields.

    A ``|`` inside the JSON text cuts the payload short; such a line has
    more than two fields and is not valid.
    """
    line = _as_col(line)
    first, second = _cuts(line)
    field = (F.when(second == 0, F.substring(line, first + 1, F.octet_length(line)))
             .otherwise(F.substring(line, first + 1, second - first - 1)))
    rest = F.substring(line, first + 1, F.octet_length(line))
    return (F.when(first == 0, F.lit(None).cast("string"))
            .when(field != F.lit(""), field)
            .when(_only_separators(rest), F.lit(None).cast("string"))
            .otherwise(F.lit("")))


def log_field_count(line: Column | str) -> Column:
    """Number of fields, counted up to 3 (3 means "more than two")."""
    line = _as_col(line)
    first, second = _cuts(line)
    rest = F.substring(line, first + 1, F.octet_length(line))
    after_second = F.substring(line, second + 1, F.octet_length(line))
    return (F.when(first == 0, F.lit(1))
            .when(_only_separators(rest), F.when(first == 1, F.lit(0)).otherwise(F.lit(1)))
            .when(second == 0, F.lit(2))
            .when(_only_separators(after_second), F.lit(2))
            .otherwise(F.lit(3)))


def log_fields(line: Column | str) -> Column:
    """All fields of the line, for callers that need every one of them."""
    return split_fields(line, LOG_SEPARATOR)


def payload_is_valid(n_fields: Column, payload: Column) -> Column:
    """Exactly two fields and a payload that is not only white space."""
    return (n_fields == 2) & ~is_blank(payload)


def epoch_ms_day(text: Column | str) -> Column:
    """UTC day ``yyyy-MM-dd`` of epoch-millisecond text; null unless an integer."""
    return stamp_day(epoch_ms_to_timestamp(to_long_strict(text)))
