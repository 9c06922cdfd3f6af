"""Text splitting, decoding and number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal integer with no spaces: the only text accepted as a number.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_regex(sep: str) -> str:
    # \Q...\E quotes any text for Java regular expressions.
    return "\\Q" + sep + "\\E"


def _split_pattern(sep: str) -> str:
    # A lone ordinary character, or a backslash and a punctuation character,
    # lets the JVM split without running the regex engine.
    if sep.isalnum():
        return sep
    return sep if sep in " \t" else "\\" + sep


def split_fields(c: Column | str, sep: str) -> Column:
    """Split on one literal separator the way the JVM's ``String.split`` does.

    Leading and inner empty fields are kept and trailing empty fields are
    dropped.  An empty string gives one empty field and a string made only
    of separators gives none.  Spark's own ``split`` keeps trailing empty
    fields, so trailing separators are trimmed first.
    """
    if len(sep) != 1:
        raise ValueError("separator must be a single character")
    c = _as_col(c)
    trimmed = F.rtrim(c, F.lit(sep))
    return (F.when(c == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, _split_pattern(sep), -1)))


def is_blank(c: Column | str) -> Column:
    """True when the text holds no character other than Unicode white space."""
    return ~_as_col(c).rlike(r"(?U)\S")


def is_integer_text(c: Column | str) -> Column:
    """True for a signed decimal integer written without spaces."""
    return _as_col(c).rlike(INTEGER_PATTERN)


def to_long_strict(c: Column | str) -> Column:
    """Text to a 64-bit integer; null unless it is an in-range integer."""
    c = _as_col(c)
    return F.when(is_integer_text(c), c.try_cast("bigint"))


def decode_utf8(c: Column | str) -> Column:
    """Bytes to text, each invalid UTF-8 sequence becoming U+FFFD; null stays null."""
    return F.make_valid_utf8(_as_col(c).cast("string"))


def glob_to_regex(pattern: str) -> str:
    """Translate a key glob into an anchored Java regular expression.

    ``*`` matches any run, ``?`` one character, ``[...]`` a set (``[^...]``
    negated) and a backslash escapes the next character.
    """
    out = ["^"]
    i, n = 0, len(pattern)
    while i < n:
        ch = pattern[i]
        if ch == "\\" and i + 1 < n:
            out.append(_literal_regex(pattern[i + 1]))
            i += 2
            continue
        if ch == "*":
            out.append("(?s:.*)")
        elif ch == "?":
            out.append("(?s:.)")
        elif ch == "[":
            j = pattern.find("]", i + 2 if i + 1 < n and pattern[i + 1] == "^" else i + 1)
            if j == -1:
                out.append(_literal_regex(ch))
            else:
                body = pattern[i + 1:j]
                negate = body.startswith("^")
                if negate:
                    body = body[1:]
                chars = []
                k = 0
                while k < len(body):
                    if body[k] == "\\" and k + 1 < len(body):
                        chars.append("\\" + body[k + 1])
                        k += 2
                        continue
                    if k + 2 < len(body) and body[k + 1] == "-":
                        chars.append(_class_char(body[k]) + "-" + _class_char(body[k + 2]))
                        k += 3
                        continue
                    chars.append(_class_char(body[k]))
                    k += 1
                out.append("[" + ("^" if negate else "") + "".join(chars) + "]")
                i = j + 1
                continue
        else:
            out.append(_literal_regex(ch))
        i += 1
    out.append("\\z")
    return "".join(out)


def _class_char(ch: str) -> str:
    return "\\" + ch if ch in "\\[]^-&" else ch
