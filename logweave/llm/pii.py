"""Pseudonyms for personal data that keep its format.

Card, phone, bank account and US social security numbers, network addresses,
e-mail addresses and dates are
found and validated, and each is replaced by another valid one: a keyed Feistel
network permutes all values of the same format.  Equal values therefore get
equal pseudonyms in every document, different ones stay different, and whoever
has the key can turn them back.
"""

from __future__ import annotations

import datetime
import hashlib
import ipaddress
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = ("January February March April May June July August September October November December").split()
_MONTH = "|".join(MONTHS)
_FOUND = re.compile(rf"""
    (?P<email>\b[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+\b)
  | (?<![\w.-])(?P<date>[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{1,2}}[./][0-9]{{1,2}}[./][0-9]{{4}})(?![\w-]|\.[0-9])
  | (?<![\w.-])(?P<written>[0-9]{{1,2}}[ ](?:{_MONTH})[ ][0-9]{{4}}|(?:{_MONTH})[ ][0-9]{{1,2}},[ ][0-9]{{4}})(?!\w)
  | \b(?P<iban>[A-Z]{{2}}[0-9]{{2}}[ ]?[A-Z0-9]{{4}}(?:[A-Z0-9]{{4}}|[ ](?=[A-Z]{{0,3}}[0-9])[A-Z0-9]{{4}}){{1,6}}(?:[ ]?[A-Z0-9]{{1,3}})?)\b
  | (?<![\w:.])(?P<ip6>[23Ff][0-9A-Fa-f]{{3}}(?::{{1,2}}[0-9A-Fa-f]{{1,4}}){{1,7}}(?:::)?)(?![\w:])
  | (?<![\w.])(?P<ip>[0-9]{{1,3}}(?:\.[0-9]{{1,3}}){{3}})(?![\w]|\.[0-9])
  | (?<![\w.-])(?P<ssn>[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}})(?![\w-])
  | (?<![\w.])(?P<phone>(?:\+[0-9]{{1,3}}[ .-]?)?\([0-9]{{2,4}}\)[ .-]?[0-9]{{3,4}}[ .-]?[0-9]{{3,4}}
                       |\+[0-9]{{1,3}}(?:[ .-][0-9](?=[ .-]))?(?:[ .-]?[0-9]{{2,4}}){{2,4}})(?![\w])
  | (?<![\w.-])(?<![0-9][ ])(?P<national>[2-9][0-9]{{2}}([.-])[0-9]{{3}}\10[0-9]{{4}}|0[1-9](?:[ .-][0-9]{{2}}){{4}}
                       |0[1-9][0-9]{{1,3}}[ /-][0-9]{{3,8}}(?:[ -][0-9]{{2,5}}){{0,2}})(?![\w-]|[ .][0-9])
  | (?<![\w.])(?P<card>[0-9](?:[ -]?[0-9]){{12,18}})(?![\w])
""", re.VERBOSE)
#: Every valid value has one of these.
_MAYBE = re.compile(r"@|[0-9][0-9 ./()-]{6}|[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}|[0-9A-Fa-f]{4}:|[a-z] [0-9]{1,2}, [0-9]|[a-z] [0-9]{4}")
_FIRST_DAY, _DAYS = datetime.date(1900, 1, 1).toordinal(), 73_049  # up to 2099-12-31
_ROUNDS = 8


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """Map ``value`` to another number below ``size``, one to one; ``back`` undoes it."""
    half = (max(size - 1, 3).bit_length() + 1) // 2
    mask = (1 << half) - 1

    def mix(turn: int, part: int) -> int:
        text = f"{kind}:{size}:{turn}:{part}".encode()
        return int.from_bytes(hashlib.blake2b(text, key=key).digest(), "big") & mask

    while True:  # values above the range are permuted on until they fall into it
        left, right = value >> half, value & mask
        for turn in reversed(range(_ROUNDS)) if back else range(_ROUNDS):
            left, right = (right ^ mix(turn, left), left) if back else (right, left ^ mix(turn, right))
        value = left << half | right
        if value < size:
            return value


def _put(template: str, kept: int, digits: str) -> str:
    """``template`` with its digits, from the one numbered ``kept`` on, replaced."""
    fresh, seen = iter(digits), 0
    out = []
    for c in template:
        if c.isdigit():
            seen += 1
            c = c if seen <= kept else next(fresh)
        out.append(c)
    return "".join(out)


def _check_digit(digits: str) -> str:
    total = sum(int(d) if k % 2 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _card(found: str, key: bytes, back: bool) -> str | None:
    digits = re.sub(r"\D", "", found)
    if _check_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    # The first digit stays, and the last is worked out anew.
    free = len(digits) - 2
    inner = f"{permute(int(digits[1:-1]), 10 ** free, key, 'card', back):0{free}}"
    return _put(found, 1, inner + _check_digit(digits[0] + inner))


def _phone(found: str, key: bytes, back: bool) -> str | None:
    digits = re.sub(r"\D", "", found)
    if not 7 <= len(digits) <= 15:
        return None
    # The country code stays; where nothing sets it off, its first digit does.
    # So does the first digit of a national number, after the 0 it may begin with.
    code = re.match(r"\+([0-9]{1,3})(?![0-9])", found)
    kept = len(code[1]) if code else 1 + (found[0] != "+" and digits[0] == "0")
    free = len(digits) - kept
    return _put(found, kept, f"{permute(int(digits[kept:]), 10 ** free, key, 'phone', back):0{free}}")


def _national(found: str, key: bytes, back: bool) -> str | None:
    """Without a country code or brackets, fewer than nine digits could be anything."""
    return _phone(found, key, back) if sum(map(str.isdigit, found)) >= 9 else None


def _ssn(found: str, key: bytes, back: bool) -> str | None:
    area, group, serial = map(int, found.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    value = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    value, serial = divmod(permute(value, 898 * 99 * 9999, key, "ssn", back), 9999)
    area, group = divmod(value, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _iban_check(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02}"


def _iban(found: str, key: bytes, back: bool) -> str | None:
    """The country stays, and the check digits are worked out anew."""
    country, account = found[:2], found[4:].replace(" ", "")
    if found[2:4] != _iban_check(country, account):
        return None
    account = _same_kinds(account, key, "iban", back)
    fresh = iter(account)
    return country + _iban_check(country, account) + "".join(c if c == " " else next(fresh) for c in found[4:])


def _ip6(found: str, key: bytes, back: bool) -> str | None:
    """The first 16 bits stay; the rest is written in its shortest form."""
    try:
        first, rest = divmod(int(ipaddress.IPv6Address(found)), 1 << 112)
    except ValueError:
        return None
    return str(ipaddress.IPv6Address(first << 112 | permute(rest, 1 << 112, key, "ip6", back)))


def _ip(found: str, key: bytes, back: bool) -> str | None:
    parts = found.split(".")
    if any(int(p) > 255 or (len(p) > 1 and p[0] == "0") for p in parts):
        return None
    new = permute(int.from_bytes(bytes(map(int, parts)), "big"), 1 << 32, key, "ip", back)
    return ".".join(map(str, new.to_bytes(4, "big")))


def _other_day(day: int, key: bytes, back: bool) -> datetime.date:
    return datetime.date.fromordinal(_FIRST_DAY + permute(day, _DAYS, key, "date", back))


def _written(found: str, key: bytes, back: bool) -> str | None:
    """A date with an English month, which changes like the same date in digits."""
    first, second, year = found.replace(",", "").split()
    day, month = (first, second) if first.isdigit() else (second, first)
    try:
        at = datetime.date(int(year), MONTHS.index(month) + 1, int(day)).toordinal() - _FIRST_DAY
    except ValueError:
        return None
    if not 0 <= at < _DAYS:
        return None
    new = _other_day(at, key, back)
    month = MONTHS[new.month - 1]
    return f"{new.day} {month} {new.year}" if first.isdigit() else f"{month} {new.day}, {new.year}"


def _date(found: str, key: bytes, back: bool) -> str | None:
    """Dates count as day before month, unless only the other order exists."""
    numbers = re.split(r"[./-]", found)
    orders = [(0, 1, 2)] if "-" in found else [(2, 1, 0), (2, 0, 1)]
    for order in orders:
        try:
            day = datetime.date(*(int(numbers[k]) for k in order)).toordinal() - _FIRST_DAY
        except ValueError:
            continue
        if not 0 <= day < _DAYS:
            return None
        new = _other_day(day, key, back)
        # Day first is how a pseudonym reads; both orders would make it ambiguous.
        return f"{new:%Y-%m-%d}" if "-" in found else f"{new:%d}{found[-5]}{new:%m}{found[-5]}{new:%Y}"
    return None


def _same_kinds(text: str, key: bytes, kind: str, back: bool) -> str:
    """Letters change into letters of the same case, digits into digits, and nothing else changes."""
    letters, digits = re.sub("[^A-Za-z]", "", text).lower(), re.sub("[^0-9]", "", text)
    value = size = 0
    if letters or digits:
        size = 26 ** len(letters) * 10 ** len(digits)
        for c in letters:
            value = value * 26 + ord(c) - 97
        value = permute(value * 10 ** len(digits) + int(digits or 0), size, key, kind, back)
    value, number = divmod(value, 10 ** len(digits))
    fresh = []
    for _ in letters:
        value, c = divmod(value, 26)
        fresh.append(chr(97 + c))
    new_digits = iter(f"{number:0{len(digits)}}" if digits else "")
    out = "".join(next(new_digits) if c.isdigit() else fresh.pop() if c.isalpha() else c for c in text)
    return "".join(n.upper() if c.isupper() else n for n, c in zip(out, text, strict=True))


def _email(found: str, key: bytes, back: bool) -> str | None:
    """What is before the @ changes; the domain stays."""
    name, _, domain = found.partition("@")
    return _same_kinds(name, key, "email", back) + "@" + domain


_KINDS = {"email": _email, "date": _date, "written": _written, "iban": _iban, "ip6": _ip6, "ip": _ip, "ssn": _ssn,
          "phone": _phone, "national": _national, "card": _card}
#: Forms that are reported under another kind's name.
_REPORTED = {"written": "date", "ip6": "ip", "national": "phone"}


def pseudonymise_text(text: str, key: bytes, back: bool = False) -> tuple[str, list[tuple[str, int, int]]]:
    """Replace personal data in one text.

    Returns the new text and, for each replaced value, its kind, where it
    starts in the new text, and its length there.
    """
    if not _MAYBE.search(text):
        return text, []
    out, spans, done, length = [], [], 0, 0
    for m in _FOUND.finditer(text):
        new = _KINDS[m.lastgroup](m[0], key, back)
        if new is None:
            continue
        length += m.start() - done
        out += [text[done:m.start()], new]
        spans.append((_REPORTED.get(m.lastgroup, m.lastgroup), length, len(new)))
        length, done = length + len(new), m.end()
    return "".join(out) + text[done:], spans


def pseudonymise(text: Column, key: str, back: bool = False) -> Column:
    """Replace personal data in a text column.

    Returns a struct of ``text`` and ``found``, an array of ``kind``, ``start``
    and ``length`` in characters of the new text.  A null stays null with
    nothing found.  What looks like personal data but isn't valid, such as a
    number with a wrong check digit or the 31st of June, is left alone.  With
    ``back``, pseudonyms made with the same key turn into the values they stand
    for; dates in digits then come back with two-digit days and months, day first,
    and IPv6 addresses in their shortest form.
    """
    secret = hashlib.blake2b(key.encode()).digest()
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))

    @F.arrow_udf("text string, found array<struct<kind string, start int, length int>>")
    def replace(texts: pa.Array) -> pa.Array:
        made = [pseudonymise_text(t.as_py(), secret, back) if t.is_valid else (None, []) for t in texts]
        return pa.StructArray.from_arrays([
            pa.array([t for t, _ in made], pa.string()),
            pa.array([[dict(zip(("kind", "start", "length"), s, strict=True)) for s in found] for _, found in made],
                     spans)], ["text", "found"])

    return replace(text)
