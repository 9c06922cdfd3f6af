"""Finding passwords, keys and tokens in texts.

Three patterns find secrets that give themselves away: an assignment to a name
like ``password``, an access key id, and a long hexadecimal number.  Other
secrets only look random.  Long unbroken tokens are therefore put to tests of
randomness over the alphabet they are written in, and those that pass are held
against ordinary identifiers of their length, so that few false finds remain.

Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.tables import stored

#: Kinds in the order in which spans with the same start are listed.
ASSIGN, ACCESS, HEX, RANDOM = KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_NUMBER = r"[0-9a-f]{32,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
UUID = r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
#: Alphabets that random tokens are written in; the first that holds all letters and digits of a token is its own.
ALPHABETS = (digits, digits + "abcdef", digits + "ABCDEF", ascii_uppercase + "234567", digits + ascii_lowercase,
             digits + ascii_uppercase, ascii_uppercase + ascii_lowercase + digits)
#: Standard deviations from what is expected of a random token at which it fails a test.
OUTLIER = 4.0
#: In ordinary identifiers, about every seventh letter or digit is of another class than the one before it.
ORDINARY_CHANGES = 0.15
#: The chance that two, and that three, letters of ordinary writing are the same.
SAME_TWO, SAME_THREE = 0.0667, 0.0055
#: Chances are counted in steps of ``exp(-1 / STEPS)``, down to the last step.
STEPS, LAST_STEP = 8, 400
_CHUNK = 256
_SPANS = "array<struct<start: long, end: long, kind: string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, n: total + n)


def _running_totals(numbers: Column) -> Column:
    """The sum of each number and all before it.  Works chunk by chunk, as an array may be long."""
    def within(chunk: Column, before: Column) -> Column:
        return F.transform(chunk, lambda _, i: before + _total(F.slice(chunk, 1, i + 1)))

    starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(_CHUNK))
    chunks = F.transform(starts, lambda at: F.slice(numbers, at, _CHUNK))
    return _let(chunks, lambda parts: _let(F.transform(parts, _total), lambda sums: F.flatten(
        F.transform(parts, lambda part, i: within(part, _total(F.slice(sums, 1, i)))))))


def _matches(text: Column, pattern: str, group: int, least: int) -> Column:
    """Matches of a pattern whose ``group`` has ``least`` characters: ``start``, ``end`` and the group as ``found``."""
    lengths = lambda texts: F.transform(texts, lambda t: F.char_length(t).cast("long"))
    whole, part = (F.regexp_extract_all(text, F.lit(pattern), g) for g in (0, group))
    ends = lambda gaps, sizes: _running_totals(F.zip_with(F.slice(gaps, 1, F.size(sizes)), sizes, lambda a, b: a + b))
    placed = _let(lengths(whole), lambda sizes: F.arrays_zip(
        ends(lengths(F.split(text, pattern, -1)), sizes).alias("end"), sizes.alias("size"), part.alias("found")))
    named = F.transform(placed, lambda m: F.struct((m["end"] - m["size"]).alias("start"), m["end"].alias("end"),
                                                   m["found"].alias("found")))
    return F.filter(named, lambda m: F.char_length(m["found"]) >= least)


def _spans(text: Column, pattern: str, kind: str, least: int, group: int = 0) -> Column:
    spans = F.transform(_matches(text, pattern, group, least),
                        lambda m: F.struct(m["start"], m["end"], F.lit(kind).alias("kind")))
    # Most texts have no match, and need no more than this test.
    return F.when(text.rlike(pattern), spans).otherwise(F.array()).cast(_SPANS)


def _classes(token: Column) -> Column:
    return F.translate(token, ascii_letters + digits, "a" * 26 + "A" * 26 + "0" * 10)


def _change_rate(alphabet: str) -> float:
    """How often a random letter is of another class than the one before; a capital before a small letter is ordinary."""
    share = [sum(c in group for c in alphabet) / len(alphabet) for group in (ascii_uppercase, ascii_lowercase, digits)]
    return 1 - sum(s * s for s in share) - share[0] * share[1]


def _squares(token: Column) -> Column:
    """The sum of the squared counts of a token's letters."""
    n = F.char_length(token)
    return F.aggregate(F.array_distinct(F.split(token, "")), F.lit(0.0), lambda total, c: total + F.pow(
        n - F.char_length(F.replace(token, c, F.lit(""))), F.lit(2)))


def _passes(token: Column, changes: Column, squares: Column, alphabet: str) -> Column:
    """Whether letters and digits look drawn at random from an alphabet.

    Their counts must be as even as chance makes them (chi-squared), classes must
    change as often (runs), and none may depend on the one before (serial
    correlation), as it does in written-out alphabets.
    """
    n, k, rate = F.char_length(token), len(alphabet), _change_rate(alphabet)
    uneven = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (1 - 1 / n))
    runs = (changes - (n - 1) * rate) / F.sqrt((n - 1) * F.lit(max(rate * (1 - rate), 1e-9)))
    places = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(alphabet), c) - (k + 1) / 2)
    serial = _let(places, lambda x: F.aggregate(F.zip_with(F.slice(x, 1, n - 1), F.slice(x, 2, n - 1), lambda a, b: a * b),
                                                F.lit(0.0), lambda total, p: total + p))
    serial = serial / ((k * k - 1) / 12) / F.sqrt(n - 1)
    return (uneven < OUTLIER) & (F.abs(runs) < OUTLIER) & (F.abs(serial) < OUTLIER)


def _step(n: Column, changes: Column, squares: Column) -> Column:
    """A bound on the chance that ordinary writing looks as random as a token, as a number of steps.

    It rests on how often the token changes class, and on how few of its letters
    are the same.  The longer the token, the more either can tell.
    """
    share = changes / (n - 1)
    term = lambda part, usual: F.when(part > 0, part * F.ln(part / usual)).otherwise(F.lit(0.0))
    by_changes = F.when(share > ORDINARY_CHANGES, (n - 1) * (
        term(share, ORDINARY_CHANGES) + term(1 - share, 1 - ORDINARY_CHANGES))).otherwise(F.lit(0.0))
    pairs = n * (n - 1) / 2
    spread = F.sqrt(pairs * (SAME_TWO + 2 * (n - 2) * SAME_THREE - (2 * n - 3) * SAME_TWO ** 2))
    fewer = (pairs * SAME_TWO - (squares - n) / 2) / spread
    by_letters = F.when(fewer > 0, fewer * fewer / 2).otherwise(F.lit(0.0))
    # The chance that a product of two chances is as small as this one.
    return _let(by_changes + by_letters, lambda e: F.least(F.floor((e - F.ln(e + 1)) * STEPS), F.lit(LAST_STEP)))


def _tokens(text: Column) -> Column:
    """Long tokens with the doubling of length (``size``) and the step of chance that they reach."""
    def judge(found: Column, letters: Column) -> Column:
        n, changes, squares = F.char_length(letters), F.regexp_count(_classes(letters), F.lit("a(?=[A0])|A(?=0)|0(?=[aA])")), _squares(letters)

        def step(c: Column) -> Column:
            holds = lambda alphabet: F.translate(letters, alphabet, "") == ""
            random = reduce(lambda rest, alphabet: F.when(
                holds(alphabet), _passes(letters, c["changes"], c["squares"], alphabet)).otherwise(rest),
                reversed(ALPHABETS), F.lit(False))
            return F.when((c["changes"] > 0) & ~found["found"].rlike(UUID) & random, _step(n, c["changes"], c["squares"]))

        return F.struct(found["start"], found["end"], F.floor(F.log2(F.greatest(n, F.lit(1)))).alias("size"), F.coalesce(
            _let(F.struct(changes.alias("changes"), squares.alias("squares")), step), F.lit(0)).alias("step"))

    judged = F.transform(_matches(text, TOKEN, 0, 1), lambda m: _let(
        F.regexp_replace(m["found"], "[^A-Za-z0-9]", ""), lambda letters: judge(m, letters)))
    return F.when(text.rlike(TOKEN), judged).otherwise(F.array()).cast("array<struct<start: long, end: long, size: int, step: int>>")


def _least_steps(tokens: DataFrame, false_share: float) -> dict[int, int]:
    """For each doubling of length, the step from which on at most ``false_share`` of the finds are ordinary.

    This is the Benjamini-Hochberg rule over all tokens of about that length.
    Only the counts of steps are gathered, a few hundred at most for each.
    """
    counts = tokens.select(F.explode("tokens").alias("t")).groupBy("t.size", "t.step").agg(F.count(F.lit(1)).alias("n"))
    by_size = Window.partitionBy("size")
    reached = F.sum("n").over(by_size.orderBy(F.col("step").desc()))
    kept = counts.select("size", "step", reached.alias("reached"), F.sum("n").over(by_size).alias("all")).where(
        (F.col("step") > 0) & (F.exp(-F.col("step") / STEPS) <= false_share * F.col("reached") / F.col("all")))
    return {r["size"]: r["step"] for r in kept.groupBy("size").agg(F.min("step").alias("step")).collect()}


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_share: float = 0.05) -> DataFrame:
    """The places of secrets in every text.

    Returns one row per input row: ``id_col`` and ``secrets``, an array of
    ``start``, ``end`` (exclusive, in characters) and ``kind``, by start and then
    in the order of KINDS.  The first three kinds are matches of their patterns;
    they may overlap each other.  Tokens of the kind ``random`` overlap none of
    them.  ``false_share`` bounds the expected share of ordinary identifiers among
    those, for tokens of about the same length.

    A null text has no secrets, nor has an empty one.  Rows are judged one by
    one, so repeated rows and null ids stay as they are.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    patterns = F.concat(_spans(text, ASSIGNMENT, ASSIGN, 8, 2), _spans(text, ACCESS_KEY, ACCESS, 16),
                        _spans(text, HEX_NUMBER, HEX, 32))
    found = stored(docs.select(F.col(id_col).alias("id"), patterns.alias("known"), _tokens(text).alias("tokens")), "secrets")
    least = _least_steps(found, false_share)
    reaches = lambda t: reduce(lambda a, b: a | b, [(t["size"] == size) & (t["step"] >= step) for size, step in least.items()],
                               F.lit(False))
    apart = lambda t: ~F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"]))
    random = F.transform(F.filter("tokens", lambda t: reaches(t) & apart(t)),
                         lambda t: F.struct(t["start"], t["end"], F.lit(RANDOM).alias("kind"))).cast(_SPANS)
    place = lambda s: F.struct(s["start"], F.array_position(F.lit(list(KINDS)), s["kind"]).alias("turn"), s["end"], s["kind"])
    ordered = F.transform(F.array_sort(F.transform(F.concat("known", random), place)),
                          lambda s: F.struct(s["start"], s["end"], s["kind"]))
    return found.select(F.col("id").alias(id_col), ordered.cast(_SPANS).alias("secrets"))
