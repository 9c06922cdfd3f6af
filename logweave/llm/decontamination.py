"""Finding benchmark passages in a corpus.

A benchmark item is cut into windows of consecutive words, and a document is
contaminated where a whole window occurs in it.  A window can only occur where
each of its word pairs does, so it is enough to look for its rarest one: the
pairs are ordered by how often the whole corpus has them, and each window is
joined by that single pair.  Where it is found, the document's words are laid
beside the item's, and windows are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.tables import broadcast_up_to, fold_ascii_case, stored

#: What separates words: all of ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rows up to which tables made from the benchmark, or from what was found of
#: it, are broadcast.  Larger ones are joined by a shuffle.
MAX_BROADCAST_ROWS = 200_000


def text_words(text: Column) -> Column:
    """The words of a text, with A-Z in lower case; none for a null."""
    return F.array_remove(F.split(fold_ascii_case(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _shingles(words: DataFrame, keep: str, width: int) -> DataFrame:
    """Hashes of each row's word pairs (or, for width 1, words) with their positions from 0."""
    if width == 1:
        return words.select(keep, F.posexplode("words").alias("at", "word")).select(
            keep, "at", F.xxhash64("word").alias("shingle"))
    following = words.select(keep, "words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("next"))
    return (following.select(keep, F.posexplode(F.arrays_zip("words", "next")).alias("at", "pair"))
            .where(F.col("pair.next").isNotNull())
            .select(keep, "at", F.xxhash64("pair.words", "pair.next").alias("shingle")))


def _rarest_per_window(shingles: DataFrame, found: DataFrame, window_words: int) -> DataFrame:
    """Each item's shingles that are the rarest of some window, with their positions.

    A window of w words holds w - 1 pairs; the pair at a position is needed if
    one of the windows around it has no rarer one.
    """
    counts = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    ranked = shingles.join(counts, "shingle", "left").withColumn(
        "rank", F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "at"))
    pairs = max(window_words - 1, 1)
    ahead = Window.partitionBy("item").orderBy("at").rowsBetween(0, pairs - 1)
    last = F.max("at").over(Window.partitionBy("item"))
    # One row per window; a shorter item is a single window.
    return (ranked.withColumn("least", F.min("rank").over(ahead)).withColumn("last", last)
            .where((F.col("at") == 0) | (F.col("at") + pairs - 1 <= F.col("last")))
            .select("item", "least.shingle", F.col("least.at").alias("item_at")).distinct())


def _matches(window_words: int) -> Column:
    """Positions in the document that windows cover, for a row of aligned words.

    ``seen`` has the document's words from position ``seen_at`` on, and
    ``words`` the item's from the same place on.
    """
    size = F.least(F.lit(window_words), F.col("item_words"))
    starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size("seen") - size + 1, F.lit(1))),
                      lambda i: (F.size(F.slice("seen", i, size)) == size)
                      & (F.slice("seen", i, size) == F.slice("words", i, size)))
    return F.array_distinct(F.flatten(F.transform(
        starts, lambda i: F.sequence(F.col("seen_at") + i - 1, F.col("seen_at") + i + size - 2))))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text",
                       window_words: int = 10) -> DataFrame:
    """Find every occurrence of benchmark windows in documents.

    Returns one row per input row: ``id_col``, ``n_words``, ``hits`` (sorted
    positions, from 0, of the words inside an occurrence) and ``items`` (ids of
    the items that have a window there, as sorted strings).

    An item with fewer words than a window is one window; an item without
    words matches nothing.  Null texts have no words.  Items that repeat an id
    are looked for one by one and reported once; a null item id is reported as
    an empty string.  Rows that repeat a document's id are judged each by its
    own text.
    """
    items = stored(benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item_id"),
                                    text_words(F.col(item_text_col)).alias("words"))
                   .where(F.size("words") > 0).distinct()
                   .select(F.xxhash64("item_id", "words").alias("item"), "*", F.size("words").alias("item_words")),
                   "benchmark-items")
    texts = docs.select(F.col(id_col).alias("id"), text_words(F.col(text_col)).alias("words"))
    aligned = None
    for width, which in ((2, F.col("item_words") > 1), (1, F.col("item_words") == 1)):
        chosen = items.where(which)
        if chosen.isEmpty():
            continue
        wanted = stored(_shingles(chosen, "item", width), "benchmark-shingles")
        keys = broadcast_up_to(wanted.select("shingle").distinct(), MAX_BROADCAST_ROWS)
        found = stored(_shingles(texts, "id", width).join(keys, "shingle"), "benchmark-found")
        anchors = stored(_rarest_per_window(wanted, found, window_words), "benchmark-anchors")
        own = (found.join(broadcast_up_to(anchors, MAX_BROADCAST_ROWS), "shingle")
               .select("id", "item", (F.col("at") - F.col("item_at")).alias("start")))
        aligned = own if aligned is None else aligned.unionByName(own)
    if aligned is None:
        return docs.select(F.col(id_col), F.size(text_words(F.col(text_col))).cast("long").alias("n_words"),
                           F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))

    lengths = broadcast_up_to(items.select("item", "item_words"), MAX_BROADCAST_ROWS)
    places = stored(aligned.distinct().join(lengths, "item").groupBy(F.col("id").alias("of"))
                    .agg(F.collect_list(F.struct("item", "start", "item_words")).alias("places")), "benchmark-places")
    beside = texts.join(broadcast_up_to(places, MAX_BROADCAST_ROWS), F.col("id").eqNullSafe(F.col("of")), "left")
    seen = stored(beside.select(
        F.monotonically_increasing_id().alias("row"), "id", F.size("words").cast("long").alias("n_words"),
        F.transform("places", lambda p: F.struct(
            p["item"].alias("item"), F.greatest(p["start"], F.lit(0)).alias("seen_at"),
            F.greatest(-p["start"], F.lit(0)).alias("skipped"),
            F.slice("words", F.greatest(p["start"], F.lit(0)) + 1,
                    p["item_words"] - F.greatest(-p["start"], F.lit(0))).alias("seen"))).alias("places")),
        "benchmark-seen")
    compared = (seen.where(F.col("places").isNotNull()).select("row", F.inline("places"))
                .join(broadcast_up_to(items, MAX_BROADCAST_ROWS), "item")
                .withColumn("words", F.slice("words", F.col("skipped") + 1, F.col("item_words")))
                .select("row", "item_id", _matches(window_words).alias("covered")).where(F.size("covered") > 0))
    hits = compared.groupBy(F.col("row").alias("hit_row")).agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("covered")))).alias("hits"),
        F.sort_array(F.collect_set("item_id")).alias("items"))
    return seen.join(hits, F.col("row") == F.col("hit_row"), "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("hits", F.array().cast("array<int>")).alias("hits"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
