"""Removing lines that repeat, or nearly repeat, a line of an earlier document.

Lines are compared as sets of five-word shingles, or of single words, and a line goes when its Jaccard similarity to an
earlier line is 0.8 or more. Equal lines meet by their digest. The others meet in an exact set-similarity join by keys of
which two similar lines must share one:

- one of a line's first shingles in the order of their digests. A fifth of them at most differs, so one of the first fifth
  and one more is in both lines (prefix filter). Lines of which very many share a shingle are joined once more, with their
  shingles ordered by rarity among them.
- or two neighbours in the order of a line's words by rarity in all documents. A word that only one line has parts one pair
  of neighbours at most, so one of the first two fifths and one more is in both lines.

What shares a key is verified. Every token also flips one of 64 bits, and two lines differ in as many tokens at least as
in bits. Pairs that this leaves are compared by more bits before any meets with all its tokens.

Copies of a line count once in the join, and each line is first compared with the earliest line of its key only. That
settles the lines of large groups, so only those left over meet all others. Blank lines part paragraphs and always stay.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulaspark.session import checkpoint_root, run_folder

WORDS = 5
SIMILAR = 0.8
#: Tokens are counted in so many groups; a group's count stands for the rarity of its tokens.
RARITY_GROUPS = 1 << 16
#: More lines than this with the same shingle are brought together by rarer shingles instead.
CROWD = 1000
#: Places of up to so many lines, about 50 bytes each, are sent to every task instead of shuffling texts.
BROADCAST_LINES = 1_000_000
_SPACE = r"[\x20\x09-\x0D]+"
_NO_WORD = r"[^\p{L}\p{M}\p{N}]+"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of an array that is worked out once, however often ``use`` names it."""
    return F.flatten(F.transform(F.array(value), use))


def spaced_words(text: Column) -> Column:
    """Digests of the words between white space, in order."""
    # Splitting at a single blank takes half the time of a pattern.
    found = F.when(text.rlike(r"[\x09-\x0D]"), F.split(text, _SPACE)).otherwise(F.split(text, " "))
    return F.transform(F.array_remove(found, ""), lambda w: F.xxhash64(w))


def lettered_words(text: Column) -> Column:
    """Digests of the different words, which are runs of letters, marks and numbers in any case."""
    found = F.array_remove(F.split(F.lower(text), _NO_WORD), "")
    return F.array_distinct(F.transform(found, lambda w: F.xxhash64(w)))


def shingles(words: Column) -> Column:
    """The different five-word shingles of a line's words: one for a shorter line, none for a blank one."""
    def of(w: Column) -> Column:
        starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - (WORDS - 1), F.least(F.size(w), F.lit(1))))
        return F.transform(starts, lambda first, i: F.xxhash64(first, *(F.get(w, i + n) for n in range(1, WORDS))))
    return F.array_distinct(_bound(words, of))


def rarity_ranks(tokens: DataFrame) -> Callable[[Column], Column]:
    """Counts all of the column ``tokens``; returns what turns a token into a number that sorts rare tokens first.

    The number holds the order of magnitude (power of two) of the token's group in the top byte and its digest below.
    """
    group = lambda t: t.bitwiseAND(F.lit(RARITY_GROUPS - 1)).cast("int")
    classes = [0] * RARITY_GROUPS
    for r in tokens.select(F.explode("tokens").alias("t")).groupBy(group(F.col("t")).alias("g")).count().collect():
        classes[r["g"]] = r["count"].bit_length()
    known = F.from_json(F.lit(json.dumps(classes)), "array<int>")
    return lambda t: F.shiftleft(F.get(known, group(t)).cast("long"), 56) + F.shiftrightunsigned(t, 8)


def first_tokens(tokens: Column) -> Column:
    """The first fifth of a line's tokens in order and one more: two similar lines share one."""
    n = F.size(tokens)
    return F.slice(F.sort_array(tokens), F.lit(1), (n - F.ceil(SIMILAR * n - 1e-9) + 1).cast("int"))


def word_keys(words: Column, rank: Callable[[Column], Column]) -> Column:
    """Pairs of words that follow each other when a line's words are ordered by rarity: two similar lines share one."""
    def of(w: Column) -> Column:
        pairs = F.greatest(F.size(w) - 1, F.least(F.size(w), F.lit(1)))  # a single word stands alone
        n = F.least(F.floor(2 * (1 - SIMILAR) * F.size(w) + 1e-9).cast("int") + 1, pairs)
        return F.transform(F.slice(w, F.lit(1), n), lambda x, i: F.xxhash64(x, F.get(w, i + 1)))
    return _bound(F.sort_array(F.transform(words, rank)), of)


def token_bits(tokens: Column) -> Column:
    """64 bits, of which every token flips one: a token that only one of two sets holds changes one bit at most."""
    bit = lambda t: F.call_function("shiftleft", F.lit(1).cast("bigint"), t.bitwiseAND(F.lit(63)).cast("int"))
    return F.aggregate(tokens, F.lit(0).cast("bigint"), lambda b, t: b.bitwiseXOR(bit(t)))


def more_bits(tokens: Column) -> Column:
    """``token_bits`` of each of four parts of the tokens."""
    part = lambda k: F.filter(tokens, lambda t: F.shiftright(t, 6).bitwiseAND(F.lit(3)) == k)
    return F.array(*(token_bits(part(k)) for k in range(4)))


def _enough(a: Column, b: Column) -> Column:
    """The tokens that two sets of these sizes share at least when they are similar."""
    return F.ceil(F.lit(SIMILAR / (1 + SIMILAR)) * (a + b) - 1e-9)


def repeated_lines(documents: DataFrame, min_words: int | None = None, within: bool = True) -> DataFrame:
    """Lines that repeat an earlier one: (doc_id, line, of_doc_id, of_line), lines numbered from 0.

    Earlier means a smaller doc_id or, if ``within``, a line before it in the same document. Lines are compared by their
    five-word shingles, one of fewer words as a whole. With ``min_words`` they are compared by their words instead, whatever
    the order, case and punctuation, and lines of fewer different words take no part. Rows with a null id are left alone, and
    rows that repeat an id share its lines' places.
    """
    spark = documents.sparkSession
    documents = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    tokens, folder = F.col("tokens"), run_folder(spark, "lines")
    if min_words is None:
        tokens_of, keys = lambda text: shingles(spaced_words(text)), first_tokens(tokens)
    else:
        tokens_of = lettered_words
        rank = rarity_ranks(documents.select(tokens_of(F.col("text")).alias("tokens")))
        keys = F.when(F.size(tokens) >= min_words, word_keys(tokens, rank))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    place = F.struct("doc_id", "at")
    digests = [F.xxhash64("line").alias("digest"), F.xxhash64(F.lit(1), "line").alias("check")]
    known = lines.select(place.alias("place"), *digests, tokens_of(F.col("line")).alias("tokens")).select(
        "place", "digest", "check", F.size(tokens).alias("n"), token_bits(tokens).alias("bits"), keys.alias("keys"))
    firsts = known.groupBy("digest", "check").agg(
        F.min("place").alias("place"), F.count("*").alias("copies"), F.any_value("n").alias("n"),
        F.any_value("bits").alias("bits"), F.any_value("keys").alias("keys"))
    # Lines without keys go when the table is read: a filter before it would have the keys worked out twice.
    firsts = stored(firsts.withColumn("id", F.monotonically_increasing_id()), "lines").where(F.size("keys") > 0)

    def shared(rows: DataFrame) -> DataFrame:
        """Keys of two different lines at least, the only ones that can bring lines together: few of them."""
        each = rows.select(F.explode("keys").alias("key"), "id")
        return each.withColumn("lines", F.count("*").over(Window.partitionBy("key"))).where("lines > 1")

    def sets(ids: DataFrame, name: str) -> DataFrame:
        """The tokens of some lines, from the texts."""
        wanted = firsts.join(ids.distinct(), "id", "left_semi").select("id", "place.doc_id", "place.at", "digest")
        wanted = stored(wanted, f"{name}_wanted")
        known = wanted.count()
        # Only documents that hold such a line are split, and only these lines leave them.
        wanted = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("id", "at", "digest")).alias("wanted"))
        if known <= BROADCAST_LINES:
            wanted = F.broadcast(wanted)
        picked = _bound(F.split("text", "\n"), lambda parts: F.transform("wanted", lambda w: F.struct(
            w["id"].alias("id"), w["digest"].alias("digest"), F.get(parts, w["at"]).alias("line"))))
        found = documents.join(wanted, "doc_id").select(F.inline(picked)).where(digests[0] == F.col("digest"))
        found = found.select("id", tokens_of(F.col("line")).alias("tokens"))
        found = stored(found.withColumn("bits", more_bits(tokens)), f"{name}_sets")
        return found if found.count() == known else found.dropDuplicates(["id"])  # where whole documents repeat

    entries = stored(shared(firsts), "shared")
    crowded = entries.where(F.col("lines") > CROWD).select("id")
    if min_words is None and not crowded.isEmpty():
        # Lines that meet in a crowd meet again by the tokens that are rare among them.
        crowded = sets(crowded, "crowded")
        rare = first_tokens(F.transform(tokens, rarity_ranks(crowded)))
        entries = entries.where(F.col("lines") <= CROWD).union(shared(crowded.select("id", rare.alias("keys"))))
    entries = stored(entries.select("key", "id").join(firsts.select("id", "place", "n", "bits"), "id"), "entries")

    def pairs(later: DataFrame, earlier: DataFrame) -> DataFrame:
        e = earlier.select("key", *(F.col(c).alias(f"e_{c}") for c in ("id", "n", "place", "bits")))
        before = F.col("e_place") < F.col("place") if within else F.col("e_place.doc_id") < F.col("place.doc_id")
        enough = _enough(F.col("n"), F.col("e_n"))
        near = before & (F.least("n", "e_n") >= SIMILAR * F.greatest("n", "e_n")) & (
            F.bit_count(F.col("bits").bitwiseXOR(F.col("e_bits"))) <= F.col("n") + F.col("e_n") - 2 * enough)
        return later.join(e, "key").where(near).select("id", "n", "e_id", "e_place", "e_n").distinct()

    read: list[DataFrame] = []

    def verified(found: DataFrame, name: str) -> DataFrame:
        """Of pairs of lines those that are similar, each later line with its earliest match."""
        found = stored(found, f"{name}_pairs")
        ids = found.select("id").union(found.select("e_id"))
        for earlier in read:
            ids = ids.join(earlier, "id", "left_anti")
        read.append(sets(ids, name))
        known = reduce(DataFrame.union, read)

        def alike(rows: DataFrame, part: str, differ: Column) -> DataFrame:
            both = rows.join(known.select("id", F.col(part).alias("a")), "id").join(
                known.select(F.col("id").alias("e_id"), F.col(part).alias("b")), "e_id")
            return both.where(differ <= F.col("n") + F.col("e_n") - 2 * _enough(F.col("n"), F.col("e_n"))).drop("a", "b")

        # Most other lines differ in too many bits, so few pairs are shuffled with all their tokens.
        bits = sum(F.bit_count(F.get("a", F.lit(k)).bitwiseXOR(F.get("b", F.lit(k)))) for k in range(4))
        found = alike(found, "bits", bits)
        found = alike(found, "tokens", F.size("a") + F.size("b") - 2 * F.size(F.array_intersect("a", "b")))
        return stored(found.groupBy("id").agg(F.min("e_place").alias("of")), name)

    least = entries.groupBy("key").agg(F.min(F.struct("place", "id", "n", "bits")).alias("e")).select("key", "e.*")
    settled = verified(pairs(entries, least), "settled")
    others = verified(pairs(entries.join(settled, "id", "left_anti"), entries), "others")

    # What every copy of a line repeats: the earliest similar line, else the first copy.
    near = settled.union(others)
    repeated = firsts.join(near, "id", "left").where("copies > 1 or of is not null").select(
        "digest", "check", F.coalesce("of", "place").alias("of"))
    repeated = stored(repeated, "repeated")
    if repeated.count() <= BROADCAST_LINES:
        repeated = F.broadcast(repeated)
    later = place > F.col("of") if within else F.col("doc_id") > F.col("of.doc_id")
    return lines.select("doc_id", "at", *digests).join(repeated, ["digest", "check"]).where(later).select(
        "doc_id", F.col("at").alias("line"), F.col("of.doc_id").alias("of_doc_id"), F.col("of.at").alias("of_line")).distinct()


def drop_repeated_lines(documents: DataFrame, min_words: int | None = None, within: bool = True) -> DataFrame:
    """``documents`` without their ``repeated_lines``, and with ``removed``: each such line and the place it repeats.

    The other lines stay as they are and in order; a document may end up empty. ``n_chars`` is brought up to date if
    there is one. ``removed`` is an empty array where nothing is, and replaces an earlier column of that name.
    """
    checkpoint_root(documents.sparkSession)
    found = repeated_lines(documents, min_words, within).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("line", "of_doc_id", "of_line"))).alias("removed")).checkpoint()
    if (found.agg(F.sum(F.size("removed"))).first()[0] or 0) <= BROADCAST_LINES:
        found = F.broadcast(found)
    gone = F.transform("removed", lambda r: r["line"])
    left = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains(gone, i)), "\n")
    out = documents.drop("removed").join(found, "doc_id", "left")
    out = out.withColumn("text", F.when(F.col("removed").isNull(), F.col("text")).otherwise(left))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.when(F.col("removed").isNull(), F.col("n_chars")).otherwise(
            F.length("text").cast("long")))
    empty = F.array().cast("array<struct<line:int,of_doc_id:bigint,of_line:int>>")
    return out.select(*[c for c in documents.columns if c != "removed"], F.coalesce("removed", empty).alias("removed"))
