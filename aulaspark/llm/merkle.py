"""Document fingerprints from Merkle trees over paragraphs and sections.

A paragraph is a line and a section a run of paragraphs between blank lines. A paragraph's digest is that of its text,
a section's that of its paragraphs' digests, and the root's that of the sections'. Equal roots mean equal texts; where
roots differ, only the branches that differ need a look, which locates an edit without the texts.

A fingerprint is the root and, paragraph by paragraph, short marks of the text's pieces of a few words. Comparing marks
tells how much of two texts is alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulaspark.operators.ordering import number_rows

PIECE = 24
#: Hex digits of a mark: 48 bits, so that different pieces of long texts do not match by chance.
MARK = 12
#: Ids that share all but this many last bits are handled together.
BLOCK_BITS = 9
BROADCAST_ROWS = 1_000_000


def merkle_tree(text: Column) -> Column:
    """The tree of a text: (root, sections: array of (digest, paragraphs: array of digests)). Null counts as empty."""
    sections = F.transform(F.split(F.coalesce(text, F.lit("")), r"(?<=\n)(?=\n)"), lambda s: F.transform(
        F.split(s, "\n"), lambda p: F.sha2(p, 256)))
    nodes = F.transform(sections, lambda s: F.struct(F.sha2(F.array_join(s, ""), 256).alias("digest"),
                                                     s.alias("paragraphs")))
    return F.struct(root_of(nodes).alias("root"), nodes.alias("sections"))


def root_of(sections: Column) -> Column:
    return F.sha2(F.array_join(F.transform(sections, lambda s: s["digest"]), ""), 256)


def changed_paragraphs(before: Column, after: Column) -> Column:
    """Places (section, paragraph), from 0, whose digests differ between two trees; empty for equal roots.

    Paragraphs are compared only inside sections that differ.
    """
    places = F.sequence(F.lit(0), F.greatest(F.size(before["sections"]), F.size(after["sections"])) - 1)
    empty = F.array().cast("array<struct<section:int,paragraph:int>>")

    def inside(i: Column) -> Column:
        a, b = F.get(before["sections"], i), F.get(after["sections"], i)
        rows = F.sequence(F.lit(0), F.greatest(F.coalesce(F.size(a["paragraphs"]), F.lit(0)),
                                               F.coalesce(F.size(b["paragraphs"]), F.lit(0))) - 1)
        differ = F.filter(rows, lambda j: ~F.get(a["paragraphs"], j).eqNullSafe(F.get(b["paragraphs"], j)))
        found = F.transform(differ, lambda j: F.struct(i.alias("section"), j.alias("paragraph")))
        return F.when(a["digest"].eqNullSafe(b["digest"]), empty).otherwise(found)

    return F.when(before["root"] == after["root"], empty).otherwise(F.flatten(F.transform(places, inside)))


def fingerprint(text: Column) -> Column:
    """The text's Merkle root, a colon, and the marks of its pieces: runs of up to 24 characters of one paragraph."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[^\n]{1,%d}\n?|\n" % PIECE), F.lit(0))
    marks = F.transform(pieces, lambda p: F.substring(F.hex(F.xxhash64(p)), -MARK, MARK))
    return F.concat(merkle_tree(text)["root"], F.lit(":"), F.array_join(marks, " "))


def likeness(a: Column, b: Column) -> Column:
    """How much two fingerprints share, from 0 to 1: twice the marks in common over the marks of both; 1 if equal."""
    of_a, of_b = (F.array_distinct(F.split(F.substring(x, 66, 1 << 30), " ")) for x in (a, b))
    return F.when(a == b, F.lit(1.0)).otherwise(
        2.0 * F.size(F.array_intersect(of_a, of_b)) / (F.size(of_a) + F.size(of_b)))


def with_next(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Adds ``next_<column>`` for each of ``columns``: that of the next row by descending ``doc_id``.

    After the last row comes the first. A null id is the lowest; a repeated row is followed by its copy. Rows of
    neighbouring ids are sorted together, and each such block also gets a copy of the row that follows it.
    """
    keyed = documents.withColumn("__id", F.coalesce("doc_id", F.lit(-(1 << 63))))
    keyed = keyed.withColumn("__block", F.shiftright("__id", BLOCK_BITS))
    heads = number_rows(keyed.groupBy("__block").agg(F.max("__id").alias("__head")), [F.desc("__block")], "__n").checkpoint()
    total = heads.count()
    before = heads.select(F.col("__block").alias("__to"), (F.col("__n") % max(total, 1) + 1).alias("__n"))
    links = heads.join(before, "__n").select("__head", "__to")
    if total <= BROADCAST_ROWS:
        links = F.broadcast(links)
    guests = keyed.join(links, F.col("__id") == F.col("__head")).withColumn("__block", F.col("__to")).drop("__head", "__to")
    both = keyed.withColumn("__guest", F.lit(False)).unionByName(guests.withColumn("__guest", F.lit(True)))
    order = Window.partitionBy("__block").orderBy("__guest", F.desc("__id"), *columns)
    for c in columns:
        both = both.withColumn(f"next_{c}", F.lead(c).over(order))
    return both.where(~F.col("__guest")).drop("__id", "__block", "__guest")
