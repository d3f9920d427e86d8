"""Corpus-wide removal of repeated lines, also of nearly equal ones.

Lines are normalised to lower-case words. Nearly equal lines share some stretches
of characters, so each line is listed under the stretches whose hashes are
smallest. Most lines share no stretch with any other and need nothing more. All other
lines under a stretch are compared, however many there are: first neighbours by edit
similarity, which connects families of similar lines, then every line with those
outside its family. How often each character occurs rules out most unlike pairs before
any text is read. Of every connected group of lines one occurrence stays. Everything
runs as DataFrame expressions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadmetrics.llm.components import connected_components
from squadmetrics.llm.scratch import briefly_written, written

SIMILARITY = 0.9
# The share of pairs at the least similarity, with edits anywhere in the line,
# that are compared. More similar pairs are compared more often.
RECALL = 0.95
# Stretches under which a line is listed.
MARKS = 18
# From which length on lines use stretches of how many characters, and after what
# these begin. Longer lines have more of them in common by chance; shorter ones have
# few long stretches that the edits leave whole. In long lines, stretches follow a
# character that is no Latin letter, which is enough of them in every script.
LENGTHS = ((1, 4, ""), (24, 6, ""), (50, 9, ""), (100, 11, "[^a-z]"))
# Comparing lines character by character takes time with the square of their length.
# So lines of LONG characters and more must have this share of stretches in common
# first. Edits of a tenth of all characters leave over a quarter of them whole.
LONG, LEAST_COMMON = 400, 0.07
# An edit changes few of these characters, so lines that differ in many are unlike.
COUNTED = "etaoinsrhldcum01"
# Stretches of a line under which it meets its neighbours, and how many on one side.
FIRST, NEIGHBOURS = 4, 3
# The stretches are gone through in so many parts, and so are the texts of pairs;
# only one part at a time takes up disk.
PARTS = 4
_LINE_BITS = 20


def normalised(line: Column) -> Column:
    """Lower-case letters and digits, with one space for anything between them."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))


def without_repeated_lines(docs: DataFrame, text: str = "text", id: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with new values in ``text`` and the added columns ``n_lines`` and ``n_removed``.

    Lines end with a newline. Of lines that are equal or similar, over all
    texts and within one, a single occurrence stays; it is the same in every
    run. Lines without letters and digits stay, and so do null and empty texts.
    A text that loses all its lines is empty. Rows equal in id and text count as
    one document and come out alike. Other columns are copied, but must not be
    named ``n_lines``, ``n_removed`` or begin with an underscore.
    """
    raw = docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("text_key"), F.posexplode(F.split(F.col(text), "\n", -1)).alias("at", "raw"))
    raw = raw.withColumn("raw_key", F.xxhash64("raw")).withColumn("place", _place(F.col("at")))

    lines = raw.where(F.col("raw").rlike(r"[\p{L}\p{N}]")).withColumn("line", normalised(F.col("raw"))).withColumn("line_key", F.xxhash64("line"))
    lines = lines.withColumn("size", F.char_length("line")).withColumn("marks", _marks(F.col("line"), F.col("size"), similarity))
    same = [F.first(c).alias(c) for c in ("size", "marks")]
    marked = lines.groupBy("raw_key", "line_key").agg(F.min("place").alias("place"), F.count("*").alias("lines"), *same)
    with briefly_written(marked, "marked-lines") as marked:
        spellings = written(marked.drop("size", "marks"), "line-spellings")
        shared = [written(_shared(marked, part, similarity), "shared-stretches") for part in range(PARTS)]
    known = spellings.groupBy("line_key").agg(F.min("place").alias("place"), F.min("raw_key").alias("raw_key"), F.sum("lines").alias("lines"))
    known = written(known, "distinct-lines")
    links = written(_similar(raw, known, shared, similarity), "line-links")
    groups = connected_components(links).withColumnsRenamed({"node": "line_key", "component": "group"})
    grouped = known.select("line_key", "place", "lines").join(groups, "line_key", "left").withColumn("group", F.coalesce("group", "line_key"))
    stays = grouped.groupBy("group").agg(F.min("place").alias("stays"), F.sum("lines").alias("lines")).where("lines > 1").drop("lines")
    repeated = grouped.select("line_key", "group").join(stays, "group").select("line_key", "stays")
    repeated = spellings.select("raw_key", "line_key").join(repeated, "line_key").select("raw_key", "stays").distinct()

    places = raw.select("id", "text_key", "at", "raw_key", "place").join(repeated, "raw_key").where("place != stays")
    removed = places.groupBy(F.col("id").alias("_id"), F.col("text_key").alias("_text_key")).agg(F.collect_set("at").alias("_removed"))
    keyed = docs.withColumn("_key", F.xxhash64(text))
    joined = keyed.join(removed, F.col(id).eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_text_key")), "left")
    joined = joined.withColumn("_parts", F.split(F.col(text), "\n", -1)).withColumn("_n", F.size("_parts"))
    stays = F.array_except(F.sequence(F.lit(0), F.col("_n") - 1), F.col("_removed"))
    kept = F.array_join(F.transform(stays, lambda at: F.get("_parts", at)), "\n")
    counts = [F.coalesce("_n", F.lit(0)).alias("n_lines"), F.when(F.col("_removed").isNull(), 0).otherwise(F.size("_removed")).alias("n_removed")]
    changed = F.when(F.col("_removed").isNull(), F.col(text)).otherwise(kept).alias(text)
    return joined.select(*[changed if c == text else F.col(c) for c in docs.columns], *counts)


def _place(at: Column) -> Column:
    """A number for a line's place: first a hash of its document, then its position there.

    The smallest place of a group of lines stays, so of documents that share
    many lines the same one keeps them all.
    """
    document = F.xxhash64("id", "text_key").bitwiseAND(F.lit(-1 << _LINE_BITS))
    return document.bitwiseOR(F.pmod(at, F.lit(1 << _LINE_BITS)).cast("long"))


def _marks(line: Column, size: Column, similarity: float) -> Column:
    """Hashes of a line's stretches; none for a line that is too short for an edit.

    Lines a little shorter than a length at which the stretches change have both
    kinds, so similar lines always have one kind in common.
    """
    kinds = []
    for kind, (least, length, after) in enumerate(LENGTHS):
        fits = (size >= math.floor(least * similarity)) & (size * (1 - similarity) + 1e-9 >= 1)
        if kind + 1 < len(LENGTHS):
            fits &= size < LENGTHS[kind + 1][0]
        pieces = F.regexp_extract_all(line, F.lit(f"{after}(?=(.{{{length}}}))"), F.lit(1))
        hashes = F.transform(pieces, lambda piece: F.xxhash64(piece))
        smallest = F.slice(F.sort_array(F.array_distinct(hashes)), 1, MARKS)
        kinds.append(F.when(fits, smallest).otherwise(F.array().cast("array<bigint>")))
    return F.concat(*kinds)


def _counts(line: str) -> dict[str, Column]:
    """How often each of the ``COUNTED`` characters occurs, modulo 32 and four in a number.

    A count takes 16 bits, of which one more changes with every step (a Johnson
    counter), so counts that are n apart differ in at most n bits.
    """
    columns = {}
    for at in range(0, len(COUNTED), 4):
        characters = F.array(*(F.lit(c) for c in COUNTED[at : at + 4]))
        steps = F.transform(characters, lambda c: F.pmod(F.octet_length(F.col(line)) - F.octet_length(F.replace(F.col(line), c)), F.lit(32)))
        ones = F.transform(steps, lambda n: F.call_function("shiftleft", F.lit(1).cast("long"), n) - 1)
        columns[f"counts{at // 4}"] = F.aggregate(
            ones,
            F.lit(0).cast("long"),
            lambda all, n: F.shiftleft(all, 16).bitwiseOR(n.bitwiseXOR(F.shiftright(n, 16)).bitwiseAND(F.lit(0xFFFF))),
        )
    return columns


def _may_be_similar(similarity: float) -> Column:
    """Whether ``size`` and ``counts`` of a line and of another, named ``_b``, allow for the similarity.

    An edit changes two counts by one, or one count and the length, or less.
    """
    differ = [F.bit_count(F.col(f"counts{k}").bitwiseXOR(F.col(f"counts{k}_b"))) for k in range(len(COUNTED) // 4)]
    edits = F.floor((1 - similarity) * F.greatest("size", "size_b") + 1e-9)
    return _near(F.col("size"), F.col("size_b"), similarity) & (reduce(Column.__add__, differ, F.abs(F.col("size") - F.col("size_b"))) <= 2 * edits)


def _shared(marked: DataFrame, part: int, similarity: float) -> DataFrame:
    """``bucket, line_key, first`` for the stretches of one ``part`` that several lines share.

    Only lines of about one length meet in a bucket. A line that is a little too short
    for the next length is listed under both, so no similar lines are kept apart.
    ``first`` is null unless the stretch is among the line's first ones, which it holds.
    """
    length = 2 * F.log("size")
    lengths = F.array_distinct(F.array(F.floor(length), F.floor(length - 2 * math.log(similarity) + 1e-9)))
    lines = marked.where("size(marks) > 0").select("line_key", "marks", F.slice("marks", 1, FIRST).alias("first"), F.explode(lengths).alias("length"))
    listed = lines.select("line_key", "length", "first", F.posexplode("marks").alias("at", "mark")).where(F.pmod("mark", F.lit(PARTS)) == part)
    listed = listed.select((F.col("mark") + F.col("length")).alias("bucket"), "line_key", F.when(F.col("at") < FIRST, F.col("first")).alias("first"))
    place = Window.partitionBy("bucket").orderBy("line_key")
    listed = listed.withColumns({"before": F.lag("line_key").over(place), "after": F.lead("line_key").over(place)})
    return listed.where(F.coalesce(F.col("before") != F.col("line_key"), F.col("after").isNotNull())).drop("before", "after")


def _similar(raw: DataFrame, known: DataFrame, shared: list[DataFrame], similarity: float) -> DataFrame:
    """Links ``a, b`` between keys of similar lines; they connect all similar lines that share a stretch."""
    texts = written(_texts(raw, known, reduce(DataFrame.unionByName, shared)), "line-texts")
    lines = texts.drop("line")
    pairs = written(_neighbours(reduce(DataFrame.unionByName, shared), lines, similarity), "line-pairs")
    links = _checked(pairs, texts, similarity)
    groups = connected_components(links).withColumnsRenamed({"node": "line_key", "component": "group"})
    lines = written(lines.join(groups, "line_key", "left").withColumn("group", F.coalesce("group", "line_key")), "line-families")
    parts = [_strangers(part, lines, similarity) for part in shared]
    pairs = written(reduce(DataFrame.unionByName, parts).distinct(), "line-pairs")
    return links.unionByName(_checked(pairs, texts, similarity))


def _texts(raw: DataFrame, known: DataFrame, shared: DataFrame) -> DataFrame:
    """``line_key, line, size`` and the counts of characters of all lines that share a stretch."""
    wanted = known.select("line_key", "raw_key").join(shared.select("line_key").distinct(), "line_key")
    texts = raw.select("raw_key", "raw").join(wanted, "raw_key").dropDuplicates(["line_key"])
    return texts.select("line_key", normalised(F.col("raw")).alias("line")).withColumns({"size": F.char_length("line"), **_counts("line")})


def _neighbours(shared: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of lines that lie side by side under one of their first stretches."""
    own = lines.columns
    place = Window.partitionBy("bucket").orderBy("first", "line_key")
    beside = [F.struct(*(F.lag(c, back).over(place).alias(f"{c}_b") for c in own)) for back in range(1, NEIGHBOURS + 1)]
    both = shared.where("first is not null").join(lines, "line_key").select(*own, F.array(*beside).alias("beside")).select(*own, F.inline("beside"))
    return _pairs(both.where("line_key != line_key_b").where(_may_be_similar(similarity)))


def _strangers(shared: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of lines of different groups under the ``shared`` stretches."""
    own = lines.columns
    place = Window.partitionBy("bucket")
    grouped = shared.select("bucket", "line_key").join(lines.select("line_key", "group"), "line_key")
    mixed = grouped.withColumn("least", F.min("group").over(place)).withColumn("most", F.max("group").over(place)).where("least != most")
    with briefly_written(mixed.select("bucket", "line_key").join(lines, "line_key"), "mixed-lines") as mixed:
        # One line of each pair is outside the largest group, which is never joined with itself.
        largest = mixed.groupBy("bucket", "group").count().groupBy("bucket").agg(F.max_by("group", "count").alias("largest"))
        outside = mixed.join(largest, "bucket").where("group != largest").drop("largest")
        outside = outside.withColumnsRenamed({c: f"{c}_b" for c in own})
        return written(_pairs(mixed.join(outside, "bucket").where("group != group_b").where(_may_be_similar(similarity))), "line-pairs")


def _pairs(both: DataFrame) -> DataFrame:
    return both.select(F.least("line_key", "line_key_b").alias("a"), F.greatest("line_key", "line_key_b").alias("b")).distinct()


def _near(size: Column, other: Column, similarity: float) -> Column:
    return F.least(size, other) + 1e-9 >= similarity * F.greatest(size, other)


def _checked(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` of which at most 1 - ``similarity`` of the longer line has to be edited."""
    part = F.pmod(F.xxhash64("a", "b"), F.lit(PARTS))
    return reduce(DataFrame.unionByName, [written(_alike(pairs.where(part == k), texts, similarity), "line-links") for k in range(PARTS)])


def _alike(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    both = pairs.join(texts.select(F.col("line_key").alias("a"), F.col("line").alias("line_a")), "a").join(
        texts.select(F.col("line_key").alias("b"), F.col("line").alias("line_b")), "b"
    )
    alike = F.col("shorter") < LONG
    alike |= F.size(F.array_intersect(_stretches("line_a"), _stretches("line_b"))) >= LEAST_COMMON * F.size(_stretches("line_a"))
    both = both.withColumn("shorter", F.least(F.length("line_a"), F.length("line_b"))).where(alike)
    most = F.floor((1 - similarity) * F.greatest(F.length("line_a"), F.length("line_b")) + 1e-9).cast("int")
    words = F.struct(F.split("line_a", " ").alias("a"), F.split("line_b", " ").alias("b"), most.alias("most"))
    return both.where(F.exists(F.array(words), _few_edits)).select("a", "b")


def _few_edits(both: Column) -> Column:
    """Whether two lines, given as words ``a`` and ``b``, are at most ``most`` edits apart.

    Comparing whole lines takes time with the square of their length. Most similar lines
    have most words in the same places, so it is enough to edit word by word. Of others,
    only what lies between the words that both begin and end with is compared.
    """
    a, b, most = both["a"], both["b"], both["most"]
    word_by_word = F.zip_with(a, b, lambda x, y: F.when(x == y, 0).when(x.isNull() | y.isNull(), F.length(F.coalesce(x, y)) + 1).otherwise(F.levenshtein(x, y)))
    # One equal word stays on each side, so the space beside an added word counts.
    before = F.greatest(_equal_words(a, b) - 1, F.lit(0))
    after = F.least(_equal_words(F.reverse(a), F.reverse(b)), F.least(F.size(a), F.size(b)) - _equal_words(a, b))
    after = F.greatest(after - 1, F.lit(0))
    middle = F.struct(*(F.array_join(F.slice(words, before + 1, F.size(words) - before - after), " ").alias(name) for name, words in (("a", a), ("b", b))))
    near = F.exists(F.array(middle), lambda x: F.call_function("levenshtein", x["a"], x["b"], most) >= 0)
    return (F.aggregate(word_by_word, F.lit(0), lambda n, edits: n + edits) <= most) | near


def _equal_words(a: Column, b: Column) -> Column:
    """With how many equal words two different arrays begin."""
    return F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int") - 1


def _stretches(line: str) -> Column:
    _, length, after = LENGTHS[-1]
    return F.regexp_extract_all(line, F.lit(f"{after}(?=(.{{{length}}}))"), F.lit(1))
