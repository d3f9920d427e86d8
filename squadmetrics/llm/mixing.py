"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the mean number of times it is taken, as close to
one as the word targets of the sources allow. Closeness is relative entropy
with every word as a unit, so the best rates are exponentials of one
multiplier for each source. Newton steps on the convex dual find the
multipliers; gradient and curvature need only the sources' word counts, which
the executors sum once. Rates are then rounded to whole copies such that each
source's copies add up to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from squadmetrics.llm.scratch import written

MOST_COPIES = 3
WEIGHTS = (5, 2, 1)
NEWTON_STEPS = 60
_ROWS_PER_BUCKET = 256


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Adds ``target`` to ``source, source_size``: words to take from each source.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    all words. A target stops at ``most`` times its source's size; what is over
    goes to the other sources by weight until no target is above. That leaves
    every uncapped source the same number of words for each unit of weight,
    which one pass over the sources in order of their caps finds. Only the
    table of sources is ordered, never the documents.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))).cast("int")
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn("cap", F.col("source_size") * most)
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(after))
    reached = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    level = F.coalesce(F.max(reached).over(everything), F.lit(0.0))
    return levels.withColumn("target", F.least(F.col("cap").cast("double"), F.col("weight") * level)).select("source", "source_size", "target")


def rate(size: Column, target: Column) -> Column:
    """The exponential of the multiplier at which a source of ``size`` words gives ``target``."""
    newton = F.aggregate(
        F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), lambda multiplier, _: multiplier + target / (size * F.exp(multiplier)) - 1
    )
    return F.when((size > 0) & (target > 0), F.exp(newton)).otherwise(0.0)


def mixed(docs: DataFrame, text: str = "text", id: str = "doc_id", source: str = "source") -> DataFrame:
    """How often the mix takes every row of ``docs``: ``id, text_key, size, source_size, target, copies, taken``.

    ``taken`` is ``size`` times ``copies``, which are at most ``MOST_COPIES``;
    ``text_key`` is a hash of the text. A source misses its target by less than
    its smallest document left out, and reruns agree. Null and empty texts have
    no words and are taken once for each full copy of their source. Rows equal
    in id, source and text are taken alike. A null source is a source. Other
    columns are ignored.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(source).alias("source"), F.xxhash64(text).alias("text_key"), word_count(F.col(text)).alias("size"))
    rows = written(rows.withColumn("key", F.xxhash64("id", "text_key", F.lit(1))), "word-counts")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    plan = source_targets(sources).withColumnRenamed("source", "of").join(sources.select(F.col("source").alias("_of"), "rows"), F.col("of").eqNullSafe(F.col("_of")))
    full = F.floor(rate(F.col("source_size"), F.col("target")) + 1e-9)
    plan = plan.withColumn("full", full).withColumn("room", F.col("target") - F.col("full") * F.col("source_size") + 0.5)
    plan = written(plan.withColumn("buckets", F.ceil(F.col("rows") / _ROWS_PER_BUCKET)).drop("_of", "rows"), "mix-plan")

    joined = rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("bucket", F.pmod("key", "buckets")).withColumn("number", F.xxhash64("of", F.lit(2)))
    passes = _passes(joined, plan)
    extra = F.exists("passes", lambda p: _open(p) & ((F.col("bucket") < p["edge"]) | p["edge"].isNull() | ((F.col("bucket") == p["edge"]) & F.array_contains(p["chosen"], F.col("key")))))
    copies = F.least(F.col("full") + F.coalesce(extra, F.lit(False)).cast("int"), F.lit(MOST_COPIES)).cast("int")
    return joined.join(passes, "number", "left").select(
        F.col("id").alias(id), "text_key", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def _open(state: Column) -> Column:
    """Whether a pass over the buckets after ``state.after`` tries the row: it has words, and no more than there is room for."""
    return (F.col("bucket") > state["after"]) & (F.col("size") > 0) & (F.col("size") <= state["room"])


def _passes(joined: DataFrame, plan: DataFrame) -> DataFrame:
    """``number, passes``: how each source's room for one more copy is filled.

    A pass takes all documents up to the bucket where the room runs out, its
    ``edge``, and there those that still fit. What room is left goes to a pass
    over the later buckets without the documents that are too large for it,
    until none is left that fits.
    """
    state = F.struct(F.lit(-1).cast("long").alias("after"), F.col("room").cast("double").alias("room"))
    states = plan.select(F.xxhash64("of", F.lit(2)).alias("number"), state.alias("state"))
    done = None
    while True:
        tried = joined.select("number", "bucket", "key", "size").join(states, "number").where(_open(F.col("state")))
        edges = written(_edges(tried), "mix-edges")
        chosen = written(_first_fit(tried, edges), "mix-chosen")
        found = states.join(edges, "number", "left").join(chosen, "number", "left")
        made = found.select("number", F.struct("state.after", "state.room", F.col("edge"), F.col("fit.chosen").alias("chosen")).alias("pass"))
        done = made if done is None else done.unionByName(made)
        if edges.isEmpty():
            return written(done.groupBy("number").agg(F.collect_list("pass").alias("passes")), "mix-passes")
        following = F.struct(F.col("edge").alias("after"), F.col("fit.left").alias("room")).alias("state")
        states = written(found.where("edge is not null").select("number", following), "mix-states")


def _edges(tried: DataFrame) -> DataFrame:
    """``number, edge, left``: the bucket in which each source's room runs out, and the room left there.

    Buckets hold about ``_ROWS_PER_BUCKET`` rows, dealt by hash.
    """
    sums = tried.groupBy("number", "state", "bucket").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("number").orderBy("bucket"))
    over = sums.withColumn("upto", upto).where(F.col("upto") > F.col("state.room"))
    edge = over.groupBy("number").agg(F.min(F.struct("bucket", (F.col("state.room") - F.col("upto") + F.col("words")).alias("left"))).alias("first"))
    return edge.select("number", F.col("first.bucket").alias("edge"), F.col("first.left").alias("left"))


def _first_fit(tried: DataFrame, edges: DataFrame) -> DataFrame:
    """``number, fit``: the keys at each source's edge that still fit, tried in the order of their hashes, and the room left after them."""
    rows = tried.join(edges, "number").where("bucket = edge")
    units = rows.groupBy("number", "left", "key").agg(F.sum("size").alias("words"))
    units = units.groupBy("number", "left").agg(F.array_sort(F.collect_list(F.struct(F.xxhash64("key").alias("turn"), "key", "words"))).alias("units"))
    start = F.struct(F.col("left").alias("left"), F.array().cast("array<bigint>").alias("chosen"))

    def fit(state: Column, unit: Column) -> Column:
        fits = unit["words"] <= state["left"]
        return F.struct(
            F.when(fits, state["left"] - unit["words"]).otherwise(state["left"]).alias("left"),
            F.when(fits, F.array_append(state["chosen"], unit["key"])).otherwise(state["chosen"]).alias("chosen"),
        )

    return units.select("number", F.aggregate("units", start, fit).alias("fit"))


def mix(docs: DataFrame, text: str = "text", id: str = "doc_id", source: str = "source") -> DataFrame:
    """``docs`` as the mix has them: each row as often as it is taken, with its own columns."""
    takes = mixed(docs, text, id, source).groupBy(F.col(id).alias("_id"), F.col("text_key").alias("_text_key")).agg(F.max("copies").alias("_copies"))
    keyed = docs.withColumn("_key", F.xxhash64(text))
    joined = keyed.join(takes, F.col(id).eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_text_key")))
    return joined.where("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)
