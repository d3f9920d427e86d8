"""Sharding by fixed virtual slots.

Records are hashed into a few thousand slots that never change; a small
versioned map says which shard holds each slot. Rebalancing edits the map, so
only the slots it moves change place.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from squadmetrics.llm.scratch import written

SLOTS = 4096
MAP_SCHEMA = "version int, virtual_slot int, shard int, bytes long"
_PARTS = 1024


def virtual_slot(*key: Column, slots: int = SLOTS) -> Column:
    """The slot of a record with this key; nulls count as values."""
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def slot_bytes(records: DataFrame, slot: str = "virtual_slot", size: str = "size") -> DataFrame:
    """``virtual_slot, bytes`` for the slots in use."""
    return records.groupBy(F.col(slot).alias("virtual_slot")).agg(F.sum(size).alias("bytes"))


def first_map(sizes: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 1 of the map: slots go to the emptiest shard, largest first. Unused slots are dealt too."""
    held = _held(sizes, slots)
    filled = [(0, 0, shard) for shard in range(shards)]
    rows = []
    for slot in sorted(held, key=lambda s: (-held[s], s)):
        total, count, shard = heapq.heappop(filled)
        rows.append((1, slot, shard, held[slot]))
        heapq.heappush(filled, (total + held[slot], count + 1, shard))
    return sizes.sparkSession.createDataFrame(rows, MAP_SCHEMA)


def rebalanced(current: DataFrame, sizes: DataFrame, shards: int, tolerance: float = 0.02) -> DataFrame:
    """The next version of ``current`` for new slot ``sizes`` and number of ``shards``.

    Slots leave a shard only when it is gone or holds more than its fair share
    plus ``tolerance``; the others stay where they are.
    """
    old = {row.virtual_slot: row.shard for row in current.collect()}
    version = current.agg(F.max("version")).first()[0] + 1
    held = _held(sizes, len(old))
    fair = sum(held.values()) / shards
    totals = [0] * shards
    for slot, shard in old.items():
        if shard < shards:
            totals[shard] += held[slot]
    moving, place = [], dict(old)
    for slot in sorted(old, key=lambda s: (held[s], s), reverse=True):
        shard = old[slot]
        if shard >= shards or (totals[shard] > fair * (1 + tolerance) and totals[shard] - held[slot] >= fair * (1 - tolerance)):
            moving.append(slot)
            if shard < shards:
                totals[shard] -= held[slot]
    for slot in moving:
        place[slot] = min(range(shards), key=totals.__getitem__)
        totals[place[slot]] += held[slot]
    rows = [(version, slot, shard, held[slot]) for slot, shard in sorted(place.items())]
    return current.sparkSession.createDataFrame(rows, MAP_SCHEMA)


def save_map(slot_map: DataFrame, path: str) -> None:
    """Add a version to the maps kept at ``path``; a version that is there already raises and stays."""
    version = slot_map.select("version").distinct().first()[0]
    slot_map.drop("version").coalesce(1).write.mode("errorifexists").parquet(f"{path.rstrip('/')}/version={version}")


def saved_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One version of the maps at ``path``, by default the latest."""
    maps = spark.read.parquet(path)
    wanted = maps.agg(F.max("version")).first()[0] if version is None else version
    return maps.where(F.col("version") == wanted).select("version", "virtual_slot", "shard", "bytes")


def _held(sizes: DataFrame, slots: int) -> dict[int, int]:
    """The bytes of every slot; there are only ``slots`` rows to fetch."""
    return dict.fromkeys(range(slots), 0) | {row.virtual_slot: row.bytes for row in sizes.collect()}


def sharded(docs: DataFrame, shards: int, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Where every row of ``docs`` goes: ``id, size, text_crc32, virtual_slot, shard, slot``.

    ``size`` is the UTF-8 bytes of the text plus one, and a null text counts as
    an empty one. Shards get near equal sizes. Equal texts share a slot, so
    that copies can be removed within a shard; a text that alone fills over
    half a shard is dealt by id instead. ``slot`` numbers the rows of a shard
    from 0 without gaps. Ids may be null or repeated; rows that are equal in id
    and text are numbered in any order. Other columns are ignored.
    """
    sized = written(
        docs.select(
            F.col(id).alias("id"),
            (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
            F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text_key"),
        ),
        "sizes",
    )
    total = sized.agg(F.sum("size")).first()[0] or 0
    # At most two texts for each shard can be this large.
    large = sized.groupBy("text_key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > total / shards / 2)
    spread = F.when(F.col("bytes").isNotNull(), F.struct("id"))
    placed = sized.join(F.broadcast(large), "text_key", "left").withColumn("virtual_slot", virtual_slot("text_key", spread)).drop("bytes")
    slot_map = first_map(slot_bytes(placed), shards).select("virtual_slot", "shard")
    placed = placed.join(F.broadcast(slot_map), "virtual_slot").withColumn("part", F.pmod(F.xxhash64("id", "text_key", F.lit(3)), F.lit(_PARTS)))
    return _numbered(placed).select(F.col("id").alias(id), "size", "text_crc32", "virtual_slot", "shard", "slot")


def _numbered(placed: DataFrame) -> DataFrame:
    """Adds ``slot``: parts of a shard follow each other, and only the rows within a part are ordered."""
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "part").count()
    offsets = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "text_key"))
    return placed.join(F.broadcast(offsets), ["shard", "part"]).withColumn("slot", (F.col("offset") + within - 1).cast("long"))
