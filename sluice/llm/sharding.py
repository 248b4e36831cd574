"""Sharding through fixed virtual slots.

A record's key is hashed into one of a fixed number of slots.  A small map,
stored in versions, says which shard holds which slot.  The first version
spreads the slots so that all shards hold nearly the same number of bytes;
when shards are added or the data change, only the map is edited and only the
records of the moved slots change place.

Slots depend on the key alone, so a group of equal texts, however large, is
spread over many slots.  Everything the driver sees has one row for each slot.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.storage import new_folder, stored
from sluice.sources.tables import read_table

SLOTS = 8192
SHARDS = 40
ROW_BYTES = 16


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a key; a null key has a slot like any other value."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, size: str = "size", slot: str = "virtual_slot") -> dict[int, int]:
    """Bytes in each slot that has records."""
    rows = records.groupBy(slot).agg(F.sum(size).alias("bytes")).collect()
    return {r[slot]: int(r["bytes"] or 0) for r in rows}


def first_map(sizes: Mapping[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """Slot to shard: the largest slots first, each to the shard with the fewest
    bytes, then the fewest slots.  Slots without records are dealt out as well."""
    loads = [(0, 0, s) for s in range(shards)]
    chosen = {}
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        load, count, shard = heapq.heappop(loads)
        chosen[slot] = shard
        heapq.heappush(loads, (load + sizes.get(slot, 0), count + 1, shard))
    return chosen


def rebalanced(current: Mapping[int, int], sizes: Mapping[int, int], shards: int,
               tolerance: float = 0.02) -> dict[int, int]:
    """``current`` edited for new sizes or a new number of shards.

    Slots of shards that no longer exist move first.  Then the fullest shard
    gives the emptiest one its largest slot that fits into half their
    difference, until the two are within ``tolerance`` of the mean or no slot
    fits.  All other slots stay where they are."""
    held: dict[int, set[int]] = defaultdict(set)
    for slot, shard in current.items():
        held[shard].add(slot)
    load = {s: sum(sizes.get(x, 0) for x in held[s]) for s in range(shards)}
    homeless = [x for s in list(held) if s >= shards for x in held.pop(s)]
    for slot in sorted(homeless, key=lambda x: (-sizes.get(x, 0), x)):
        to = min(load, key=lambda s: (load[s], s))
        held[to].add(slot)
        load[to] += sizes.get(slot, 0)
    mean = sum(load.values()) / shards
    while True:
        full, empty = max(load, key=lambda s: (load[s], -s)), min(load, key=lambda s: (load[s], s))
        gap = load[full] - load[empty]
        fitting = [x for x in held[full] if 0 < sizes.get(x, 0) <= gap / 2]
        if gap <= tolerance * mean or not fitting:
            return {slot: shard for shard, own in held.items() for slot in own}
        slot = max(fitting, key=lambda x: (sizes[x], -x))
        held[full].remove(slot)
        held[empty].add(slot)
        load[full] -= sizes[slot]
        load[empty] += sizes[slot]


def save_map(spark: SparkSession, folder: str, version: int, slot_map: Mapping[int, int]) -> DataFrame:
    """Stores a version of the map below ``folder``; earlier versions stay readable."""
    rows = spark.createDataFrame(sorted(slot_map.items()), "virtual_slot int, shard int").coalesce(1)
    rows.write.parquet(f"{folder}/version={version}")
    return read_map(spark, folder, version)


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return (spark.read.schema("virtual_slot int, shard int").parquet(f"{folder}/version={version}")
            .withColumn("map_version", F.lit(version)))


def placed(records: DataFrame, slot_map: DataFrame, key: str) -> DataFrame:
    """Adds each record's shard and its place there, gapless from 0.

    Records are numbered within their slot, and a slot begins where the one
    before it in the same shard ends, so no task handles a whole shard."""
    counts = records.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    begins = (slot_map.join(counts, "virtual_slot")
              .withColumn("_begin", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    number = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(key))
    return (records.withColumn("_number", number)
            .join(F.broadcast(begins), "virtual_slot")  # one row for each slot
            .withColumn("slot", (F.col("_begin") + F.col("_number") - 1).cast("bigint"))
            .drop("_begin", "_number"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard out of 40 of nearly equal size.

    A document counts its text's UTF-8 bytes (none for a null text) and a fixed
    16 bytes.  An empty table gives no rows."""
    documents = read_table(spark, data_dir, "documents", ("doc_id", "text"))
    folder = new_folder(spark, "shards")
    text = F.coalesce("text", F.lit("")).cast("binary")
    records = stored(documents.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), slot_of(F.col("doc_id")).alias("virtual_slot")), folder, "records")
    slot_map = save_map(spark, f"{folder}/map", 1, first_map(slot_sizes(records), SHARDS))
    return placed(records, slot_map, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version")
