"""Size-balanced sharding using a fixed set of virtual slots.

Each record is hashed by text to a stable slot, so identical texts share a shard. A small, versioned
map assigns slots to shards. Rebalancing or changing the shard count updates that map, and only
records in reassigned slots move. All record processing runs in Spark SQL.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugelake.llm.common.batches import temp_column_name
from gaugelake.sinks.files import FileSystem

SLOTS = 4096
# Rebalancing stops once shard sizes differ by at most this fraction of the mean.
TOLERANCE = 0.001
# Buckets per shard. Each is numbered independently, so no task has to sort a whole shard.
LANES = 1024


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards.

    ``flooding_texts`` holds the hot keys: hashes of texts whose duplicates alone would overfill a
    shard. Their records are hashed by id across all slots. There are fewer hot keys than shards.
    """

    version: int
    shards: int
    shard_of_slot: list[int]
    flooding_texts: list[int]

    @classmethod
    def initial(cls, shards: int, slots: int = SLOTS) -> "SlotMap":
        """Return version 0, which assigns slots to shards round-robin."""
        _validate_shard_count(shards, slots)
        return cls(0, shards, [slot % shards for slot in range(slots)], [])

    def slot(self) -> Column:
        """Return a record's slot."""
        key = _text_hash()
        if self.flooding_texts:
            key = F.when(key.isin(self.flooding_texts), F.xxhash64("doc_id")).otherwise(
                key
            )
        return F.pmod(key, F.lit(len(self.shard_of_slot))).cast("int")

    def shard(self, slot: Column) -> Column:
        """Return a slot's shard. The map is inlined as a single literal to avoid a join."""
        return F.split(F.lit(",".join(map(str, self.shard_of_slot))), ",").cast(
            "array<int>"
        )[slot]


class SlotMapStore:
    """Stores slot map versions as immutable JSON files in a directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._files = FileSystem(spark, path)
        self._path = path.rstrip("/")

    def save(self, slot_map: SlotMap) -> None:
        """Write a new version atomically."""
        target = self._file(slot_map.version)
        if self._files.exists(target):
            raise FileExistsError(
                f"version {slot_map.version} is already stored in {self._path}"
            )
        self._files.publish_text(target, json.dumps(asdict(slot_map)))

    def load(self, version: int | None = None) -> SlotMap | None:
        """Load a version (the latest by default), or return ``None`` if it does not exist."""
        pattern = (
            f"{self._path}/version-*.json" if version is None else self._file(version)
        )
        paths = self._files.glob(pattern)
        return (
            SlotMap(**json.loads(self._files.read_text(paths[-1]))) if paths else None
        )

    def _file(self, version: int) -> str:
        return f"{self._path}/version-{version:08d}.json"


def record_size() -> Column:
    """Return the text's size in UTF-8 bytes (0 if null), plus one byte for a separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def rebalance(docs: DataFrame, current: SlotMap, shards: int | None = None) -> SlotMap:
    """Return the next slot map version, which distributes ``docs`` evenly across ``shards``.

    Returns ``current`` if nothing needs to move. Collects one total per slot to the driver.
    """
    shards = current.shards if shards is None else shards
    _validate_shard_count(shards, len(current.shard_of_slot))
    updated = replace(current, shards=shards, flooding_texts=[])
    sizes = _bytes_by_slot(docs, updated)
    target_size = sum(sizes) / shards
    if hot_slots := [slot for slot, size in enumerate(sizes) if size > target_size]:
        by_hash = docs.where(updated.slot().isin(hot_slots)).groupBy(
            _text_hash().alias("hash")
        )
        hot_keys = by_hash.agg(F.sum(record_size()).alias("bytes")).where(
            F.col("bytes") > target_size
        )
        updated = replace(
            updated, flooding_texts=sorted(row.hash for row in hot_keys.collect())
        )
        sizes = _bytes_by_slot(docs, updated)
    updated = replace(
        updated, shard_of_slot=balance_slots(current.shard_of_slot, sizes, shards)
    )
    return (
        current if updated == current else replace(updated, version=current.version + 1)
    )


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add each record's ``size``, ``virtual_slot`` and ``shard``, without a shuffle."""
    with_slots = docs.withColumns(
        {"size": record_size(), "virtual_slot": slot_map.slot()}
    )
    return with_slots.withColumn("shard", slot_map.shard(F.col("virtual_slot")))


def assign_record_positions(sharded: DataFrame) -> DataFrame:
    """Add a contiguous, zero-based ``position`` within each shard, in pseudorandom order."""
    bucket = temp_column_name("lane")
    offset = temp_column_name("start")
    row_hash = F.xxhash64("doc_id", "virtual_slot")
    bucketed = sharded.withColumn(
        bucket, F.col("shard") * LANES + F.pmod(row_hash, F.lit(LANES))
    )
    preceding = (
        Window.partitionBy("shard")
        .orderBy(bucket)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        bucketed.groupBy("shard", bucket)
        .count()
        .select(
            bucket, F.coalesce(F.sum("count").over(preceding), F.lit(0)).alias(offset)
        )
    )
    row_num = F.row_number().over(
        Window.partitionBy(bucket).orderBy("doc_id", "virtual_slot")
    )
    # The join and the window share one shuffle, unless the offsets are small enough to broadcast.
    numbered = bucketed.join(offsets, bucket).withColumn(
        "position", F.col(offset) + row_num - 1
    )
    return numbered.drop(bucket, offset)


def shard_documents(
    docs: DataFrame, shards: int, map_path: str, slots: int = SLOTS
) -> DataFrame:
    """Rebalance the slot map stored at ``map_path`` for ``docs``, and apply it.

    Adds or replaces ``size``, ``virtual_slot``, ``shard``, ``position`` and ``map_version``.
    ``slots`` is only used when creating a new map. Every row is assigned, even with a null or
    duplicate id, and null text is treated as empty. Empty input produces empty output.
    """
    store = SlotMapStore(docs.sparkSession, map_path)
    stored_map = store.load()
    slot_map = rebalance(docs, stored_map or SlotMap.initial(shards, slots), shards)
    if slot_map != stored_map:
        store.save(slot_map)
    numbered = assign_record_positions(assign_shards(docs, slot_map))
    return numbered.withColumn("map_version", F.lit(slot_map.version))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet directory partitioned by shard; each file holds a range of positions."""
    partitioned = sharded.repartitionByRange("shard", "position")
    partitioned.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)


def balance_slots(
    shard_of_slot: Sequence[int], sizes: Sequence[int], shards: int
) -> list[int]:
    """Greedily move slots to the smallest shard while that reduces a size gap above tolerance."""
    slots_by_shard: list[set[int]] = [set() for _ in range(shards)]
    for slot, shard in enumerate(shard_of_slot):
        slots_by_shard[shard if shard < shards else slot % shards].add(slot)
    loads = [sum(sizes[slot] for slot in slots) for slots in slots_by_shard]
    max_gap = TOLERANCE * sum(loads) / shards

    def find_next_move() -> tuple[int, int, int] | None:
        target, *sources = sorted(range(shards), key=loads.__getitem__)
        for source in reversed(sources):
            gap = loads[source] - loads[target]
            movable = [
                slot for slot in sorted(slots_by_shard[source]) if 0 < sizes[slot] < gap
            ]
            if gap > max_gap and movable:
                return (
                    min(movable, key=lambda slot: abs(gap - 2 * sizes[slot])),
                    source,
                    target,
                )
        return None

    for slot, source, target in iter(find_next_move, None):
        slots_by_shard[source].remove(slot)
        slots_by_shard[target].add(slot)
        loads[source] -= sizes[slot]
        loads[target] += sizes[slot]
    shard_by_slot = {
        slot: shard for shard, slots in enumerate(slots_by_shard) for slot in slots
    }
    return [shard_by_slot[slot] for slot in range(len(sizes))]


def _bytes_by_slot(docs: DataFrame, slot_map: SlotMap) -> list[int]:
    totals = dict(docs.groupBy(slot_map.slot()).agg(F.sum(record_size())).collect())
    return [totals.get(slot, 0) for slot in range(len(slot_map.shard_of_slot))]


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _validate_shard_count(shards: int, slots: int) -> None:
    if not 1 <= shards <= slots:
        raise ValueError(
            f"the number of shards must be between 1 and the {slots} slots"
        )
