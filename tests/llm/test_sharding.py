"""Test that shards are balanced, positions are contiguous and rebalancing moves few records."""

import random
from collections import Counter, defaultdict

import pytest

from gaugelake.llm.sharding import (
    SlotMap,
    SlotMapStore,
    assign_shards,
    shard_documents,
    write_shards,
)
from gaugelake.llm.tables import read_documents
from gaugelake.sinks.scratch import materialize
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
)
from tests.query_plans import physical_plan


def make_variable_length_rows(count):
    rng = random.Random(0)
    return [(n, generate_text(rng, rng.randrange(3, 60))) for n in range(count)]


def collect_and_validate_shards(sharded_df, num_shards, spread):
    """Collect rows, asserting contiguous positions and relative shard size skew within ``spread``."""
    rows = sharded_df.collect()
    positions = defaultdict(list)
    sizes = Counter()
    for row in rows:
        positions[row.shard].append(row.position)
        sizes[row.shard] += row.size
        assert row.size == len((row.text or "").encode()) + 1
    assert sorted(positions) == list(range(num_shards))
    assert all(
        sorted(shard_positions) == list(range(len(shard_positions)))
        for shard_positions in positions.values()
    )
    assert max(sizes.values()) <= (1 + spread) * min(sizes.values())
    return rows


def test_sample_shards_are_balanced_and_colocate_duplicates(
    spark, sample_dir, tmp_path
):
    sharded_df = shard_documents(read_documents(spark, sample_dir), 8, str(tmp_path))
    rows = collect_and_validate_shards(sharded_df, 8, spread=0.002)
    assert len({(row.text, row.shard) for row in rows}) == len(
        {row.text for row in rows}
    )
    assert "Python" not in physical_plan(sharded_df)


def test_hot_key_is_distributed_across_shards(spark, tmp_path):
    rows = make_variable_length_rows(2000) + [
        (-n, "the same text " * 15) for n in range(1, 1001)
    ]
    docs = materialize(make_documents_df(spark, rows))
    collect_and_validate_shards(shard_documents(docs, 8, str(tmp_path)), 8, spread=0.01)
    assert len(SlotMapStore(spark, str(tmp_path)).load().flooding_texts) == 1


def test_rebalancing_updates_slot_map_and_retains_old_versions(spark, tmp_path):
    docs = materialize(make_documents_df(spark, make_variable_length_rows(3000)))
    path = str(tmp_path)

    def compute_assignments(num_shards):
        rows = collect_and_validate_shards(
            shard_documents(docs, num_shards, path), num_shards, spread=0.01
        )
        return {row.doc_id: row.shard for row in rows}

    initial, rerun, scaled_out, _ = map(compute_assignments, (8, 8, 9, 5))
    store = SlotMapStore(spark, path)
    assert initial == rerun and store.load().version == 3
    assert (
        sum(initial[doc_id] != scaled_out[doc_id] for doc_id in initial)
        < len(initial) / 8
    )
    assert (
        dict(assign_shards(docs, store.load(1)).select("doc_id", "shard").collect())
        == initial
    )
    with pytest.raises(FileExistsError):
        store.save(store.load(2))


def test_writes_all_edge_case_rows(spark, tmp_path):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    write_shards(
        shard_documents(docs, 2, str(tmp_path / "map")), str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    collect_and_validate_shards(written_df, 2, spread=2)
    assert collect_row_counts(written_df, "doc_id", "text") == Counter(rows)


def test_rejects_more_shards_than_slots():
    with pytest.raises(ValueError):
        SlotMap.initial(shards=9, slots=8)
