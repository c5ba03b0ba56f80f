from collections import defaultdict
from itertools import product
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyworks.llm import corpus as corpus_module
from tallyworks.llm.sharding import fisher_yates, write_shuffled_shards
from tests.llm.corpora import DOCUMENTS_SCHEMA, make_document
from tests.support import to_multiset


def test_fisher_yates_matches_sequential_swaps(table):
    rng = Random(0)
    swap_targets = [*product(*map(range, range(1, 5))), [0], [0, *range(299)]]
    swap_targets += [[rng.randint(0, i) for i in range(size)] for size in (2, 17, 500)]
    swaps = [
        (bucket, i, j)
        for bucket, targets in enumerate(swap_targets)
        for i, j in enumerate(targets)
    ]
    positions = dict(fisher_yates(table(swaps, "bucket int, i int, j int")).collect())
    for bucket, targets in enumerate(swap_targets):
        permutation = list(range(len(targets)))
        for i, j in enumerate(targets):
            permutation[i], permutation[j] = permutation[j], permutation[i]
        assert [permutation[position] for position in positions[bucket]] == sorted(
            permutation
        )


def test_shards_are_balanced_contiguous_shuffled_and_deterministic(corpus, tmp_path):
    docs = corpus(["same text"] * 500 + [f"text {n}" for n in range(503)])

    def write_shards(df, name, seed=0):
        return write_shuffled_shards(
            df, str(tmp_path / name), 7, seed=seed, bucket_bytes=20_000
        )

    sharded_df = write_shards(docs, "first")
    slots_by_shard = defaultdict(list)
    for shard, slot in sharded_df.select("shard", "slot").collect():
        slots_by_shard[shard].append(slot)
    assert sorted(slots_by_shard) == list(range(7))
    assert set(map(len, slots_by_shard.values())) == {143, 144}
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert to_multiset(sharded_df.select("row.*")) == to_multiset(docs)
    files = sorted((tmp_path / "first" / "shard=3").glob("*.parquet"))
    written_slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert len(files) > 1 and written_slots == sorted(slots_by_shard[3])
    correlations = sharded_df.agg(
        F.corr("row.doc_id", "shard"), F.corr("row.doc_id", "slot")
    ).first()
    assert max(map(abs, correlations)) < 0.1
    assert (
        to_multiset(write_shards(docs.repartition(3), "again"))
        == to_multiset(sharded_df)
        != to_multiset(write_shards(docs, "other", 1))
    )


def test_heavily_duplicated_row_is_spread_across_shards(table, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_module, "_COPIES_PER_TASK", 64)
    docs = table(
        [make_document(0, "again")] * 400
        + [make_document(n, "") for n in range(1, 801)],
        DOCUMENTS_SCHEMA,
    )
    sharded_df = write_shuffled_shards(
        docs, str(tmp_path / "shards"), 4, bucket_bytes=10_000
    )
    duplicate_counts = dict(
        sharded_df.filter("row.doc_id = 0").groupBy("shard").count().collect()
    ).values()
    assert sum(duplicate_counts) == 400 and max(duplicate_counts) < 130


def test_edge_case_rows_round_trip_unchanged(odd_docs, tmp_path):
    sharded_df = write_shuffled_shards(odd_docs, str(tmp_path / "shards"), 40)
    assert to_multiset(sharded_df.select("row.*")) == to_multiset(odd_docs)
    assert (
        sharded_df.filter("slot = 0").select("shard").distinct().count()
        == odd_docs.count()
    )


def test_empty_table(no_docs, tmp_path):
    assert write_shuffled_shards(no_docs, str(tmp_path / "shards"), 40).isEmpty()
