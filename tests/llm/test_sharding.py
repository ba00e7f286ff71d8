import heapq
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fitgauge.llm.ranking import assign_ranks
from fitgauge.llm.sharding import assign_shards, build_shard_schedule, write_shards
from fitgauge.sources.scratch import Scratch
from tests.llm.corpus import collect_multiset


def reference_shard_counts(sizes, n_shards):
    """Return group counts by (size, shard) using greedy largest-first assignment with a heap."""
    heap = [(0, shard) for shard in range(n_shards)]
    assignments = Counter()
    for size in sorted(sizes, reverse=True):
        load, shard = heapq.heappop(heap)
        heapq.heappush(heap, (load + size, shard))
        assignments[size, shard] += 1
    return assignments


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 2000), st.integers(1, 90)), st.integers(1, 9))
def test_run_length_schedule_matches_per_group_schedule(counts, n_shards):
    assignments, rank = Counter(), 0
    for size, shards, ends in build_shard_schedule(
        sorted(counts.items(), reverse=True), n_shards
    ):
        assignments.update(
            {(size, shard): n for shard, n in zip(shards, np.diff([rank, *ends]))}
        )
        rank = ends[-1]
    assert assignments == reference_shard_counts(Counter(counts).elements(), n_shards)


def test_edge_case_documents(odd_table, no_coalescing, tmp_path):
    result = assign_shards(odd_table, 4, ["text"], F.octet_length("text"))
    assert result.columns == [*odd_table.columns, "slot"]
    assert collect_multiset(result, "doc_id", "text", "size") == collect_multiset(
        odd_table, "doc_id", "text", "size"
    )
    groups = defaultdict(list)
    for row in result.collect():
        groups[row.text].append((row.shard, row.slot))
    assignments = []
    for text, shard_slots in groups.items():
        shard, first_slot = min(shard_slots)
        assert sorted(shard_slots) == [
            (shard, first_slot + i) for i in range(len(shard_slots))
        ]
        assignments.append(
            (max(len((text or "").encode()), 1) * len(shard_slots), shard)
        )
    assert Counter(assignments) == reference_shard_counts(
        [size for size, _ in assignments], 4
    )

    write_shards(result, str(tmp_path / "shards"))
    for shard in range(4):
        part_files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for path in part_files
            for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots and slots == list(range(len(slots)))


def test_ranking_distributes_tied_rows_across_partitions(spark, no_coalescing):
    df = spark.range(9000).selectExpr("if(id < 8000, 0, id % 3) AS kind", "0 AS value")
    scratch = Scratch(spark)
    result, counts = assign_ranks(df, ["value"], scratch, by="kind")
    assert len(result.inputFiles()) == 8
    assert set(collect_multiset(result, "kind", "rank")) == {
        (k, i) for k, n in counts.items() for i in range(n)
    }
    assert counts.total() == 9000


def test_empty_input(empty_table):
    assert assign_shards(empty_table, 4, ["text"], F.lit(1)).collect() == []
