import math
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from pyspark import TaskContext

from earshot.llm.groups import compare_in_tiles


@pytest.mark.parametrize(("wave_weight", "waves"), [(math.inf, 1), (17, 4)])
def test_compares_each_pair_once_and_splits_skewed_group_across_waves(
    spark, wave_weight, waves
):
    def emit_pairs(leading, others):
        pairs = product(leading["node"].to_pylist(), others["node"].to_pylist())
        rows = [
            {"a": a, "b": b, "stage": TaskContext.get().stageId()} for a, b in pairs
        ]
        return pa.Table.from_pylist(
            rows, pa.schema(dict.fromkeys(["a", "b", "stage"], pa.int64()))
        )

    rows = [
        ("hot" if node < 64 else "cold", node, node % 2 == 0, 1 / 8)
        for node in range(72)
    ]
    members_df = spark.createDataFrame(
        rows, "key string, node long, leading boolean, weight double"
    ).coalesce(2)
    loads_per_key = Counter()

    def load_members(wave_df):
        keys = {row.key for row in wave_df.collect()}
        loads_per_key.update(keys)
        return members_df.filter(members_df.key.isin(keys))

    compared_pairs = compare_in_tiles(
        members_df,
        ["key"],
        emit_pairs,
        "a long, b long, stage long",
        wave_weight,
        load_members,
    ).collect()

    assert loads_per_key == ({"hot": waves, "cold": 1} if waves > 1 else {})
    assert sorted(row[:2] for row in compared_pairs) == [
        (x[1], y[1]) for x, y in product(rows, rows) if x[2] and x[0] == y[0]
    ]
    pairs_per_wave = Counter(row.stage for row in compared_pairs)
    assert len(pairs_per_wave) == waves
    assert max(pairs_per_wave.values()) < 1.5 * len(compared_pairs) / waves
