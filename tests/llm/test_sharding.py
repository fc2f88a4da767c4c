import pytest
from pyspark.sql import functions as F

from spantrail.llm.sharding import permute, shuffle_into_shards


@pytest.mark.parametrize("rows", [1, 2, 17, 1000])
def test_permutation_and_its_inverse(spark, rows):
    df = spark.range(rows).withColumn("place", permute(F.col("id"), rows, seed=3))
    found = df.withColumn("back", permute(F.col("place"), rows, seed=3, inverse=True)).collect()
    assert sorted(r.place for r in found) == list(range(rows))
    assert all(r.back == r.id for r in found)


def test_shards_are_even_and_without_gaps(spark):
    rows = [(i * 7 % 1001, "x") for i in range(997)] + [(None, None), (None, None), (5, "x")]
    df = spark.createDataFrame(rows, "doc_id long, shard string")
    found = shuffle_into_shards(df, 40, "doc_id").collect()
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(found) == 1000 and len(slots) == 40
    assert all(sorted(s) == list(range(25)) for s in slots.values())
    assert shuffle_into_shards(df.limit(0), 40, "doc_id").count() == 0
