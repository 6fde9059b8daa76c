from collections import Counter

from pyspark.sql import functions as F

from ledgerflow.llm.sharding import assign_shards, jump_shard, write_shards


def test_one_more_shard_only_takes_rows(spark):
    keys = spark.range(20000)
    for shards in (1, 2, 9, 24):
        moved = keys.select(jump_shard(F.col("id"), shards).alias("a"), jump_shard(F.col("id"), shards + 1).alias("b"))
        counts = moved.groupBy("a", "b").count().collect()
        assert all(row.a == row.b or row.b == shards for row in counts)
        sizes = Counter()
        for row in counts:
            sizes[row.b] += row["count"]
        assert set(sizes) == set(range(shards + 1))
        assert max(sizes.values()) < 1.25 * 20000 / (shards + 1)


def test_slots_have_no_gaps(table, odd_rows):
    found = assign_shards(table(odd_rows), 3).collect()
    assert len(found) == len(odd_rows)
    for shard in range(3):
        slots = sorted(row.slot for row in found if row.shard == shard)
        assert slots == list(range(len(slots)))
    sizes = {row.doc_id: (row.size, row.text_crc32) for row in found}
    assert sizes[6] == sizes[7] == (8, 0)
    assert sizes[11][0] == 8 + len("é ß 漢字 ok".encode())
    assert assign_shards(table([])).collect() == []


def test_written_shards_hold_all_rows(spark, table, odd_rows, scratch_dir):
    write_shards(table(odd_rows), f"{scratch_dir}/shards", 3)
    assert spark.read.parquet(f"{scratch_dir}/shards").count() == len(odd_rows)
