from pyspark.sql import functions as F

from sluice.operators.membership import possible_matches, rows_with, rows_without


def test_rows_are_told_by_their_keys(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, None), (2, "c")]
    table = spark.createDataFrame(rows, "id long, name string").withColumn("text", F.lit("some text"))
    keys = spark.createDataFrame([(1, "a"), (None, "a"), (None, "a"), (3, "c")], "id long, name string")
    kept = [(r.id, r.name) for r in rows_with(table, keys, ["id", "name"]).collect()]
    left = [(r.id, r.name) for r in rows_without(table, keys, ["id", "name"]).collect()]
    assert sorted(kept, key=str) == sorted([(1, "a"), (1, "a"), (None, "a")], key=str)
    assert sorted(left, key=str) == sorted([(1, "b"), (None, None), (2, "c")], key=str)
    assert rows_with(table, keys.limit(0), ["id", "name"]).count() == 0
    assert rows_without(table, keys.limit(0), ["id", "name"]).count() == len(rows)


def test_few_rows_need_a_join(spark):
    rows, keys = spark.range(200_000), spark.range(0, 200_000, 40)
    assert 5_000 <= possible_matches(rows, keys, ["id"]).count() < 5_200
    assert rows_with(rows, keys, ["id"]).count() == 5_000
    assert rows_without(rows, keys, ["id"]).count() == 195_000
