"""Gap-free IDs equal a global row_number and ignore input order and layout."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from kinlink.operators.numbering import assign_gap_free_ids

COLS = ["a", "b"]


def _rows(seed, n=400):
    rnd = random.Random(seed)
    pick = [None, "", "a", "b", "B", "ß", "é", "a;b", " a"]
    texts = [p for p in pick if p is not None]
    return list({(rnd.choice(pick), rnd.choice(texts) + str(rnd.randint(0, 30)) if rnd.random() > 0.2 else None)
                 for _ in range(n)})


def test_equals_row_number_for_any_layout(spark):
    rows = _rows(1)
    expected = None
    for parts, seed in [(1, 0), (3, 1), (7, 2)]:
        random.Random(seed).shuffle(rows)
        df = spark.createDataFrame(rows, "a string, b string").repartition(parts)
        got = sorted(tuple(r) for r in assign_gap_free_ids(df, COLS, num_partitions=parts + 2).collect())
        ref = df.select(
            F.row_number().over(Window.orderBy(F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()))
            .cast("bigint").alias("customer_id"), *COLS)
        assert got == sorted(tuple(r) for r in ref.collect())
        expected = expected or got
        assert got == expected
    ids = [g[0] for g in expected]
    assert ids == list(range(1, len(rows) + 1))


def test_start_offset(spark):
    df = spark.createDataFrame([("x", "1"), ("y", "2")], "a string, b string")
    assert [r[0] for r in assign_gap_free_ids(df, COLS, start=41).orderBy("customer_id").collect()] == [41, 42]


def test_rows_are_numbered_apart_for_each_value(spark):
    rows = [(*row, [d for d in "xyz" if i % 3 != "xyz".index(d)] if i % 5 else []) for i, row in enumerate(_rows(3))]
    df = spark.createDataFrame(rows, "a string, b string, day array<string>").repartition(3)
    got = assign_gap_free_ids(df, COLS, num_partitions=5, each="day")
    window = Window.partitionBy("day").orderBy(F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first())
    ref = df.withColumn("day", F.explode("day")).select(F.row_number().over(window).cast("bigint").alias("customer_id"), *COLS, "day")
    assert sorted(map(str, got.select(*ref.columns).collect())) == sorted(map(str, ref.collect()))
