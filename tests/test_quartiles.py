"""Quartiles found by rank equal those of Spark's own exact percentile."""

from pyspark.sql import functions as F

from cohortlab.operators.describe import QUARTILES, quartiles_by_rank


def test_quartiles_by_rank(spark):
    rows = [("one", 5.0), ("two", 1.0), ("two", 4.0), ("ties", 2.0), *[("ties", 3.0)] * 9]
    rows += [("many", float(i * i % 1009) / 8) for i in range(3000)] + [("few", float(i % 3)) for i in range(500)]
    values = spark.createDataFrame(rows, "k string, value double").repartition(3)
    counts = values.groupBy("k", "value").agg(F.count("*").alias("c"))
    got = {r.k: (r.q1, r.median, r.q3) for r in quartiles_by_rank(counts, ["k"]).collect()}
    assert got == {r.k: tuple(r.q) for r in values.groupBy("k").agg(F.percentile("value", QUARTILES).alias("q")).collect()}
