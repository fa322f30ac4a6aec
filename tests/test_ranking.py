"""Group numbering when one group holds most rows, against window row_number."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketmart.operators.ranking import number_within_groups


def test_matches_row_number_with_one_hot_group(spark):
    rows = [("hot", i % 97, f"k{i:05d}") for i in range(3000)]
    rows += [(f"g{j}", j, f"k{j:05d}") for j in range(20)]
    # Equal scores in the hot group are ordered by key.
    rows += [("hot", 5, "k99999"), ("hot", 5, "k00000x")]
    df = spark.createDataFrame(rows, "grp string, score int, key string")
    order = [F.col("score").desc(), F.col("key").asc()]
    got = number_within_groups(spark, df, ["grp"], order, partitions=16)
    want = df.withColumn("position", F.row_number().over(
        Window.partitionBy("grp").orderBy(*order)).cast("int"))
    cols = ["grp", "key", "position"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
    parts = got.where(F.col("grp") == "hot").select(F.spark_partition_id()).distinct().count()
    # The hot group was split over several tasks.
    assert parts > 1
