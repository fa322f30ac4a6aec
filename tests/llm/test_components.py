import glob

from marketmart.llm.components import connected_components
from marketmart.session import shared_dir


def test_few_links_leave_few_files(spark):
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    files = lambda: len(glob.glob(shared_dir(spark).removeprefix("file:") + "/rdd-*/part-*"))
    links = spark.createDataFrame([(i, i + 1) for i in range(60) if i % 20], "a long, b long")
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        old = files()
        found = dict(connected_components(spark, links).collect())
        # The distinct links fill 40 files once; the passes after that write one file each.
        assert 40 < files() - old < 60
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert found == {i: (i - 1) // 20 * 20 + 1 for i in range(1, 61)}
