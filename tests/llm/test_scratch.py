"""Intermediate tables and what they leave on disk."""

import time

from pyspark.sql import functions as F

from squadmetrics.llm.scratch import written


def test_shuffle_files_go_once_a_table_is_written(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        found = files.getAllFiles()
        return {name for i in range(found.size()) if (name := found.apply(i).getName()).startswith("shuffle_")}

    cleanup = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    setting, before = spark.conf.get(cleanup), shuffled()
    table = written(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    for _ in range(100):
        if not shuffled() - before:
            break
        time.sleep(0.1)
    assert not shuffled() - before
    assert spark.conf.get(cleanup) == setting
    assert table.count() == 7
