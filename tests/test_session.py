"""Session helpers."""

from clickwell.session import run_dir, shuffles_removed


def test_shuffles_are_removed_after_a_write_and_results_stay(spark):
    setting, folder = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", run_dir(spark, "test-session")
    before, rows = spark.conf.get(setting), spark.range(100).repartition(4, "id")
    with shuffles_removed(spark):
        rows.write.parquet(f"{folder}/first")
    assert spark.conf.get(setting) == before
    assert spark.read.parquet(f"{folder}/first").count() == rows.count() == 100
