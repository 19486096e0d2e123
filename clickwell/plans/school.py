"""The students-and-exams join and weighted-score aggregate.

Both sides are filtered before the join (the filters reach the Parquet
scans); Spark chooses the join strategy from the filtered sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.sources.topics import read_table


def young_students(spark: SparkSession, data_dir: str, max_age: int = 20) -> DataFrame:
    return read_table(spark, data_dir, "students").where(F.col("age") < max_age)


def passing_exams(spark: SparkSession, data_dir: str, min_score: float = 60.0) -> DataFrame:
    exams = read_table(spark, data_dir, "exam_results")
    return exams.where(F.col("score1") > min_score).select(
        "student_id", F.col("score1").cast("double").alias("score1"), F.col("score2").cast("double").alias("score2")
    )


def student_exam_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Young students joined to their passing exam rows."""
    students = young_students(spark, data_dir)
    exams = passing_exams(spark, data_dir)
    joined = students.join(exams, students["id"] == exams["student_id"], "inner")
    return joined.select("id", "name", "class", "age", "score1", "score2")


def student_weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per young student, the sum of 0.7 * score1 + 0.3 * score2 over passing exams."""
    pairs = student_exam_join(spark, data_dir)
    weighted = F.col("score1") * F.lit(0.7) + F.col("score2") * F.lit(0.3)
    return pairs.groupBy("id", "name").agg(F.sum(weighted).alias("total_score"))


# Expected results of the jobs above, stated as DuckDB SQL.
STUDENT_EXAMS_SQL = """SELECT s.id, s.name, s.class, s.age, CAST(e.score1 AS DOUBLE) AS score1,
       CAST(e.score2 AS DOUBLE) AS score2
FROM students s JOIN exam_results e ON s.id = e.student_id
WHERE s.age < 20 AND e.score1 > 60"""

WEIGHTED_SCORES_SQL = """SELECT s.id, s.name, sum(CAST(e.score1 AS DOUBLE) * 0.7 + CAST(e.score2 AS DOUBLE) * 0.3) AS total_score
FROM students s JOIN exam_results e ON s.id = e.student_id
WHERE s.age < 20 AND e.score1 > 60
GROUP BY s.id, s.name"""
