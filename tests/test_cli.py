"""The command-line entry point runs a job and writes its result."""

import subprocess
import sys
import tempfile

from clickwell.plans import JOBS


def test_cli_writes_a_job_result(spark, tiny):
    out = tempfile.mkdtemp(prefix="clickwell-cli-") + "/scores"
    subprocess.run([sys.executable, "-m", "clickwell", "student_weighted_scores", tiny, "--output", out,
                    "--master", "local[2]"], check=True, capture_output=True, timeout=600)
    written = spark.read.parquet(out)
    assert written.columns == ["id", "name", "total_score"]
    assert written.count() == JOBS["student_weighted_scores"](spark, tiny).count()
