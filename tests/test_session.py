"""Jobs write below the session's shared checkpoint folder, each run in a new folder."""

from flowlake.session import run_dir, shared_dir


def test_run_folders_are_new_and_under_the_checkpoint_dir(spark):
    base = shared_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert configured and base == configured.rstrip("/")
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(base + "/flowlake-runs/job-")
