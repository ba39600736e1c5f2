"""The command-line entry point runs a job and writes its result."""

import os
import tempfile

from conftest import data_dir
from feedpulse.__main__ import main
from feedpulse.plans import catalog, counts


def test_cli_writes_the_job_result(spark, capsys):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    main(["language_counts", data_dir("sf0.001"), out])
    written = {tuple(r) for r in spark.read.parquet(out).collect()}
    assert written == {tuple(r) for r in counts.language_counts(spark, data_dir("sf0.001")).collect()}
    main(["--list"])
    assert set(capsys.readouterr().out.split()) == set(catalog())


def test_cli_leaves_no_intermediate_results(spark):
    scratch, out = spark.conf.get("spark.checkpoint.dir"), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    before = set(os.listdir(scratch))
    main(["distinct_posts", data_dir("sf0.001"), out])
    assert set(os.listdir(scratch)) <= before
    assert spark.read.parquet(out).count() > 0
