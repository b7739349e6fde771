"""The command line runs prepare, train, a scheduled scoring run and inspect in order."""

from __future__ import annotations

from borrowlens.__main__ import main
from borrowlens.sources.predictions import read_predictions
from borrowlens.sources.tables import scoring_messages
from tests.conftest import table_dir


def test_command_line_jobs(spark, tmp_path):
    folder = table_dir("sf0.001")
    run = str(tmp_path)
    main(["prepare", "--raw", folder, "--output", f"{run}/prepared"])
    main(["train", "--prepared", f"{run}/prepared", "--model", f"{run}/model"])
    score = ["score", "--model", f"{run}/model", "--table", f"{run}/table", "--checkpoints", f"{run}/checkpoints"]
    main(score + ["--topic", folder, "--glob", "scoring_messages.parquet", "--until-idle"])
    main(score + ["--topic", folder, "--glob", "scoring_messages.parquet", "--until-idle"])
    main(["inspect", "--table", f"{run}/table", "--rows", "5"])
    assert read_predictions(spark, f"{run}/table").count() == scoring_messages(spark, folder).count()
    assert spark.read.parquet(f"{run}/prepared").count() > 0
