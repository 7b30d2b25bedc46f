"""The command line runs a job over a folder and writes its rows."""

import os
import tempfile

from replaylens.__main__ import main, report_names
from tests.compare import data_folder


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "player_match_stats" in out and "run_batch" in out
    assert "build_tables" in report_names()


def test_query_writes_parquet(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "entry_kills")
    assert main(["query", "entry_kills", data_folder("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).count() > 0


def test_unknown_job_is_refused():
    assert main(["query", "no_such_job", "/nowhere", "/nowhere"]) == 2


def test_run_batch_with_roster_winners(spark, capsys):
    store = os.path.join(tempfile.mkdtemp(prefix="cli-store-"), "replays")
    assert main(["run-batch", "--winner-method", "roster", data_folder("sf0.001"), store]) == 0
    assert "matches stored" in capsys.readouterr().out
    rounds = spark.read.parquet(os.path.join(store, "rounds"))
    assert "winner_team_name" in rounds.columns and rounds.count() > 0
