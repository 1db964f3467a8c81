"""End-to-end CLI tests, from an empty warehouse to a snapshot audit."""

import json
from pathlib import Path

import pytest

from feedhouse import plans
from feedhouse.cli import main
from feedhouse.plans.index import discover_jobs
from tests.feeds import COLUMNS, QUOTED_FORMAT, T0, T1, deliver
from tests.support import to_multiset

FEED = {
    "stage_name": "IN",
    "file_format": QUOTED_FORMAT,
    "columns": COLUMNS,
    "keys": ["k"],
    "load_type": "BULK",
}


def test_add_ingest_pause_and_audit_feed(spark, tmp_path, landing, capsys):
    feeds = [
        {**FEED, "name": name, "source_path": f"{name}/", "destination": f"RAW.{name}"}
        for name in ("stock", "idle")
    ]
    (tmp_path / "feeds.json").write_text(json.dumps(feeds))
    deliver(landing, "stock/a.csv", '1,"a\nb"\n2,too long\n')
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    stage_args = ["--stage", f"IN={landing}"]

    assert main(["add-feeds", str(tmp_path / "feeds.json"), *warehouse_args]) == 0
    assert main(["ingest", "--at", "2020-01-02", *warehouse_args, *stage_args]) == 1
    assert "stock SUCCESS: 1 read, 1 stored" in capsys.readouterr().out
    assert main(["pause", "idle", *warehouse_args]) == 0
    assert main(["ingest", *warehouse_args, *stage_args]) == 0
    assert to_multiset(
        spark.sql("SELECT k, current_flag FROM feedhouse_dev_raw.stock")
    ) == to_multiset([(1, False)])

    snapshot_dir = str(tmp_path / "snapshot")
    output_dir = str(tmp_path / "rejected")
    assert main(["snapshot", snapshot_dir, *warehouse_args, *stage_args]) == 0
    assert (
        main(["run", "copy_rejected_records", snapshot_dir, "--output", output_dir])
        == 0
    )
    assert to_multiset(spark.read.parquet(output_dir)) == to_multiset(
        [(1, "stock/a.csv", 2, "length", "v", "2,too long")]
    )


def test_backfill_stream_and_compact_feed(spark, tmp_path, landing, capsys):
    feed = {
        **FEED,
        "name": "f",
        "source_path": "f/",
        "destination": "RAW.F",
        "active": False,
    }
    (tmp_path / "feeds.json").write_text(json.dumps([feed]))
    warehouse_args = ["--warehouse", str(tmp_path), "--env", "qa"]
    stage_args = ["--stage", f"IN={landing}"]

    def run_cli(*argv: str) -> str:
        assert main(argv) == 0
        return capsys.readouterr().out

    run_cli("add-feeds", str(tmp_path / "feeds.json"), *warehouse_args)
    deliver(landing, "f/old.csv", "1,old\n", T0)
    assert "f/old.csv" in run_cli("files", *stage_args)
    assert "2020-01-02 00:00:00 f SUCCESS" in run_cli(
        "backfill", "f", "--history", *warehouse_args, *stage_args
    )

    deliver(landing, "f/new one.csv", "2,new\n", T1)
    run_cli("resume", "f", *warehouse_args)
    assert "BULK" in run_cli("ingest", "--dry-run", *warehouse_args, *stage_args)
    run_cli("follow", "--once", *warehouse_args, *stage_args)
    run_cli("compact", "RAW.F", *warehouse_args, "--order-by", "k")
    assert to_multiset(
        spark.sql("SELECT k, current_flag FROM feedhouse_qa_raw.f")
    ) == to_multiset([(1, False), (2, True)])
    assert "new" in run_cli("show", "RAW.F", *warehouse_args)
    assert len(run_cli("unused", "RAW.F", *warehouse_args).split()) == 2


def test_unknown_feed_exits_with_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="no feed named x"):
        main(["pause", "x", "--warehouse", str(tmp_path)])


@pytest.mark.parametrize(
    ("fault", "complaint"),
    [
        ({"file_format": "TSV"}, "format is unknown"),
        ({"keys": ["x"]}, "all of them mapped"),
    ],
)
def test_add_feeds_rejects_invalid_config(spark, tmp_path, fault, complaint):
    feed = {**FEED, "name": "f", "source_path": "f/", "destination": "RAW.F", **fault}
    (tmp_path / "feeds.json").write_text(json.dumps([feed]))
    with pytest.raises(SystemExit, match=complaint):
        main(["add-feeds", str(tmp_path / "feeds.json"), "--warehouse", str(tmp_path)])
    assert not list(tmp_path.rglob("*.parquet"))


def test_jobs_are_listed_with_descriptions(capsys):
    main(["jobs"])
    assert (
        "load_full                       Load the customer files as FULL"
        in capsys.readouterr().out
    )


def test_every_job_is_documented():
    readme = Path(plans.__file__).with_name("README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
