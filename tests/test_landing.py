"""Landing directory to lake: settled files, empty and broken files, each file once."""

import datetime as dt
import os

import pytest

from ledgerwatch.session import work_dir
from ledgerwatch.sources.landing import scan_landing

AS_OF = dt.datetime(2026, 2, 21, 9, 5, 0, tzinfo=dt.timezone.utc)


def _line(tid, amount="6000.0", account="ACC-001"):
    return ('{"transaction_id":"%s","account_id":"%s","amount":%s,"currency":"MYR",'
            '"merchant_category":"retail","timestamp":"2026-02-21T08:00:00Z"}' % (tid, account, amount))


def _write(folder, name, text, age_seconds):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    t = (AS_OF - dt.timedelta(seconds=age_seconds)).timestamp()
    os.utime(path, (t, t))


def _landing(spark):
    parent = work_dir(spark, "test-landing")
    folder = os.path.join(parent, "landing-zone")
    # Made-up landing files, one per rule of the sync.
    _write(folder, "old.jsonl", _line("o1") + "\n" + _line("o2", '"12.5"') + "\r\n\n", 11)
    _write(folder, "edge.jsonl", _line("e1") + "\n" + _line("e1") + "\n", 10)
    _write(folder, "hot.jsonl", _line("h1") + "\n", 9)
    _write(folder, "empty.jsonl", "", 60)
    _write(folder, "bad.jsonl", _line("b1") + "\n{bad\n", 60)
    _write(folder, "notes.txt", "not data\n", 60)
    _write(folder, "archived/z.jsonl", _line("z1") + "\n", 60)
    return folder


def test_scan_lists_empty_files_and_keeps_carriage_returns(spark):
    listing, lines = scan_landing(spark, _landing(spark))
    paths = {r["path"]: r["size_bytes"] for r in listing.collect()}
    assert paths["landing-zone/empty.jsonl"] == 0 and "landing-zone/archived/z.jsonl" in paths
    assert "landing-zone/notes.txt" not in paths
    old = [r["line"] for r in lines.where("path = 'landing-zone/old.jsonl'").collect()]
    assert len(old) == 3 and any(x.endswith("\r") for x in old) and "" in old


def test_command_line_sync_polls(spark, capsys):
    from ledgerwatch.__main__ import main

    folder = _landing(spark)
    work = work_dir(spark, "test-cli-polls")
    main(["sync", "--every", "0.1", "--runs", "2", "--landing", folder, "--lake", f"{work}/lake", "--ledger", f"{work}/ledger"])
    assert [line for line in capsys.readouterr().out.split("\n") if line.startswith("rows written")] == ["rows written: 5", "rows written: 0"]
    main(["metrics", "--work", work])
    assert "rows_read" in capsys.readouterr().out
