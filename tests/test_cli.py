"""The command-line runner prints a job's result."""

from __future__ import annotations

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_runner_prints_summary(data_root):
    done = subprocess.run(
        [sys.executable, "-m", "tesela", "trips_summary", os.path.join(data_root, "sf0.001"), "--cores", "2"],
        cwd=ROOT,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert "avg_distance" in done.stdout and "revenue" in done.stdout


def test_runner_writes_sorted_word_counts(data_root, scratch):
    done = subprocess.run(
        [sys.executable, "-m", "tesela", "write_wordcount_spanish", os.path.join(data_root, "sf0.001"), "--out", scratch],
        cwd=ROOT,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    files = [name for name in os.listdir(scratch) if name.startswith("part-")]
    assert len(files) == 3
    for name in files:
        with open(os.path.join(scratch, name), "rb") as f:
            words = [line.split(b"\t")[0] for line in f]
        assert words and words == sorted(words)


def test_runner_rejects_unknown_jobs(data_root):
    done = subprocess.run(
        [sys.executable, "-m", "tesela", "no_such_job", os.path.join(data_root, "sf0.001")],
        cwd=ROOT,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert done.returncode != 0 and "unknown job" in (done.stderr + done.stdout)
