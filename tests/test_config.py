"""Shared folders, stream paths and size-checked broadcasts."""

import os
import subprocess
import sys

import pytest

from biblioflow import config
from biblioflow.sources.tables import stream_glob
from tests.conftest import plan_text


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master):
        self.master = master
        self.checkpoint = None

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, folder):
        self.checkpoint = folder


class _Session:
    """Stands in for a session: only the settings the folder rules read."""

    def __init__(self, master, values=()):
        self.conf = _Conf(values)
        self.sparkContext = _Context(master)


def test_shared_folder_comes_from_the_session():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs://nn/shared/"})
    assert config.shared_dir(session) == "hdfs://nn/shared"
    assert config.job_dir(session, "/data/a", "x").startswith("hdfs://nn/shared/biblioflow/jobs/")
    assert config.job_dir(session, "/data/a", "x") != config.job_dir(session, "/data/b", "x")
    assert config.run_dir(session, "x") != config.run_dir(session, "x")


def test_cluster_session_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        config.shared_dir(_Session("yarn"))


def test_local_session_without_shared_folder_gets_its_own():
    session = _Session("local[2]")
    folder = config.shared_dir(session)
    assert os.path.isdir(folder) and config.shared_dir(session) == folder


def test_plain_session_can_write_without_the_setting(tmp_path):
    script = tmp_path / "job.py"
    script.write_text(
        "from pyspark.sql import SparkSession\n"
        "from biblioflow.config import run_dir, shared_dir\n"
        "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "first = shared_dir(spark)\n"
        "spark.range(3).write.parquet(run_dir(spark, 'job'))\n"
        "assert shared_dir(spark) == first\n"
    )
    subprocess.run([sys.executable, str(script)], check=True, timeout=120)


def test_stream_glob_matches_exactly_one_file(tmp_path):
    file = tmp_path / "events.parquet"
    file.write_bytes(b"")
    assert stream_glob(str(file)) == str(file)[:-1] + "[t]"
    assert stream_glob(str(tmp_path)) == str(tmp_path)
    assert stream_glob(str(tmp_path / "*.parquet")) == str(tmp_path / "*.parquet")


def test_broadcast_only_below_the_row_limit(spark):
    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(100).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined_small = big.join(config.broadcast_if_small(small, max_rows=50), "k")
        joined_big = small.join(config.broadcast_if_small(big, max_rows=50), "k")
        assert "BroadcastHashJoin" in plan_text(joined_small)
        assert "BroadcastHashJoin" not in plan_text(joined_big)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
