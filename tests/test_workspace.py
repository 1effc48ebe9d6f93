"""Written state is found again by a later process, and paths follow Spark's filesystem."""

import os
import subprocess
import sys

from ledgerline.sources.files import write_csv
from ledgerline.sources.tables import path_exists

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
SHOW = """
from pyspark.sql import SparkSession
from ledgerline.session import workspace
from ledgerline.sources.tables import path_exists
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", "file://{0}")
spark = spark.config("spark.hadoop.fs.defaultFS", "viewfs://store/")
spark = spark.config("spark.hadoop.fs.viewfs.mounttable.store.link./in", "file://{0}").getOrCreate()
print("FOUND", workspace(spark), path_exists(spark, "/in"), path_exists(spark, "/elsewhere"))
"""


def test_two_processes_share_the_workspace(tmp_path):
    env = os.environ | {"PYTHONPATH": ROOT}
    runs = [subprocess.run([sys.executable, "-c", SHOW.format(tmp_path)], env=env, capture_output=True, text=True) for _ in range(2)]
    found = [[x for x in r.stdout.splitlines() if x.startswith("FOUND")] for r in runs]
    assert found[0] == found[1] == [f"FOUND file://{tmp_path}/ledgerline-workspace True False"], runs[0].stderr[-3000:]


def test_csv_keeps_outer_blanks(spark, tmp_path):
    path = write_csv(spark.createDataFrame([("Negotiation ", " x")], "stage string, note string"), str(tmp_path / "out"), True)
    assert path_exists(spark, path)
    text = next((tmp_path / "out").glob("part-*")).read_text()
    assert text == "stage,note\nNegotiation , x\n"
