"""Stored tables outlive the session that wrote them."""

import os
import subprocess
import sys
import tempfile

from tests.conftest import data_dir

RUN = """
import sys
from pyspark.sql import SparkSession
from tallyhouse import jobs
folder, exports = sys.argv[1:]
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
         .config("spark.sql.warehouse.dir", folder + "/warehouse").config("spark.checkpoint.dir", folder + "/shared").getOrCreate())
counts = lambda df: sorted(map(tuple, df.select("table_name", "row_count").collect()))
print("RESULT", counts(jobs.reopen_stored_warehouse(spark, exports)))
print("RESULT", counts(jobs.transform_all(spark, exports)))
for job in (jobs.stage_single_source, jobs.dim_users, jobs.fact_orders, jobs.fact_order_items, jobs.partitioned_fact_export):
    print("RESULT", job.__name__, job(spark, exports).count())
drift = jobs.row_count_drift_monitor(spark, exports)
print("EARLIER", drift.where("previous_row_count IS NOT NULL").count())
print("RESULT", counts(jobs.full_refresh(spark, exports)))
"""


def test_a_second_session_reopens_and_replaces_every_table():
    folder = tempfile.mkdtemp(prefix="run-")
    outputs = []
    for _ in range(2):
        run = subprocess.run(
            [sys.executable, "-c", RUN, folder, data_dir("sf0.001")], capture_output=True, text=True, timeout=300,
            env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)},
        )
        assert run.returncode == 0, run.stderr[-3000:]
        outputs.append(run.stdout.splitlines())
    results = [[line for line in lines if line.startswith("RESULT")] for lines in outputs]
    assert results[0] == results[1]
    assert [line for lines in outputs for line in lines if line.startswith("EARLIER")] == ["EARLIER 0", "EARLIER 7"]
