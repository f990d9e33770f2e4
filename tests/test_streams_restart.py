"""All stream jobs, stopped after half of the messages and resumed by another
application, end with what one run over everything gives."""

import json
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path


from tests.conftest import canon_rows, dataset
from tillroll.streaming import feed, recommendations

JOBS = {
    f.__name__: f
    for f in [
        feed.late_line_report,
        feed.stream_monthly_sales,
        feed.stream_customer_activity,
        feed.stream_cancellation_alerts,
        recommendations.stream_invoice_recommendations,
    ]
}


def run_jobs(spark, data_dir):
    """The rows of every job; they run at the same time."""
    with ThreadPoolExecutor() as pool:
        tables = {name: pool.submit(job, spark, data_dir) for name, job in JOBS.items()}
    return {name: sorted(canon_rows(table.result().collect())) for name, table in tables.items()}


APPLICATION = """
import json, sys
from pyspark.sql import SparkSession
from tests.test_streams_restart import run_jobs
warehouse, data_dir = sys.argv[1:]
spark = (SparkSession.builder.master("local[4]").config("spark.sql.shuffle.partitions", "4")
         .config("spark.ui.enabled", "false").config("spark.sql.warehouse.dir", warehouse).getOrCreate())
print(json.dumps(run_jobs(spark, data_dir)))
"""


def run_application(warehouse, data_dir):
    done = subprocess.run(
        [sys.executable, "-c", APPLICATION, str(warehouse), str(data_dir)],
        cwd=Path(__file__).parent.parent, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-3000:]
    return {name: [tuple(r) for r in rows] for name, rows in json.loads(done.stdout.splitlines()[-1]).items()}


def test_second_application_resumes(spark, tmp_path):
    source = dataset("sf0.001")
    parts, whole = tmp_path / "parts", tmp_path / "whole"
    messages = spark.read.parquet(f"{source}/line_messages.parquet")
    middle = messages.approxQuantile("msg_offset", [0.5], 0)[0]
    for folder in (parts, whole):
        spark.read.parquet(f"{source}/invoice_lines.parquet").write.parquet(f"{folder}/invoice_lines.parquet")
    messages.write.parquet(f"{whole}/line_messages.parquet")
    messages.filter(f"msg_offset <= {middle}").write.parquet(f"{parts}/line_messages.parquet")
    first = run_application(tmp_path / "warehouse", parts)
    messages.filter(f"msg_offset > {middle}").write.parquet(f"{parts}/line_messages_2.parquet")
    second = run_application(tmp_path / "warehouse", parts)
    want = run_jobs(spark, str(whole))
    assert all(want.values())
    assert first["stream_monthly_sales"] != want["stream_monthly_sales"]
    for name in JOBS:
        assert second[name] == want[name], name


def test_small_files_are_taken_in_together(spark, tmp_path):
    messages = spark.read.parquet(f"{dataset('sf0.001')}/line_messages.parquet")
    messages.repartitionByRange(6, "msg_offset").write.parquet(f"{tmp_path}/line_messages.parquet")
    assert len(list(tmp_path.glob("line_messages.parquet/part-*"))) == 6
    paths = feed.run_ingest(spark, str(tmp_path))
    done = Path(paths.checkpoint("ingest").removeprefix("file:")) / "commits"
    assert [f.name for f in done.iterdir() if f.name.isdigit()] == ["0"]
    assert feed.ingested_lines(paths).count() == feed.ingest_line_messages(spark, dataset("sf0.001")).count()
