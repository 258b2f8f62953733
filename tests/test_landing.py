"""Tests that streaming ingestion of many small files keeps the task count low."""

from tests.support import count_tasks_by_stage
from tillhouse.plans.loading.lake import Lake
from tillhouse.streaming.ingest import start_upload_ingest


def test_file_listing_does_not_launch_one_task_per_file(spark, tmp_path):
    session = spark.newSession()
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    session.conf.set(conf_key, "10000")
    lake = Lake(session, str(tmp_path / "lake"))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for file_index in range(150):
        (landing_dir / f"{file_index}.csv").write_text("header\n")
    query = start_upload_ingest(lake, str(landing_dir))
    assert [active.id for active in session.streams.active] == [query.id]
    query.awaitTermination()
    assert max(count_tasks_by_stage(session, str(query.runId))) < 150
    assert lake.file_log.read().count() == 150
    assert session.conf.get(conf_key) == "10000"
