"""Publishing from several jobs at once."""

from concurrent.futures import ThreadPoolExecutor

from apothecary.sinks import latest_versions, publish


def test_jobs_may_publish_under_one_root_at_once(spark, tmp_path):
    names = [f"t{i}" for i in range(24)]
    with ThreadPoolExecutor(8) as jobs:
        list(jobs.map(lambda name: publish({name: spark.range(3)}, str(tmp_path)), names))
    found = {r["table_name"]: r["row_count"] for r in latest_versions(spark, str(tmp_path)).collect()}
    assert found == dict.fromkeys(names, 3)
