"""Publishing finished folders, and repeatable weighted route draws."""

import pytest

from airledger.jobs import flights as jobs
from airledger.plans import flight_reports as reports
from airledger.sinks.publish import publish_folders
from tests.oracle import assert_same_rows


def test_publish_skips_unfinished_folders(spark, tmp_path):
    done = str(tmp_path / "dim-time")
    spark.range(10).repartition(3).write.parquet(done)
    no_marker = tmp_path / "no_marker"
    spark.range(5).write.parquet(str(no_marker))
    (no_marker / "_SUCCESS").unlink()
    marker_only = tmp_path / "marker_only"
    marker_only.mkdir()
    (marker_only / "_SUCCESS").write_text("")
    out = {r["folder"]: r for r in publish_folders(spark, [done, str(no_marker), str(marker_only), str(tmp_path / "gone")]).collect()}
    assert out[done]["status"] == "published" and out[done]["rows"] == 10 and out[done]["table_name"] == "dim_time"
    assert out[str(no_marker)]["status"] == "missing_success"
    assert out[str(marker_only)]["status"] == "missing_parts"
    assert out[str(tmp_path / "gone")]["status"] == "missing_folder"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_routes_matches_reference_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same_rows(jobs.sample_routes(spark, base), base, reports.sample_routes_sql())


def test_sample_routes_repeat_for_a_seed_and_skip_zero_weights(spark):
    # Made-up route weights for the test: a zero weight, a NULL weight and one dominant route.
    routes = spark.createDataFrame(
        [("AAA", "BBB", 0), ("AAA", "CCC", None), ("BBB", "AAA", 1000), ("CCC", "AAA", 1)], "Origin string, Dest string, count bigint"
    )
    a = reports.sample_routes(routes, 500, 7).orderBy("draw").collect()
    b = reports.sample_routes(routes, 500, 7).orderBy("draw").collect()
    assert a == b and len(a) == 500
    drawn = {(r["Origin"], r["Dest"]) for r in a}
    assert ("AAA", "BBB") not in drawn and ("AAA", "CCC") not in drawn
    assert sum(1 for r in a if r["Origin"] == "BBB") > 450
