"""Where jobs write when the session names no output folder."""

from types import SimpleNamespace

import pytest

from airledger.session import fresh_dir, output_dir


@pytest.mark.parametrize("master", ["local-cluster[3,2,1024]", "spark://host:7077", "yarn"])
def test_outputs_go_below_the_shared_warehouse_when_executors_are_other_processes(master):
    session = SimpleNamespace(sparkContext=SimpleNamespace(master=master), conf={"spark.sql.warehouse.dir": "file:/shared/warehouse/"})
    assert output_dir(session) == "file:/shared/warehouse/airledger-out"
    assert fresh_dir(session, "trips").startswith("file:/shared/warehouse/airledger-out/trips-")
