"""The command-line entry runs a job and writes its result."""

from storeledger.__main__ import find_job, main
from storeledger.jobs import reports

from helpers import rows_of


def test_cli_writes_the_job_result(spark, small, scratch):
    main(["orders_by_event", small, "--output", f"{scratch}/out"])
    assert rows_of(spark.read.parquet(f"{scratch}/out")) == rows_of(reports.orders_by_event(spark, small))
    assert find_job("warehouse_run").__name__ == "warehouse_run"
