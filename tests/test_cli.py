from tallyhouse.cli import main
from tallyhouse.config import fresh_location
from tallyhouse.jobs.stores import finance_daily


def test_report_command_writes_the_job_rows(spark, small_dir):
    out = fresh_location(spark, "cli-report")
    main(["report", "finance_daily", "--feeds", small_dir, "--out", out])
    written = spark.read.parquet(out)
    expected = finance_daily(spark, small_dir)
    assert written.columns == expected.columns
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
