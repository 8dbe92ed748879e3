import pytest

from tallyhouse.__main__ import main
from tallyhouse.catalog import jobs
from tallyhouse.plans.schema import FACT_INTERNET_SALES


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_command_writes_output_and_fails_if_path_exists(spark, small_dir, target):
    args = ["run", "seller_commission", small_dir, "--output", target]
    main(args)
    assert spark.read.parquet(target).count() == 1
    with pytest.raises(Exception, match="already exists"):
        main(args)
