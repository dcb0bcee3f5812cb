"""The command line runs a job and writes its result."""

import tempfile

from starlens.__main__ import job_names, main


def test_lists_every_job(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "report_customers" in listed


def test_writes_the_result(spark, data_root):
    out = f"{tempfile.mkdtemp(prefix='run-')}/result"
    main(["revenue_by_country", f"{data_root}/sf0.001", out])
    written = spark.read.parquet(out)
    assert written.columns[:2] == ["country", "customers"]
    assert written.count() > 0
