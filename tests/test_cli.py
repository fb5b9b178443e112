from tabletree.__main__ import main


def test_cli_runs_a_job_and_writes_its_result(spark, sf001, scratch):
    assert main(["trips.class_counts", sf001, "--out", f"{scratch}/counts"]) == 0
    assert spark.read.parquet(f"{scratch}/counts").count() == 4


def test_cli_passes_typed_parameters(spark, sf001, scratch, capsys):
    assert main(["trips.limit_rows", sf001, "--n", "3", "--rows", "5"]) == 0
    out = capsys.readouterr().out
    assert out.count("\n|") >= 4
