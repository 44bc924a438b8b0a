from fleetlife.llm.__main__ import main
from fleetlife.sources.tables import read_table


def test_job_writes_artifacts_and_result_to_output_dir(
    spark, tiny_dir, tmp_path, capsys
):
    main(["archive_pages", "--data", tiny_dir, "--output", str(tmp_path)])
    assert "record_type" in capsys.readouterr().out and list(
        tmp_path.glob("archives/*.warc.gz")
    )
    assert (
        spark.read.parquet(f"{tmp_path}/result").count()
        == read_table(spark, tiny_dir, "pages").count()
    )
