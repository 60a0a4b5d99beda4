import pytest
from pyspark.errors import AnalysisException

from tests.support import bag
from threadlens.llm import queries
from threadlens.llm.__main__ import main


def test_job_writes_output_and_refuses_to_overwrite(spark, test_data, tmp_path):
    sf_dir = str(test_data / "sf0.001")
    output_path = str(tmp_path / "texts")
    main(["extract", sf_dir, output_path])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["extract", sf_dir, output_path])
    assert bag(spark.read.parquet(output_path)) == bag(
        queries.page_texts(spark, sf_dir)
    )


def test_help_includes_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "The main text of each web page." in capsys.readouterr().out
