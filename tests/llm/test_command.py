from bidwright.llm.__main__ import main
from bidwright.sources.stored import read_published
from tests.llm.support import read_parquet_rows


def test_cli_runs_query_by_name(spark, small_dir, tmp_path):
    main(["benchmark_contamination", small_dir, "--output", str(tmp_path)])
    assert read_published(spark, str(tmp_path)).count() == len(
        read_parquet_rows(small_dir, "documents")
    )
