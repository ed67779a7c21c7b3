"""Tests for the corpus query CLI."""

import inspect

from tagloom.llm.__main__ import QUERIES, main


def test_writes_query_result_to_target(spark, sample_data, tmp_path):
    main(["nearest_vectors", str(sample_data / "sf0.001"), str(tmp_path / "nearest")])
    assert (
        spark.read.parquet(str(tmp_path / "nearest")).filter("query_id = 0").count()
        == 5
    )


def test_every_query_has_a_docstring():
    assert QUERIES and all(map(inspect.getdoc, QUERIES.values()))
