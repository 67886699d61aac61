"""Tests for every stage of the corpus pipeline. All texts, including the insults, are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from metrotrek.llm.tokens import read_token_files
from tests.llm.brute_force import make_prose

BENCHMARK_ITEM = make_prose(999, 30)


@pytest.fixture
def source(spark, tmp_path):
    """Return an input directory with a benchmark and labels marking ids 100 to 104 as toxic and 10 to 39 as clean."""
    labels = [(n, int(n >= 100)) for n in [*range(10, 40), *range(100, 105)]]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, corpus, source, output):
    clean = [(n, make_prose(n, 100), "web" if n < 36 else "wiki") for n in range(40)]
    toxic = [(n, f"dolt {make_prose(n, 100)} nitwit dolt") for n in range(100, 108)]
    duplicates = [
        (200, make_prose(1, 100).title()[:1] + make_prose(1, 100)[1:]),
        (201, make_prose(1, 100)),
    ]
    contaminated = [(300, f"So {BENCHMARK_ITEM}")]
    corpus([*clean, *toxic, *duplicates, *contaminated]).write.parquet(
        f"{source}/documents.parquet"
    )
    result = corpus_pipeline.run(spark, source, output)
    stage_outputs = [
        spark.read.parquet(f"{output}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    ids_by_stage = [sorted(row.doc_id for row in df.collect()) for df in stage_outputs]
    assert ids_by_stage[:3] == [
        [*range(40), 200, 201, 300],
        [*range(40), 300],
        [*range(40)],
    ]
    assert (
        Counter(Counter(ids_by_stage[3]).values()) == {1: 28, 3: 4}
        and ids_by_stage[4] == ids_by_stage[3]
    )
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert read_token_files(spark, f"{output}/tokens").count() == result.count() == 40


@pytest.mark.parametrize(("position", "rows"), list(enumerate([16, 9, 16, 12, 15])))
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, odd, corpus, source, scalable_writes, position, rows
):
    _, stage = corpus_pipeline.STAGES[position]
    result = stage(spark, odd, source)
    assert len(result.collect()) == rows
    assert stage is corpus_pipeline.encode_tokens or result.dtypes == odd.dtypes
    assert stage(spark, corpus([]), source).collect() == []
