"""Test that each pipeline stage filters the expected documents and leaves clean ones unchanged."""

import corpus_pipeline
from tests.llm import made_up
from tests.llm.made_up import make_text


def test_each_stage_removes_expected_documents(spark, tmp_path):
    clean_rows = [
        (n, make_text(n, 120, lang), lang) for n, lang in enumerate(["aa", "bb"] * 10)
    ]
    # Identical texts with conflicting labels, so neither language meets the confidence threshold.
    ambiguous_rows = [
        (n, make_text(50, 60, "cc"), lang) for n, lang in ((21, "c1"), (23, "c2"))
    ]
    dirty_rows = [
        (30, None),
        (31, " | ".join(made_up.words(31, 80))),
        (32, clean_rows[0][1].capitalize()),
        (33, f"{make_text(33, 200)} {make_text(2, 60)}", None),
        (34, make_text(4, 55)),
    ]
    rows = [*clean_rows, clean_rows[1], *ambiguous_rows, *dirty_rows]
    made_up.make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    placements = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    remaining_ids = [
        sorted(row.doc_id for row in df.collect() if row.doc_id >= 20)
        for df in stage_dfs
    ]
    assert remaining_ids == [[21, 23, 32, 33, 34], [32, 33, 34], [33, 34], [33], [33]]
    final_rows = sorted(stage_dfs[3].select("doc_id", "text", "n_chars").collect())
    assert final_rows == [
        (n, text, len(text)) for n, text, *_ in [*clean_rows, (33, make_text(33, 200))]
    ]
    assert placements.count() == 21


def test_stages_handle_edge_case_rows_and_extra_columns(spark, odd_documents):
    docs = odd_documents
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == odd_documents.dtypes
        docs = spark.createDataFrame(stage(spark, docs, "unused").toArrow())
    assert {row.doc_id for row in docs.collect()} == {7, None, -(2**62), 2**62}


def test_empty_input_returns_no_rows(spark, no_documents, tmp_path):
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
