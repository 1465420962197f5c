"""End-to-end tests that each corpus pipeline stage passes its output to the next."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
    write_documents,
)


def test_removes_injected_defects_and_keeps_clean_documents(
    spark, tmp_path, monkeypatch
):
    clean_texts = {i: generate_text(i, 150, ("aa", "bb")[i % 2]) for i in range(36)}
    rows = [
        (i, f"{text}\nAll rights reserved", ("aa", "bb")[i % 2], f"site{i % 6}")
        for i, text in clean_texts.items()
    ]
    rows += [(100, "404 404 404", "aa", "site0"), (101, clean_texts[2], "aa", "site1")]
    rows += [(102, replace_words(clean_texts[4], 70), "aa", "site1")]
    rows += [
        (200 + i, generate_text("mirrored", 150), "aa", f"site{i}") for i in range(6)
    ]
    result = corpus_pipeline.run(
        spark, write_documents(tmp_path, rows), f"{tmp_path}/out"
    ).collect()

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == DOCUMENT_SCHEMA.names for df in stage_dfs)
    language_filtered, stripped, deduplicated, mixed = (
        df.collect() for df in stage_dfs
    )
    assert {row[0] for row in rows} - {row.doc_id for row in language_filtered} == {100}
    assert len(stripped) == len(language_filtered)
    assert all(
        "rights" not in row.text and row.n_chars == len(row.text) for row in stripped
    )
    assert sorted(row[:2] for row in deduplicated) == [
        *clean_texts.items(),
        (200, generate_text("mirrored", 150)),
    ]
    assert set(mixed) <= set(deduplicated) and len(mixed) == int(
        1.5 * len(deduplicated)
    )
    assert Counter(row.doc_id for row in result) == Counter(row.doc_id for row in mixed)
    assert all(row.n_tokens == len(row.token_ids) >= 150 for row in result)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count() == len(
        result
    )
    with pytest.raises(FileExistsError, match="other documents"):
        corpus_pipeline.run(
            spark, write_documents(tmp_path, rows[1:]), f"{tmp_path}/out"
        )


@pytest.mark.parametrize("corpus", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_schema_is_preserved_between_stages_for_edge_case_and_empty_input(
    spark, corpus
):
    docs = with_conflicting_columns(documents(spark, corpus))
    expected_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = stage(spark, docs, "").checkpoint()
    assert docs.isEmpty() == (not corpus)
