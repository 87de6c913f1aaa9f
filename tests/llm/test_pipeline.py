"""Tests for the corpus pipeline, using sample documents with injected synthetic cases."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from marginloom.llm.queries import load_table
from marginloom.operators.frames import create_local_df


def make_data_folder(spark, sample_data, data_dir, docs):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    for name in ("labels", "benchmark"):
        load_table(spark, sample_data, name).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def test_each_stage_filters_only_expected_documents(spark, sample_data, tmp_path):
    docs = load_table(spark, sample_data, "documents")
    labelled_df = docs.join(load_table(spark, sample_data, "labels"), "doc_id")
    high_quality_rows = (
        labelled_df.filter("quality = 1 AND lang = 'en' AND n_chars > 3000")
        .orderBy("doc_id")
        .take(12)
    )
    # Reversing the word order preserves the quality of the source texts without creating near-duplicates.
    clean_text, base_text = (
        " ".join(" ".join(row.text for row in rows).split()[::-1])
        for rows in (high_quality_rows[1:], high_quality_rows[:1])
    )
    benchmark_text = (
        load_table(spark, sample_data, "benchmark")
        .orderBy(length("text").desc())
        .first()
        .text
    )
    texts = [
        clean_text,
        clean_text,
        clean_text + " end",
        f"{base_text[:2500]} {benchmark_text}",
        None,
        "",
        "spam " * 200,
    ]
    injected_rows = [
        (10_000 + n, text, "en", None, None) for n, text in enumerate(texts)
    ]
    docs = docs.union(
        create_local_df(spark, [injected_rows[0], *injected_rows], docs.schema)
    )
    docs = docs.withColumns(
        {"kept": lit("mine"), "score": lit(-1), "row": lit(1), "fingerprint": lit(2)}
    )

    pieces = corpus_pipeline.run(
        spark,
        make_data_folder(spark, sample_data, tmp_path, docs),
        str(tmp_path / "out"),
    )

    stages = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    remaining_ids = [
        sorted(row.doc_id - 10_000 for row in stage.filter("doc_id >= 10000").collect())
        for stage in stages
    ]
    assert remaining_ids == [[0, 0, 1, 2, 3], [0, 0, 1, 2, 3], [0, 3], [0]]
    assert (
        all(stage.dtypes == docs.dtypes for stage in stages)
        and stages[-1].exceptAll(docs).isEmpty()
    )
    assert {row.doc_id for row in pieces.collect()} == {
        row.doc_id for row in stages[-1].collect()
    }
    assert stages[-1].count() == pytest.approx(0.75 * docs.count(), rel=0.1)


def test_empty_input_produces_empty_output(spark, sample_data, tmp_path):
    data_dir = make_data_folder(
        spark,
        sample_data,
        tmp_path,
        load_table(spark, sample_data, "documents").limit(0),
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
