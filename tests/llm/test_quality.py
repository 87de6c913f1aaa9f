"""Tests for the quality rules against a pure Python reference, and the classifier against held-out labels."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from marginloom.llm import attention, queries
from marginloom.llm.quality_classifier import (
    FEATURES,
    encode_passages,
    fit_quality_classifier,
)
from marginloom.llm.quality_rules import (
    BANDS,
    QualityRules,
    apply_quality_rules,
    fit_references,
    jensen_shannon_distance,
)
from marginloom.operators.frames import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD = r"[^\x20\x09-\x0D]+"


def base_counts(text):
    words = re.findall(WORD, text := text or "")
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = len(
        {
            index + k
            for index, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 100 * repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def shouted(seed, words):
    return " ".join(f"{word.upper()}!!" for word in prose(seed, words).split()) + " "


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (seed, prose(seed, 300, lang), lang)
        for seed in range(40)
        for lang in ("en", "de")
    ]
    rows += [(0, prose(0, 60), "rare"), (0, "la " * 9_000, "en")]
    return fit_references(documents(spark, rows, more="lang string"))


def test_base_counts_match_python_reference(spark):
    half_repeated = " ".join(
        f"w{n}" for n in [*range(15), *range(15), *range(100, 130)]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 49),
        prose(1, 50),
        half_repeated,
        half_repeated[:-5],
        "#a* <b>",
        prose(2, 200_000),
    ]
    docs = documents(spark, enumerate(texts)).withColumns(
        {"lang": lit(None), "N_WORDS": lit("clash")}
    )
    assert apply_quality_rules(docs).orderBy("doc_id").select(
        BASE_COLUMNS
    ).collect() == list(map(base_counts, texts))


def test_jensen_shannon_distance():
    counts = np.array([[2, 2], [1, 0], [1, 0], [0, 0]])
    reference = np.array([[5, 5], [0, 1], [1, 1], [1, 1]])
    distances = jensen_shannon_distance(counts, reference)
    assert distances[:3] == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    ) and np.isnan(distances[3])


def test_references_exclude_low_quality_documents_and_rare_languages(references):
    assert references.languages == ["de", "en"] and "la" not in references.vocabulary
    assert references.bands[:2].sum(axis=1).tolist() == [12_000, 12_000]
    assert references.band_of(1, references.vocabulary.index("the")) == 0
    assert references.band_of(0, references.vocabulary.index("the")) == BANDS


def test_fits_every_eligible_language_or_raises_above_max_references(spark):
    docs = documents(
        spark, [(n, prose(n, 60), f"lang{n}") for n in range(1_100)], more="lang string"
    )
    results = apply_quality_rules(docs, QualityRules(min_reference_words=60)).collect()
    assert len(results) == 1_100 and all(
        row.kept and row.reference_lang == row.lang for row in results
    )
    with pytest.raises(ValueError, match="max_references"):
        fit_references(docs, QualityRules(min_reference_words=60, max_references=1_099))


def test_very_long_words_are_counted_but_excluded_from_vocabulary(spark):
    rows = [(seed, prose(seed, 299) + "y" * 5_000, "en") for seed in range(20)]
    fitted = fit_references(documents(spark, rows, more="lang string"))
    assert fitted.bands[0].sum() == 6_000 and max(map(len, fitted.vocabulary)) < 20


def test_rejects_divergent_documents_and_keeps_mislabelled_languages(spark, references):
    cases = [
        (prose(100, 60), "en", True, "en"),
        (shouted(101, 200), "en", False, "en"),
        (
            " ".join(word for word in prose(102, 600).split() if len(word) > 6),
            "en",
            False,
            "en",
        ),
        (prose(103, 400, "de"), "en", True, "de"),
        (prose(104, 200), None, True, None),
        (shouted(105, 200), "rare", False, None),
    ] * 2
    docs = documents(spark, [(None, *case[:2]) for case in cases], more="lang string")
    result_df = apply_quality_rules(docs, references=references).select(
        "text", "lang", "kept", "reference_lang"
    )
    assert Counter(result_df.collect()) == Counter(cases)


def test_high_spam_volume_does_not_bias_references(spark):
    spam_texts = [shouted(0, 2_000), " $$$ ".join(prose(0, 2_000).split())] * 15
    rows = [
        (doc_id, text, "en")
        for doc_id, text in enumerate(
            [prose(seed, 400) for seed in range(30)] + spam_texts
        )
    ]
    accepted_df = apply_quality_rules(
        documents(spark, rows, more="lang string")
    ).filter("kept")
    assert sorted(row.doc_id for row in accepted_df.collect()) == list(range(30))


def test_short_texts_skip_divergence_checks(spark, references):
    docs = documents(spark, [(1, "### 12 ###", "en")], more="lang string")
    row = apply_quality_rules(docs, QualityRules(min_words=1), references).first()
    assert (row.kept, row.char_distance, row.word_distance) == (True, None, None)


def test_rules_handle_empty_input_and_invalid_utf8(spark):
    assert apply_quality_rules(documents(spark, [], more="lang string")).collect() == []
    # Deliberately corrupted UTF-8.
    malformed_df = spark.sql("SELECT CAST(X'61FF20C3' AS STRING) AS text, 'en' AS lang")
    assert apply_quality_rules(malformed_df).select(
        "n_words", "word_chars"
    ).collect() == [(2, 3)]


def test_rules_agree_with_quality_labels(spark, sample_data):
    verdicts_df = queries.quality_verdicts(spark, sample_data)
    rows = verdicts_df.join(
        queries.load_table(spark, sample_data, "documents"), "doc_id"
    )
    rows = rows.join(
        queries.load_table(spark, sample_data, "labels"), "doc_id", "left"
    ).collect()
    assert all(
        tuple(row[name] for name in BASE_COLUMNS) == base_counts(row.text)
        for row in rows
    )
    assert (
        np.mean([row.kept for row in rows if row.quality == 1 and not row.base_failed])
        > 0.99
    )
    assert np.mean([row.kept for row in rows if row.quality == 0]) < 0.1


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, value.shape)
        for name, value in attention.init_weights(5, rng).items()
    }
    instances = rng.normal(size=(8, 5))
    sizes = np.array([1, 4, 3])
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss(overrides):
        scores = attention.forward(weights | overrides, instances, sizes).scores
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for name, gradient in attention.compute_gradients(
        weights, instances, sizes, labels
    ).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)


def test_passage_encoding_is_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, prose(1, 97), "", prose(2, 500), None]
    features, sizes = encode_passages(pa.array(texts), 96)
    unbatched = np.vstack(
        [encode_passages(pa.array([text], pa.string()), 96)[0] for text in texts]
    )
    assert features.shape == (sizes.sum(), FEATURES) and sizes[-4:].tolist() == [
        2,
        1,
        6,
        1,
    ]
    assert np.array_equal(features, unbatched)


def test_attention_locates_low_quality_passage_from_document_labels(spark):
    def make_text(seed, spam_index):
        return "".join(
            (shouted if index == spam_index else prose)(seed * 100 + index, 20)
            for index in range(10)
        )

    spam_indices = {
        seed: random.Random(seed).randrange(10) if seed % 2 else None
        for seed in range(400)
    }
    docs = documents(
        spark, [(seed, make_text(seed, index)) for seed, index in spam_indices.items()]
    )
    labels = create_local_df(
        spark, [(seed, 1 - seed % 2) for seed in range(300)], "doc_id long, label int"
    )
    classifier = fit_quality_classifier(
        docs, labels, passage_words=20, max_passages=2_500
    )
    held_out = classifier.score(docs.filter("doc_id >= 300")).collect()
    assert all(
        (row.score > 0.5) == (spam_indices[row.doc_id] is None) for row in held_out
    )
    assert all(
        np.argmax(row.attention) == spam_indices[row.doc_id]
        for row in held_out
        if row.doc_id % 2
    )

    long_docs = documents(
        spark, [(1, prose(1, 20_000)), (2, prose(1, 20_000) + shouted(2, 2_000))]
    )
    assert [
        row.score > 0.5
        for row in classifier.score(long_docs).orderBy("doc_id").collect()
    ] == [True, False]


def test_classifier_handles_edge_case_rows_and_labels(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one"), (3, "another")]
    docs = documents(spark, rows).withColumns({"score": lit("clash"), "label": lit(7)})
    labels = create_local_df(
        spark,
        [(0, 0), (3, 1), (3, 0), (4, None), (None, 1), (99, 1)],
        "doc_id long, label int",
    )
    classifier = fit_quality_classifier(docs, labels, steps=20)
    scores = [row.score for row in classifier.score(docs).collect()]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert classifier.score(documents(spark, [])).collect() == []
    assert {
        row.score
        for row in fit_quality_classifier(docs, labels.limit(0)).score(docs).collect()
    } == {0.5}


def test_predicts_held_out_labels_without_leakage(spark, large_data, tmp_path):
    labels = queries.load_table(spark, large_data, "labels")
    flipped = when(queries.is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    queries.load_table(spark, large_data, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = (
        queries.quality_scores(spark, str(tmp_path))
        .join(labels, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if row.quality == 1]) > 0.99
    assert np.mean([row.predicted for row in rows if row.quality == 0]) < 0.1
