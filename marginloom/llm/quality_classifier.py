"""A quality classifier by multiple-instance learning: a document is a bag of passages, and only documents have labels.

Tasks encode every passage of every text. The model learns which passages decide a label, so a long document with one
bad stretch is not averaged into a good one. Nothing but the text enters a score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64
from xxhash import xxh32_intdigest

from marginloom.llm.attention import AttentionModel
from marginloom.llm.columns import (
    with_arrow_columns,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
)
from marginloom.llm.words import Texts, compute_histograms
from marginloom.workspace import materialize

# A passage's features: the shares of its bytes, hashed words and word lengths, three repetition rates, and its size.
_BYTE_BINS = 144
_WORD_BINS = 256
_LENGTH_BINS = 16
FEATURES = _BYTE_BINS + _WORD_BINS + _LENGTH_BINS + 4

_BIN_OF_BYTE = bytes(byte if byte < 128 else 112 + byte // 8 for byte in range(256))


def _is_duplicate_in_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each 32-bit value has already occurred in its group. Codes are given out in order of first appearance."""
    codes = pa.array(groups << 32 | values).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def encode_passages(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per passage, and the passages per text.

    A text is cut into equal passages of at most ``passage_words`` words. One without words is a single passage.
    """
    words = Texts.of(texts).split()
    sizes = np.maximum(-(-words.counts // passage_words), 1)
    firsts = lengths_to_offsets(sizes)[:-1]
    owners = words.owners
    total = sizes.sum()
    passages = (
        firsts[owners]
        + (np.arange(len(words)) - words.offsets[owners])
        * sizes[owners]
        // words.counts[owners]
    )
    n_words = np.bincount(passages, minlength=total)
    byte_starts = np.append(words.starts, 0)[lengths_to_offsets(n_words)[:-1]]
    byte_starts[firsts] = words.texts.offsets[:-1]
    n_bytes = np.diff(byte_starts, append=len(words.texts.content))

    codes, vocabulary = words.encode(lower=True)
    hashes = np.fromiter(
        map(xxh32_intdigest, vocabulary.to_numpy(zero_copy_only=False)), np.uint32
    )[codes]
    before = np.roll(hashes, 1)
    before[words.offsets[:-1][words.counts > 0]] = 0
    repeats = (
        hashes == before,
        _is_duplicate_in_group(passages, hashes),
        _is_duplicate_in_group(owners, before * np.uint32(31) + hashes),
    )
    by_word = np.column_stack(
        [
            compute_histograms(passages, hashes % _WORD_BINS, (total, _WORD_BINS)),
            compute_histograms(
                passages,
                np.minimum(words.ends - words.starts, _LENGTH_BINS) - 1,
                (total, _LENGTH_BINS),
            ),
            *(
                np.bincount(passages[is_repeat], minlength=total)
                for is_repeat in repeats
            ),
        ]
    )
    by_byte = compute_histograms(
        np.repeat(np.arange(total), n_bytes),
        words.texts.translate(_BIN_OF_BYTE),
        (total, _BYTE_BINS),
    )
    shares = [
        counts / np.maximum(n, 1)[:, None]
        for counts, n in ((by_byte, n_bytes), (by_word, n_words))
    ]
    return (
        np.column_stack([*map(np.sqrt, shares), np.log1p(n_words) / 2]).astype(
            np.float32
        ),
        sizes,
    )


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model and the passage length that it expects."""

    model: AttentionModel
    passage_words: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, from 0 to 1, and ``attention``, the weight of each of the text's passages in order.

        Every row stays, repeats included, and is scored alone over its whole text. A null or empty text is one passage
        without words. Input columns of these names are replaced, and an empty table gives no rows.
        """
        shared = docs.sparkSession.sparkContext.broadcast(self)

        def compute(texts: pa.Array) -> dict[str, object]:
            features, sizes = encode_passages(texts, shared.value.passage_words)
            found = shared.value.model.apply(features, sizes)
            weights = pa.ListArray.from_arrays(
                lengths_to_offsets(sizes).astype(np.int32), found.attention
            )
            return {"score": found.scores.astype(np.float64), "attention": weights}

        return with_arrow_columns(
            docs, "score double, attention array<float>", compute, "text"
        )


def _build_training_bags(
    docs: DataFrame, labels: DataFrame, passage_words: int, max_documents: int
) -> DataFrame:
    """The encoded passages of the labelled documents whose ids hash lowest. Texts are joined without a shuffle."""
    drawn = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("lot", xxhash64("doc_id"))
        .orderBy("lot")
        .limit(max_documents)
    )
    texts = docs.select("doc_id", "text").join(broadcast(drawn), "doc_id")

    def encode(texts: pa.Array) -> dict[str, object]:
        features, sizes = encode_passages(texts, passage_words)
        return {
            "passages": sizes,
            "features": to_binary_array(
                features.ravel(), lengths_to_offsets(sizes) * features[0].nbytes
            ),
        }

    distinct = texts.groupBy("lot", "label").agg(F.max("text").alias("text"))
    return materialize(
        with_arrow_columns(
            distinct, "passages long, features binary", encode, "text"
        ).drop("text")
    )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    passage_words: int = 96,
    max_documents: int = 5_000,
    max_passages: int = 40_000,
    steps: int = 600,
) -> QualityClassifier:
    """Learn from ``labels``, which has ``doc_id`` and a ``label`` of 0 or 1.

    Training takes whole documents, in the order of a hash of their ids, up to ``max_documents`` documents and
    ``max_passages`` passages (1.7 kB each). It passes over any that alone would take a tenth of those passages.

    Null labels and labels without a document are ignored, conflicting ones are averaged, and of several texts with one
    id the greatest is used. With no usable label every score is 0.5.
    """
    labels = labels.select("doc_id", col("label").cast("int"))
    bags = _build_training_bags(docs, labels, passage_words, max_documents).filter(
        col("passages") * 10 <= max_passages
    )
    drawn = bags.select("lot", "passages").toArrow().sort_by("lot")
    fitting = np.count_nonzero(np.cumsum(drawn["passages"].to_numpy()) <= max_passages)
    if fitting < drawn.num_rows:
        bags = bags.filter(col("lot") < drawn["lot"][fitting].as_py())
    sample = bags.toArrow().sort_by("lot")
    features = (
        flatten_bytes(sample["features"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, FEATURES)
    )
    model = AttentionModel.fit(
        features, sample["passages"].to_numpy(), sample["label"].to_numpy(), steps
    )
    return QualityClassifier(model, passage_words)
