"""Rule-based quality filtering using text statistics and distance from per-language reference distributions.

Each language's reference consists of two histograms built from all of its prose documents: character classes and
common words. Words are grouped into frequency-rank bands so that short documents can populate the bins. A document is
rejected if its Jensen-Shannon distance from either histogram exceeds a length-adjusted threshold.
"""

import math
import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    map_from_entries,
    row_number,
    struct,
    when,
)

from marginloom.llm.columns import (
    with_arrow_columns,
    ddl_to_arrow_schema,
    iter_row_slices,
)
from marginloom.llm.words import Texts, compute_histograms
from marginloom.workspace import ship_library

# Character classes, in order: ASCII character sets, Unicode category groups, and a catch-all.
ASCII_CLASSES = {
    "space": " \t\v\f",
    "line_break": "\n\r",
    "symbol": "#*$%&|<>",
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "stop": ".,;:",
    "exclamation": "!?",
    "punctuation": "\"'()+-/=@[\\]^_`{}~",
}
UNICODE_CLASSES = {
    "wide_lower": ("Ll",),
    "wide_upper": ("Lu", "Lt"),
    "caseless": ("L", "M"),
    "wide_sign": ("P", "N"),
}
CLASSES = (*ASCII_CLASSES, *UNICODE_CLASSES, "other")

# Band k holds the common words with rank in [2^k, 2^(k+1)); an overflow bin holds all other words.
BANDS = 6
COMMON_WORDS = 2**BANDS - 1

# Longer words always go to the overflow bin. In scripts without spaces they are whole sentences.
MAX_COMMON_WORD_LENGTH = 64

# Sampling noise gives n samples a divergence of about chi-square / (8 n ln 2). This bound is far into the upper tail.
_CHI_SQUARE_BOUND = 30

# A document is treated as mislabelled only if its divergence from another language is below this fraction of the limit.
_GOOD_FIT_THRESHOLD = 0.5
_MAX_PROSE_SYMBOLS_PER_WORD = 0.1

_RESULT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, reference_lang string, char_distance double, word_distance double"""
_COUNTS_SCHEMA = "lang string, is_word boolean, item string, n long"
_ALL_WORDS = "words"


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. Distances range from 0 to 1; a tolerance for sampling noise is added to the limits."""

    min_words: int = 50
    max_repeat_percent: float = 50
    max_char_distance: float = 0.25
    max_word_distance: float = 0.25
    min_chars_to_compare: int = 200
    min_words_to_compare: int = 50
    min_reference_words: int = 5_000
    max_references: int = 10_000


def _classify_char(character: str) -> int:
    if character.isascii():
        names = [
            name for name, members in ASCII_CLASSES.items() if character in members
        ]
    else:
        names = [
            name
            for name, prefixes in UNICODE_CLASSES.items()
            if unicodedata.category(character).startswith(prefixes)
        ]
    return CLASSES.index(names[0] if names else "other")


_CLASS_OF_BYTE = bytes(
    _classify_char(chr(byte)) if byte < 128 else len(CLASSES) for byte in range(256)
)


class _Profile:
    """Character and word statistics for a batch of documents."""

    def __init__(self, texts: pa.Array, rules: QualityRules) -> None:
        self.texts = Texts.of(texts)
        self.words = self.texts.split()
        self.codes, vocabulary = self.words.encode()
        self.bare_words = pc.utf8_trim(
            pc.utf8_lower(vocabulary.view(pa.large_string())), string.punctuation
        )
        self.classes = self._count_classes()
        self.repeat_words = self._count_repeat_words()
        too_repetitive = (
            100 * self.repeat_words > rules.max_repeat_percent * self.words.counts
        )
        self.base_failed = (self.words.counts < rules.min_words) | too_repetitive

    def count_of(self, *classes: str) -> np.ndarray:
        return self.classes[:, [CLASSES.index(name) for name in classes]].sum(axis=1)

    def is_prose(self) -> np.ndarray:
        """Flag documents eligible for fitting references, so that one low-quality source cannot dominate a language."""
        few_symbols = (
            self.count_of("symbol") <= _MAX_PROSE_SYMBOLS_PER_WORD * self.words.counts
        )
        few_capitals = self.count_of("upper", "wide_upper") <= self.count_of(
            "lower", "wide_lower", "caseless"
        )
        return ~self.base_failed & few_symbols & few_capitals

    def count_duplicate_lines(self) -> np.ndarray:
        lines = self.texts.split(b"\n")
        has_word = np.searchsorted(self.words.starts, lines.ends) > np.searchsorted(
            self.words.starts, lines.starts
        )
        keys = np.sort((lines.owners << 32 | lines.encode()[0])[has_word])
        return np.bincount(
            keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(self.texts)
        )

    def _count_classes(self) -> np.ndarray:
        classes = self.texts.translate(_CLASS_OF_BYTE).copy()
        non_ascii = (
            self.texts.content.translate(None, bytes(range(128)))
            .decode()
            .encode("utf-32-le")
        )
        code_points, inverse = np.unique(
            np.frombuffer(non_ascii, "<u4"), return_inverse=True
        )
        is_lead_byte = np.frombuffer(self.texts.content, np.uint8) >= 0xC0
        classes[is_lead_byte] = np.array(
            [_classify_char(chr(code_point)) for code_point in code_points], np.uint8
        )[inverse]
        classes_by_doc = np.split(classes, self.texts.offsets[1:-1])
        return np.array(
            [
                np.bincount(doc_classes, minlength=len(CLASSES) + 1)[:-1]
                for doc_classes in classes_by_doc
            ]
        )

    def _count_repeat_words(self) -> np.ndarray:
        doc_indices = self.words.owners
        vocab_size = max(len(self.bare_words), 1)
        trigram_starts = np.flatnonzero(doc_indices[2:] == doc_indices[:-2])
        keys = doc_indices[trigram_starts]
        for offset in range(3):
            if keys.max(initial=0) >= (1 << 62) // vocab_size:
                keys = np.unique(keys, return_inverse=True)[1]
            keys = keys * vocab_size + self.codes[trigram_starts + offset]
        order = np.argsort(keys)
        duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
        repeated_starts = trigram_starts[
            order[np.concatenate([duplicates, duplicates + 1])]
        ]
        is_repeated = np.zeros(len(doc_indices), bool)
        is_repeated[repeated_starts[:, None] + np.arange(3)] = True
        return np.bincount(doc_indices[is_repeated], minlength=len(self.texts))


@dataclass(frozen=True)
class ReferenceHistograms:
    """Histograms with one row per language, plus a final all-language row used only for character comparisons.

    ``pairs`` holds each language's common words as sorted keys, with the language's row index in the high 32 bits and
    the word's index in ``vocabulary`` in the low 32 bits.
    """

    languages: list[str]
    classes: np.ndarray
    bands: np.ndarray
    vocabulary: list[str]
    pairs: np.ndarray
    pair_bands: np.ndarray

    def band_of(
        self, lang_indices: np.ndarray, vocab_indices: np.ndarray
    ) -> np.ndarray:
        """Return each word's rank band in its language, or ``BANDS`` if it is not common in that language."""
        lookup_keys = np.int64(lang_indices) << 32 | vocab_indices
        positions = np.searchsorted(self.pairs[:-1], lookup_keys)
        return np.where(
            self.pairs[positions] == lookup_keys, self.pair_bands[positions], BANDS
        )


def _count_frequencies(
    texts: pa.Array, langs: pa.Array, rules: QualityRules, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    profile = _Profile(texts, rules)
    langs = langs.dictionary_encode()
    doc_langs = np.where(profile.is_prose(), langs.indices.fill_null(-1).to_numpy(), -1)
    word_langs = doc_langs[profile.words.owners]
    has_letter = pc.match_substring_regex(profile.bare_words, r"\pL").to_numpy(
        zero_copy_only=False
    )
    is_candidate = has_letter & (
        pc.binary_length(profile.bare_words).to_numpy() <= MAX_COMMON_WORD_LENGTH
    )
    for lang_index, lang in enumerate(langs.dictionary):
        counts = np.bincount(
            profile.codes[word_langs == lang_index], minlength=len(has_letter)
        )
        seen = np.flatnonzero(counts * is_candidate)
        words = True, profile.bare_words.take(seen), counts[seen]
        totals = (
            False,
            [*CLASSES, _ALL_WORDS],
            [*profile.classes[doc_langs == lang_index].sum(axis=0), counts.sum()],
        )
        for is_word, items, n in words, totals:
            yield pa.record_batch(
                [pa.repeat(lang, len(n)), pa.repeat(is_word, len(n)), items, n], schema
            )


def fit_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> ReferenceHistograms:
    """Build reference histograms per ``lang`` from exact character and word counts over all prose documents.

    Prose documents pass the basic rules, have at most one symbol per ten words, and are not mostly uppercase. Every
    language with at least ``min_reference_words`` words gets a reference of at most 5 kB. ``max_references`` limits the
    broadcast size. Its default exceeds the number of living languages, so going over it suggests that ``lang`` holds
    other data and raises ``ValueError``. Documents with a null language are ignored.
    """
    ship_library(docs.sparkSession)
    schema = ddl_to_arrow_schema(_COUNTS_SCHEMA)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_row_slices(batch["text"]):
                yield from _count_frequencies(
                    batch["text"][rows], batch["lang"][rows], rules, schema
                )

    counts = docs.select("text", col("lang").cast("string")).mapInArrow(
        count_partition, _COUNTS_SCHEMA
    )
    # Spark applies the rank limit within each partition first, so no task ranks a language's whole vocabulary.
    rank = row_number().over(
        Window.partitionBy("lang", "is_word").orderBy(desc("n"), "item")
    )
    lang_stats = (
        counts.groupBy("lang", "is_word", "item")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", rank)
        .where(col("rank") <= COMMON_WORDS)
        .groupBy("lang")
        .agg(
            collect_list(when(col("is_word"), struct("item", "rank", "n"))).alias(
                "common"
            ),
            map_from_entries(
                collect_list(when(~col("is_word"), struct("item", "n")))
            ).alias("totals"),
        )
        .where(col("totals")[_ALL_WORDS] >= max(rules.min_reference_words, 1))
        .orderBy(col("totals")[_ALL_WORDS].desc(), "lang")
        .take(rules.max_references + 1)
    )
    if len(lang_stats) > rules.max_references:
        raise ValueError(
            f"over {rules.max_references} values of lang need a reference; raise max_references"
        )
    vocabulary = sorted({word.item for row in lang_stats for word in row.common})
    word_to_index = {word: index for index, word in enumerate(vocabulary)}
    classes = np.zeros((len(lang_stats) + 1, len(CLASSES)))
    bands = np.zeros((len(lang_stats) + 1, BANDS + 1))
    pair_to_band = {}
    for lang_index, row in enumerate(lang_stats):
        classes[lang_index] = [row.totals[name] for name in CLASSES]
        for word in row.common:
            band = pair_to_band[lang_index << 32 | word_to_index[word.item]] = (
                word.rank.bit_length() - 1
            )
            bands[lang_index, band] += word.n
        bands[lang_index, BANDS] = row.totals[_ALL_WORDS] - bands[lang_index].sum()
    classes[-1] = classes.sum(axis=0)
    pairs, pair_bands = (
        np.array(sorted(pair_to_band.items()), np.int64).reshape(-1, 2).T.copy()
    )
    return ReferenceHistograms(
        [row.lang for row in lang_stats], classes, bands, vocabulary, pairs, pair_bands
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the row-wise base-2 Jensen-Shannon distance, or NaN where either row sums to zero."""
    with np.errstate(divide="ignore", invalid="ignore"):
        p, q = (
            histogram / histogram.sum(axis=1, keepdims=True)
            for histogram in (counts, reference)
        )
        terms = sum(
            np.where(probs == 0, 0, probs * np.log2(2 * probs / (p + q)))
            for probs in (p, q)
        )
    return np.sqrt(np.maximum(terms.sum(axis=1) / 2, 0))


def _compare_histograms(
    counts: np.ndarray, reference: np.ndarray, min_samples: int, max_distance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distance (NaN below ``min_samples``) and the ratio of its divergence to the allowed maximum."""
    sample_sizes = counts.sum(axis=1)
    distances = np.where(
        sample_sizes >= min_samples, jensen_shannon_distance(counts, reference), np.nan
    )
    max_divergence = max_distance**2 + _CHI_SQUARE_BOUND / (
        8 * math.log(2) * np.maximum(sample_sizes, 1)
    )
    return distances, np.nan_to_num(distances**2 / max_divergence)


def _compute_distances(
    profile: _Profile,
    occurrences: np.ndarray,
    rows: np.ndarray,
    ref_indices: np.ndarray,
    references: ReferenceHistograms,
    rules: QualityRules,
) -> np.ndarray:
    """Return the character distance, word distance and larger divergence ratio of ``rows`` against their references.

    ``occurrences`` has one column per common-word occurrence: its document's index in ``rows`` and its vocabulary index.
    """
    bands = compute_histograms(
        occurrences[0],
        references.band_of(ref_indices[occurrences[0]], occurrences[1]),
        (len(rows), BANDS + 1),
    )
    bands[:, BANDS] = profile.words.counts[rows] - bands[:, :BANDS].sum(axis=1)
    char_metrics = _compare_histograms(
        profile.classes[rows],
        references.classes[ref_indices],
        rules.min_chars_to_compare,
        rules.max_char_distance,
    )
    word_metrics = _compare_histograms(
        bands,
        references.bands[ref_indices],
        rules.min_words_to_compare,
        rules.max_word_distance,
    )
    return np.array(
        [char_metrics[0], word_metrics[0], np.maximum(char_metrics[1], word_metrics[1])]
    )


def _evaluate_quality(
    texts: pa.Array,
    langs: pa.Array,
    references: ReferenceHistograms,
    rules: QualityRules,
) -> dict[str, object]:
    profile = _Profile(texts, rules)
    vocab_indices = (
        pc.index_in(
            profile.bare_words, pa.array(references.vocabulary, pa.large_string())
        )
        .fill_null(-1)
        .to_numpy()
    )
    common_positions = np.flatnonzero((vocab_indices >= 0)[profile.codes])
    occurrences = np.array(
        [
            profile.words.owners[common_positions],
            vocab_indices[profile.codes[common_positions]],
        ]
    )
    ref_indices = np.array(
        pc.index_in(langs, pa.array(references.languages, langs.type)).fill_null(
            len(references.languages)
        )
    )
    metrics = _compute_distances(
        profile, occurrences, np.arange(len(texts)), ref_indices, references, rules
    )

    is_outlier = (metrics[2] > 1) & ~profile.base_failed
    outliers = np.flatnonzero(is_outlier)
    occurrences = occurrences[:, is_outlier[occurrences[0]]]
    occurrences[0] = np.searchsorted(outliers, occurrences[0])
    for lang_index in range(len(references.languages) if len(outliers) else 0):
        candidate_metrics = _compute_distances(
            profile,
            occurrences,
            outliers,
            np.full(len(outliers), lang_index),
            references,
            rules,
        )
        is_better = candidate_metrics[2] < np.minimum(
            metrics[2, outliers], _GOOD_FIT_THRESHOLD
        )
        metrics[:, outliers[is_better]], ref_indices[outliers[is_better]] = (
            candidate_metrics[:, is_better],
            lang_index,
        )
    return {
        "n_words": profile.words.counts,
        "word_chars": profile.count_of(*CLASSES)
        - profile.count_of("space", "line_break"),
        "n_symbols": profile.count_of("symbol"),
        "n_dup_lines": profile.count_duplicate_lines(),
        "n_repeat_words": profile.repeat_words,
        "base_failed": profile.base_failed,
        "kept": ~profile.base_failed & (metrics[2] <= 1),
        "reference_lang": pa.array([*references.languages, None], pa.string()).take(
            ref_indices
        ),
        "char_distance": pa.array(metrics[0], from_pandas=True),
        "word_distance": pa.array(metrics[1], from_pandas=True),
    }


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: ReferenceHistograms | None = None,
) -> DataFrame:
    """Evaluate the quality rules on ``text`` and ``lang``. By default, references are fitted on ``docs``.

    Words are split on ASCII whitespace; null text has no words. Adds ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words in repeated trigrams),
    ``base_failed`` (too short or too repetitive), ``char_distance``, ``word_distance`` and the pass flag ``kept``. If
    the text is too short or there is no reference, the distance is null and does not cause a rejection.

    ``reference_lang`` is the language a document was compared with. A document that fails for its own language but
    closely matches another is treated as mislabelled and kept. If ``lang`` is null or has no reference, only characters
    are compared, using the all-language histogram. Every row is returned, including duplicates, and metrics cover the
    full text. Values exactly at a threshold pass. Existing columns with the output names are overwritten, and empty
    input returns no rows.
    """
    broadcast_refs = docs.sparkSession.sparkContext.broadcast(
        references or fit_references(docs, rules)
    )
    lang = col("lang").cast("string")
    return with_arrow_columns(
        docs,
        _RESULT_SCHEMA,
        lambda texts, langs: _evaluate_quality(
            texts, langs, broadcast_refs.value, rules
        ),
        "text",
        lang,
    )
