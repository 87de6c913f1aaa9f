"""Licence detection using conditional compression.

Each candidate block is compressed once without a dictionary and once with each template as a raw Zstandard dictionary.
The more of a template the block contains, the closer it gets to that template's maximum byte savings. Compression
cannot distinguish version 2 from version 3, so templates with positive savings are then aligned word by word, and the
exact differences determine the match.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, make_valid_utf8, sort_array, when

from marginloom.llm.columns import with_arrow_columns
from marginloom.llm.license_templates import (
    TRIGGER_WORDS,
    CRITICAL_WORDS,
    NEGATIONS,
    TEMPLATES,
    Template,
)

# Maximum run of non-template words allowed within a notice, such as a copyright holder's name.
MAX_GAP = 8

# Maximum fraction of a template's words that may differ for a notice to be confirmed or reported, respectively.
CONFIRMED_WITHIN, REPORTED_WITHIN = 0.1, 0.3

_WORD = re.compile(r"[0-9]+(?:\.[0-9]+)+|[^\W_]+")
_CONSUMED_WORD = ""
_NOTICES_SCHEMA = """
    notices array<struct<
        license: string, confirmed: boolean, start: int, end: int, saved_bytes: int,
        differences: array<struct<expected: string, found: string>>>>"""


class Match(NamedTuple):
    """An alignment of a template to the word range ``[start, end)`` of a block."""

    license: str
    confirmed: bool
    start: int
    end: int
    saved_bytes: int
    differences: list[tuple[str, str]]
    agreement: int


def _normalize_word(word: str) -> str:
    return word.lower().replace("licenc", "licens")


def _words(text: str) -> list[str]:
    return [_normalize_word(word) for word in _WORD.findall(text)]


def _build_compressor(dictionary: bytes | None = None) -> zstandard.ZstdCompressor:
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        level=6, dict_data=raw_dict, write_content_size=False, write_dict_id=False
    )


def _compressed_size(compressor: zstandard.ZstdCompressor, words: Sequence[str]) -> int:
    # Pad the block because Zstandard does not search for matches in the last bytes of its input.
    return len(compressor.compress(" ".join(words).encode() + bytes(range(1, 17))))


class _Scanner:
    """Licence scanner with one compressor per template. Notices often repeat, so block matches are LRU-cached."""

    def __init__(self, templates: Sequence[Template], cues: Sequence[str]) -> None:
        self.licenses = [template.license for template in templates]
        self.wordings = [_words(template.text) for template in templates]
        self.word_counts = [Counter(words) for words in self.wordings]
        self.cues = set(map(_normalize_word, cues))
        self.pairs = {bigram for words in self.wordings for bigram in pairwise(words)}
        self.reach = 2 * max(map(len, self.wordings))
        self.plain = _build_compressor()
        self.primed = [
            _build_compressor(" ".join(["", *words, " " * 8]).encode())
            for words in self.wordings
        ]
        self.possible = [
            max(self._savings(words)[idx], 1) for idx, words in enumerate(self.wordings)
        ]
        self.best_match = lru_cache(maxsize=4_096)(self._best_match)

    def scan(self, text: str) -> list[tuple]:
        """Return the notices in ``text`` with their character offsets, sorted by start offset."""
        tokens = list(_WORD.finditer(text))
        words = [_normalize_word(token[0]) for token in tokens]
        notices = []
        for start, start_limit, end in list(self._candidate_blocks(words)):
            block = words[start:end]
            while self.cues.intersection(block) and (
                match := self.best_match(tuple(block))
            ):
                word_start = start + match.start
                word_end = start + match.end
                block[match.start : match.end] = [_CONSUMED_WORD] * (
                    word_end - word_start
                )
                if word_start < start_limit:
                    confirmed = match.confirmed and not _is_negated(
                        text, tokens[word_start].start()
                    )
                    char_span = tokens[word_start].start(), tokens[word_end - 1].end()
                    notices.append(
                        (
                            match.license,
                            confirmed,
                            *char_span,
                            match.saved_bytes,
                            match.differences,
                        )
                    )
                    words[word_start:word_end] = [_CONSUMED_WORD] * (
                        word_end - word_start
                    )
        return sorted(notices, key=lambda notice: notice[2])

    def _candidate_blocks(self, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, start_limit, end)`` word offsets for spans of closely spaced template bigrams.

        Long spans are split into blocks that overlap by more than the length of a notice. Every block but the last
        reports only notices that start in its first half, before ``start_limit``.
        """
        spans: list[list[int]] = []
        for position, bigram in enumerate(pairwise(words)):
            if bigram in self.pairs:
                if not spans or position > spans[-1][1] + MAX_GAP:
                    spans.append([position, position])
                spans[-1][1] = position + 3
        for start, end in spans:
            while end - start > 2 * self.reach:
                yield start, start + self.reach, start + 2 * self.reach
                start += self.reach
            yield start, end, end

    def _savings(self, words: Sequence[str]) -> list[int]:
        baseline_size = _compressed_size(self.plain, words)
        return [
            baseline_size - _compressed_size(compressor, words)
            for compressor in self.primed
        ]

    def _best_match(self, block: tuple[str, ...]) -> Match | None:
        savings = self._savings([word for word in block if word != _CONSUMED_WORD])
        # Relative savings favour short templates and absolute savings favour long ones, so the ranking uses both.
        ranked = sorted(
            range(len(savings)),
            key=lambda idx: -savings[idx] ** 3 / self.possible[idx] ** 2,
        )
        block_counts = Counter(block)
        candidates = (
            idx
            for idx in ranked
            if savings[idx] > 0 and self._may_align(idx, block_counts)
        )
        matches = (self._align(idx, block, savings[idx]) for idx in candidates)
        return max(
            filter(None, matches),
            key=lambda match: (match.agreement, match.confirmed),
            default=None,
        )

    def _may_align(self, idx: int, block_counts: Counter[str]) -> bool:
        """Return whether the template words missing from the block, at one edit each, fit within the edit limit."""
        return (self.word_counts[idx] - block_counts).total() <= len(
            self.wordings[idx]
        ) * REPORTED_WITHIN

    def _align(
        self, idx: int, block: tuple[str, ...], saved_bytes: int
    ) -> Match | None:
        template = self.wordings[idx]
        anchor = SequenceMatcher(
            None, template, block, autojunk=False
        ).find_longest_match()
        max_edits = int(len(template) * REPORTED_WITHIN)
        window_start = max(anchor.b - anchor.a - max_edits, 0)
        window = block[window_start : anchor.b - anchor.a + len(template) + max_edits]
        opcodes = SequenceMatcher(None, template, window, autojunk=False).get_opcodes()
        equal_opcodes = [opcode for opcode in opcodes if opcode[0] == "equal"]
        changes = []
        for tag, a, a_end, b, b_end in opcodes:
            # Ignore text before and after the notice unless it replaces template words.
            b = max(b, b_end - (a_end - a)) if a == 0 else b
            b_end = min(b_end, b + (a_end - a)) if a_end == len(template) else b_end
            if tag != "equal" and (a < a_end or b < b_end):
                changes.append(
                    (template[a:a_end], window[b:b_end], template[a - 1] if a else None)
                )
        edits = sum(max(len(expected), len(found)) for expected, found, _ in changes)
        if not equal_opcodes or edits > max_edits:
            return None
        confirmed = edits <= len(template) * CONFIRMED_WITHIN and not any(
            _is_critical_mismatch(*change) for change in changes
        )
        differences = [
            (" ".join(expected), " ".join(found).strip())
            for expected, found, _ in changes
        ]
        start = window_start + equal_opcodes[0][3]
        end = window_start + equal_opcodes[-1][4]
        return Match(
            self.licenses[idx],
            confirmed,
            start,
            end,
            saved_bytes,
            differences,
            len(template) - 2 * edits,
        )


def _is_critical_mismatch(
    expected: Sequence[str], found: Sequence[str], previous_word: str | None
) -> bool:
    return previous_word in ("version", "v") or not CRITICAL_WORDS.isdisjoint(
        set(expected) ^ set(found)
    )


def _is_negated(text: str, start: int) -> bool:
    clause = re.split(r"[.,;:!?\n]", text[max(start - 60, 0) : start])[-1]
    return not NEGATIONS.isdisjoint(_words(clause)[-3:])


_get_scanner = lru_cache(maxsize=2)(_Scanner)


def _scan_texts(
    texts: pa.Array, templates: tuple[Template, ...], cues: tuple[str, ...]
) -> dict[str, object]:
    scanner = _get_scanner(templates, cues)
    return {
        "notices": [scanner.scan(text) if text else [] for text in texts.to_pylist()]
    }


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    cues: Sequence[str] = TRIGGER_WORDS,
) -> DataFrame:
    """Detect licence notices anywhere in the ``text`` column, ignoring case, line wrapping and comment markers.

    Adds ``notices``, each with its ``license``, ``start`` and ``end`` character offsets, ``saved_bytes`` and
    ``differences`` from the template. A notice is ``confirmed`` unless more than 10% of its words differ, a version or
    critical word differs, or it follows a negation. Also adds ``licenses``, the sorted distinct licence names of the
    confirmed notices. Ties between templates are broken by compression score, then by template order.

    All rows are preserved, including duplicates, and each is scanned independently and in full. Null or empty texts
    have no notices. Existing columns with the output names are overwritten, and empty input returns no rows. Only
    texts containing one of the trigger words in ``cues`` are sent from the JVM to Python workers.
    """
    templates, cues = tuple(templates), tuple(cue.lower() for cue in cues)
    if not templates or any(
        set(map(_normalize_word, cues)).isdisjoint(_words(template.text))
        for template in templates
    ):
        raise ValueError(
            "there must be a template, and each must hold one of the cue words"
        )
    trigger_pattern = f"(?iu)(?<![a-z])(?:{'|'.join(map(re.escape, cues))})(?![a-z])"
    candidates = when(col("text").rlike(trigger_pattern), make_valid_utf8("text"))
    scanned = with_arrow_columns(
        docs,
        _NOTICES_SCHEMA,
        lambda texts: _scan_texts(texts, templates, cues),
        candidates,
    )
    confirmed = F.filter("notices", lambda notice: notice.confirmed)
    return scanned.withColumn(
        "licenses", sort_array(array_distinct(confirmed["license"]))
    )
