"""Encode text as token IDs with a ``tokenizers`` file, using a word cache to avoid repeated tokenization."""

import os
import re
import string
import unicodedata
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from marginloom.llm.columns import to_binary_array, flatten_bytes
from marginloom.llm.words import Texts

TOKEN_ID_DTYPE = np.dtype("<u4")
ENCODING_SLICE_BYTES = 2 << 20

# For tokenization jobs. Larger batches would only be buffered in the JVM and worker, using memory the word cache needs.
ENCODING_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(ENCODING_SLICE_BYTES)
}

# Limits the word cache size per Python worker. Each entry takes about 150 bytes.
REMEMBERED_WORDS = 400_000
MAX_CACHED_WORD_LENGTH = 48

# Latin, Greek and Cyrillic letters. No Unicode normalization form composes two of them.
_LETTERS = [
    letter
    for letter in map(chr, range(0x530))
    if unicodedata.category(letter) in ("Ll", "Lu")
]

_PUNCTUATION = ".,;:!?#$%&*)"
_SPLIT_CHARS = set(_PUNCTUATION + " \n")
_PROBE_TEXT = (
    "It's one, two.\nThree!  fOUr\n\n  5,678.90 é ΟΔΟΣ.  x \n'll (a), 漢字 \t end... "
)

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(c).encode()[-2:], "big")
    for c in range(128, 0x3001)
    if chr(c).isspace()
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def broadcast_encoder(spark: SparkSession, path: str, end_id: int) -> Broadcast:
    """Broadcast a ``TextEncoder``. The broadcast is the size of the tokenizer file, regardless of corpus size."""
    return spark.sparkContext.broadcast(
        TextEncoder(Path(path).read_text(encoding="utf-8"), end_id)
    )


class TextEncoder:
    """Produces the same IDs as ``Tokenizer.encode(text, add_special_tokens=False)``, followed by ``end_id``.

    Most tokenizers never merge across the start of whitespace, or merge a letter with a preceding newline or trailing
    punctuation. Texts are split at these boundaries, and each segment's IDs are cached. The encoder falls back to whole
    texts if splitting changes the encoding of a probe text or could break up an added token.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self.definition = tokenizer_json
        self.end_id = end_id
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-text offsets. Nulls are treated as empty strings."""
        ids, offsets = self._encode(Texts.of(texts), self.cuts_at_words)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def cuts_at_words(self) -> bool:
        """Whether text can safely be split at word boundaries before tokenization."""
        probe = Texts.of(pa.array([_PROBE_TEXT]))
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        unsafe_to_split = any(
            t.rstrip
            or t.single_word
            or t.content.isalpha()
            or _SPLIT_CHARS & set(t.content)
            for t in added_tokens
        )
        return not unsafe_to_split and np.array_equal(
            self._encode(probe, True)[0], self._encode(probe, False)[0]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode(self, texts: Texts, by_word: bool) -> tuple[np.ndarray, np.ndarray]:
        boundaries = (
            _find_word_boundaries(texts) if by_word else np.unique(texts.offsets)
        )
        segments = to_binary_array(texts.content, boundaries).dictionary_encode()
        unique_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        encoded_segments = (
            self._ids_of(unique_segments)
            if by_word
            else self._tokenize(unique_segments, {})
        )
        content, offsets = flatten_bytes(
            pa.array(encoded_segments, pa.large_binary()).take(segments.indices)
        )
        return (
            content.view(TOKEN_ID_DTYPE),
            offsets[np.searchsorted(boundaries, texts.offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _ids_of(self, words: np.ndarray) -> list[bytes]:
        encoded_words = list(map(self._known.get, words))
        miss_indices = [index for index, ids in enumerate(encoded_words) if ids is None]
        if len(self._known) + len(miss_indices) > REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so evict the newest entries first.
            while len(self._known) > REMEMBERED_WORDS * 3 // 4:
                self._known.popitem()
        for index, word, ids in zip(
            miss_indices,
            words[miss_indices],
            self._tokenize(words[miss_indices], self._letter_forms),
        ):
            encoded_words[index] = ids
            if len(word) <= MAX_CACHED_WORD_LENGTH:
                self._known[word] = ids
        return encoded_words

    def _tokenize(self, words: np.ndarray, char_map: dict[int, str]) -> np.ndarray:
        """Tokenize words, passing plain ones directly to the model because preprocessing dominates the cost."""
        tokenizer = self._tokenizer
        model = self._tokenizer.model
        letters = "".join(map(chr, char_map)).replace(" ", "")
        is_plain = re.compile(f" ?[{letters}]+" if letters else "(?!)").fullmatch
        ids, offsets = [], [0]
        for word in map(bytes.decode, words):
            if is_plain(word):
                ids += [token.id for token in model.tokenize(word.translate(char_map))]
            else:
                ids += tokenizer.encode(word, add_special_tokens=False).ids
            offsets.append(len(ids) * TOKEN_ID_DTYPE.itemsize)
        return to_binary_array(
            np.array(ids, TOKEN_ID_DTYPE), np.array(offsets)
        ).to_numpy(zero_copy_only=False)

    @cached_property
    def _letter_forms(self) -> dict[int, str]:
        """Translation table with the preprocessed form of a leading space and each letter that stays within a word."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess_char(prefix: str, character: str) -> str | None:
            text = (
                normalizer.normalize_str(f"{prefix}{character}a")
                if normalizer
                else f"{prefix}{character}a"
            )
            segments = pre_tokenizer.pre_tokenize_str(text) if pre_tokenizer else []
            match = len(segments) == 1 and re.fullmatch(
                f"{prefix}(.*)a", segments[0][0]
            )
            return match[1] if match else None

        if preprocess_char("", "") != "" or preprocess_char("", " ") is None:
            return {}
        return {
            ord(letter): mapped
            for letter in _LETTERS
            if (mapped := preprocess_char("a", letter))
        } | {ord(" "): preprocess_char("", " ")}


def _find_word_boundaries(texts: Texts) -> np.ndarray:
    content = np.frombuffer(texts.content, np.uint8)
    prev_bytes, next_bytes = content[:-1], content[1:]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = ((next_bytes == ord(" ")) | (next_bytes == ord("\n"))) & (
        prev_bytes > ord(" ")
    )
    multibyte_ends = np.flatnonzero(is_boundary[1:-1] & (prev_bytes >= 128)) + 1
    suffixes = (
        content[multibyte_ends - 2].astype(np.int32) << 8 | content[multibyte_ends - 1]
    )
    is_boundary[multibyte_ends[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
    is_letter = texts.is_among(string.ascii_letters.encode())
    is_boundary[1:-1] |= is_boundary[:-2] & (prev_bytes == ord("\n")) & is_letter[1:]
    is_boundary[1:-1] |= is_letter[:-1] & texts.is_among(_PUNCTUATION.encode())[1:]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
