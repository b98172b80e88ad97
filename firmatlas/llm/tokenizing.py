"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
import re
from array import array
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from firmatlas.llm.arrays import lengths_to_offsets, concat_ranges
from firmatlas.llm.documents import select_texts
from firmatlas.llm.runtime import Columns, map_slices
from firmatlas.llm.words import WHITE_SPACE_TABLE, WHITE_SPACE, Words

WORD_CACHE_SIZE = 300_000
MAX_CACHED_WORD_BYTES = 16
_STRINGS_PER_CALL = 256
# Exclusive upper bound of the Latin, Greek and Cyrillic code points.
_ALPHABETS_END = 0x500


class _PlainWordEncoder:
    """Fast path that calls the tokenizer's model directly for alphabetic words with an optional final period or comma.

    Normalization and pre-tokenization dominate tokenizer time, so their result is precomputed for each letter.
    """

    def __init__(self, tokenizer: Tokenizer):
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        letters = filter(str.isalpha, map(chr, range(_ALPHABETS_END)))
        pre_tokens = {
            ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(normalize(letter))
            for letter in letters
        }
        self._spellings = {
            code_point: pieces[0][0]
            for code_point, pieces in pre_tokens.items()
            if len(pieces) == 1
        }
        self._endings = {
            suffix: tokenizer.encode(suffix, add_special_tokens=False).ids
            for suffix in ("", ".", ",")
        }
        self._tokenize = tokenizer.model.tokenize
        self.alphabet = "".join(map(chr, self._spellings))
        self._match = re.compile(f"([{self.alphabet}]+)([.,]?)").fullmatch

    def encoded(self, word: bytes) -> bytes | None:
        if not (match := self._match(word.decode(errors="replace"))):
            return None
        tokens = self._tokenize(match[1].translate(self._spellings))
        return array(
            "I", [token.id for token in tokens] + self._endings[match[2]]
        ).tobytes()


class Encoder:
    """Produces the same ids as running the tokenizer on whole texts, without adding special tokens.

    A tokenizer that uses an end-of-word suffix and drops whitespace encodes words independently. In that case each
    distinct word is encoded once, and short words are cached for later texts. Plain words use a fast path,
    provided it matches the tokenizer's output on the full alphabet and on the added tokens.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._by_word = bool(
            word_suffix and self._tokenizer.pre_tokenizer
        ) and self._encoded([WHITE_SPACE]) == [b""]
        self._plain = self._tried_shortcut() if self._by_word else None
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._by_word:
            return _concat_token_ids(
                self._encoded(texts.cast(pa.large_binary()).fill_null(b"").to_pylist())
            )
        words = Words.of(texts, WHITE_SPACE_TABLE)
        ids, offsets = _concat_token_ids(
            self._encoded_words(
                words.vocabulary.to_numpy(zero_copy_only=False).tolist()
            )
        )
        lengths = np.diff(offsets)[words.ids]
        return (
            ids[concat_ranges(offsets[words.ids], lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _tried_shortcut(self) -> _PlainWordEncoder | None:
        fast_encoder = _PlainWordEncoder(self._tokenizer)
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        samples = [
            (word + suffix).encode()
            for word in (fast_encoder.alphabet, *added_tokens)
            for suffix in ("", ".", ",")
        ]
        outputs_match = all(
            fast_encoder.encoded(word) in (None, ids)
            for word, ids in zip(samples, self._encoded(samples))
        )
        return fast_encoder if outputs_match else None

    def _encoded_words(self, words: list[bytes]) -> list[bytes]:
        cached = list(map(self._remembered.get, words))
        fast_encoder = self._plain
        new_entries = {
            word: fast_encoder and fast_encoder.encoded(word)
            for word, ids in zip(words, cached)
            if ids is None
        }
        fallback_words = [word for word, ids in new_entries.items() if ids is None]
        new_entries.update(zip(fallback_words, self._encoded(fallback_words)))
        if len(self._remembered) < WORD_CACHE_SIZE:
            self._remembered.update(
                entry
                for entry in new_entries.items()
                if len(entry[0]) <= MAX_CACHED_WORD_BYTES
            )
        return [
            new_entries[word] if ids is None else ids
            for word, ids in zip(words, cached)
        ]

    def _encoded(self, strings: list[bytes]) -> list[bytes]:
        decoded = (string.decode(errors="replace") for string in strings)
        return [
            array("I", encoding.ids).tobytes()
            for batch in batched(decoded, _STRINGS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]


@dataclass
class SharedTokenizer:
    """A worker keeps a broadcast, and so the encoder with its remembered words, until a task does not need it."""

    definition: str

    @cached_property
    def encoder(self) -> Encoder:
        # Avoid oversubscribing CPUs: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Encoder(self.definition)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast[SharedTokenizer]:
    """Broadcast a driver-local tokenizer file to the executors. Its size is independent of the data."""
    return spark.sparkContext.broadcast(
        SharedTokenizer(Path(path).read_text(encoding="utf-8"))
    )


def token_counts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` (including one end token) for each row. Null text is treated as empty."""
    tokenizer = share_tokenizer(documents.sparkSession, tokenizer_path)

    def count_tokens(batch: pa.RecordBatch) -> Columns:
        _, offsets = tokenizer.value.encoder.encode(batch["text"])
        return {"doc_id": batch["doc_id"], "n_tokens": np.diff(offsets) + 1}

    return map_slices(
        select_texts(documents), count_tokens, "doc_id long, n_tokens long"
    )


def _concat_token_ids(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    byte_lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return np.frombuffer(b"".join(encoded), np.uint32), lengths_to_offsets(
        byte_lengths // 4
    )
