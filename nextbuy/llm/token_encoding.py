"""Encode batches of texts with a `tokenizers` file, giving exactly the library's ids.

Words repeat. Where the tokenizer provably starts afresh inside a text, the text is cut and each
distinct segment is encoded once. That is known for the byte-level pre-tokenizer, which always
starts afresh where white space begins, and at punctuation after a letter or digit. Any other kind
of tokenizer is given whole texts.
"""

import codecs
import json
import os
import string
from collections.abc import Callable, Iterable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from nextbuy.functions.arrays import as_lists, lengths_to_offsets
from nextbuy.llm.batches import Segments, split_ranges_by_size

# A space and common Latin, Greek or Cyrillic letters, which the pre-tokenizer leaves in one piece.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏά-ώЀ-џ]+$"
# Byte-level vocabularies write each unprintable byte as a character from U+0100 on.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARACTERS = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)
_BYTES_PER_CALL = 1 << 15


class BatchEncoder:
    """A tokenizer that can be shipped to tasks; its file is read only where it is created."""

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._may_cut = _find_safe_split_points(json.loads(self._definition))
        self.highest_id = max(Tokenizer.from_str(self._definition).get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The offsets and the ids of non-null texts, without special tokens added."""
        segments = Segments.cut(texts, self._may_cut)
        starts, ids = segments.spell_out(self._encode_distinct(segments.distinct))
        return starts[segments.text_offsets], ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_distinct(self, segments: pa.Array) -> pa.ListArray:
        texts = segments.cast(pa.large_string())
        is_word = pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_word = is_word & self._may_cut.any()
        words = _encode_in_chunks(self._encode_words, texts.filter(is_word))
        others = _encode_in_chunks(self._encode_texts, texts.filter(~is_word))
        places = (
            np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
        )
        return pa.concat_arrays([words, others]).take(places)

    def _encode_texts(self, texts: list[str]) -> Iterable[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return (encoding.ids for encoding in encodings)

    def _encode_words(self, words: list[str]) -> Iterable[list[int]]:
        """Hand plain words straight to the tokenizer's model, which takes a quarter of the time."""
        mapped = codecs.charmap_decode(
            "\0".join(words).encode(), "strict", _BYTE_CHARACTERS
        )[0]
        tokenized = map(
            self._tokenizer.model.tokenize, mapped.split(_BYTE_CHARACTERS[0])
        )
        return ([token.id for token in tokens] for tokens in tokenized)


def _encode_in_chunks(
    encode: Callable[[list[str]], Iterable[list[int]]], texts: pa.Array
) -> pa.ListArray:
    lengths, ids = [], [np.zeros(0, np.uint32)]
    for start, stop in split_ranges_by_size(
        pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
    ):
        encoded = list(
            encode(texts[start:stop].to_numpy(zero_copy_only=False).tolist())
        )
        lengths += map(len, encoded)
        ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
    return as_lists(lengths_to_offsets(lengths), np.concatenate(ids))


def _find_safe_split_points(definition: dict) -> np.ndarray:
    """The byte pairs between which a text can be cut without changing its ids."""
    may_cut = np.zeros((256, 256), bool)
    splitter = definition.get("pre_tokenizer") or {}
    added = definition.get("added_tokens", [])
    if (
        splitter.get("type") != "ByteLevel"
        or splitter.get("add_prefix_space")
        or not splitter.get("use_regex", True)
        or definition.get("normalizer")
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        or any(f"a{token['content'].removeprefix(' ')}".isalpha() for token in added)
    ):
        return may_cut
    may_cut[:, list(string.whitespace.encode())] = True
    spaces = filter(str.isspace, map(chr, range(1 << 16)))
    may_cut[[space.encode()[-1] for space in spaces]] = False
    alphanumeric = (string.ascii_letters + string.digits).encode()
    may_cut[np.ix_(list(alphanumeric), list(string.punctuation.encode()))] = True
    for token in added:
        content = list(token["content"].encode())
        may_cut[content[:-1], content[1:]] = False
    return may_cut
