"""Tokenization with the `tokenizers` library, cached so that each distinct word is tokenized only once."""

from __future__ import annotations

import codecs
import os
import re
from itertools import pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wickline.llm import ragged
from wickline.llm.texts import TextBatch, is_utf8_continuation

REMEMBERED_BYTES = 12 * 2**20

# Character classes distinguished by the byte-level pre-tokenizer regex. The rest are _UNSURE and left to the library:
# other scripts, the apostrophe (which may start a contraction), and the punctuation used in added tokens.
_UNSURE, _BLANK, _LETTER, _DIGIT, _MARK = range(5)
_CHAR_CLASS_PATTERNS = {
    _BLANK: r"[ \t\n\r]",
    _LETTER: "[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-џ]",
    _DIGIT: "[0-9]",
    _MARK: r'[!"#$%&()*+,\-.:;=?@\\^`{}~]',
}


def _build_char_class_table() -> np.ndarray:
    """Build the character class lookup table for all one- and two-byte UTF-8 code points."""
    characters = "".join(map(chr, range(0x800)))
    table = np.full(0x800, _UNSURE, np.uint8)
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        table[[match.start() for match in re.finditer(pattern, characters)]] = (
            char_class
        )
    return table


_CHAR_CLASS_TABLE = _build_char_class_table()


def _classify_bytes(texts: TextBatch) -> np.ndarray:
    """Return the character class of each byte."""
    data = texts.data
    is_continuation = np.append(is_utf8_continuation(texts.data), False)
    is_continuation[texts.offsets] = False
    classes = _CHAR_CLASS_TABLE[data] * (data < 0x80)
    lead_indices = np.flatnonzero((data >= 0xC2) & (data < 0xE0) & is_continuation[1:])
    code_points = ((data[lead_indices] & 0x1F).astype(int) << 6) | (
        data[lead_indices + 1] & 0x3F
    )
    classes[lead_indices] = classes[lead_indices + 1] = _CHAR_CLASS_TABLE[code_points]
    return classes


def _byte_alphabet() -> str:
    """Return the byte-level vocabulary's character for each byte: itself if printable, else the next substitute."""
    alphabet = set(ByteLevel.alphabet())
    substitutes = iter(
        sorted(character for character in alphabet if ord(character) > 255)
    )
    return "".join(
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    )


def _is_isolated_token(token: AddedToken) -> bool:
    """Check that an added token is never split, never part of a plain word, and matched regardless of context."""
    content = TextBatch([token.content])
    is_context_sensitive = token.lstrip or token.rstrip or token.single_word
    classes = _classify_bytes(content)
    return (
        not is_context_sensitive
        and classes[0] == _UNSURE
        and _BLANK not in classes
        and len(_find_word_boundaries(content)) == 2
    )


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Check that tokenizing word by word, split by `_find_word_boundaries`, gives the same ids as the whole text."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not (
            pre_tokenizer.add_prefix_space
            or tokenizer.normalizer
            or getattr(tokenizer.model, "dropout", None)
        )
        and all(map(_is_isolated_token, added_tokens))
    )


def _find_word_boundaries(texts: TextBatch) -> np.ndarray:
    """Return the byte offsets where the byte-level pre-tokenizer regex ends a word regardless of context.

    These are the end of a run of letters, digits or punctuation, and the start of the last whitespace character before
    such a run. A space there belongs to the run; any other whitespace is its own word. Within a text, no boundary is
    adjacent to an `_UNSURE` character.
    """
    classes = _classify_bytes(texts)
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    masked_classes = np.append(classes, np.uint8(_UNSURE))
    masked_classes[texts.offsets] = _UNSURE
    next_classes = masked_classes[1:]
    is_boundary[1:] = (
        (classes != next_classes)
        & (classes != _UNSURE)
        & (next_classes != _UNSURE)
        & (texts.data != ord(" "))
    )
    is_boundary[:-1] |= (classes == _BLANK) & (next_classes > _BLANK)
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class WordTokenizer:
    """Caching tokenizer that exactly matches `encode(text, add_special_tokens=False)` without truncation or padding.

    Falls back to encoding whole texts for tokenizers other than byte-level BPE.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_words = _supports_word_splitting(self.tokenizer)
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids, self.offsets = (
            pa.array([], pa.large_binary()),
            np.empty(0, np.int32),
            np.zeros(1, int),
        )

    def _learn(self, words: pa.Array) -> None:
        """Tokenize and cache new words. Plain words (no `_UNSURE` characters) split no further, so skip pre-tokenization."""
        texts = TextBatch(words)
        tokenize = self.tokenizer.model.tokenize
        get_id = attrgetter("id")
        byte_level_text, _ = codecs.charmap_decode(
            texts.data, "strict", _byte_alphabet()
        )
        plain_mask = self.by_words & ~ragged.sums(
            _classify_bytes(texts) == _UNSURE, texts.offsets
        )
        ids, counts = [], []
        for (start, end), is_plain in zip(
            pairwise(texts.offsets.tolist()), plain_mask.tolist()
        ):
            if is_plain:
                ids += map(get_id, tokens := tokenize(byte_level_text[start:end]))
            else:
                word = texts.data[start:end].tobytes().decode(errors="replace")
                ids += (
                    tokens := self.tokenizer.encode(word, add_special_tokens=False).ids
                )
            counts.append(len(tokens))
        self.offsets = np.concatenate(
            (self.offsets[:-1], len(self.ids) + ragged.counts_to_offsets(counts))
        )
        self.ids = np.concatenate((self.ids, np.array(ids, np.int32)))

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        if self.words.nbytes > REMEMBERED_BYTES:
            self._forget()
        boundaries = (
            _find_word_boundaries(texts) if self.by_words else np.unique(texts.offsets)
        )
        num_cached = len(self.words)
        encoded = pa.concat_arrays(
            [self.words, ragged.to_binary_array(texts.data, boundaries)]
        ).dictionary_encode()
        self._learn(encoded.dictionary[num_cached:])
        self.words = encoded.dictionary
        ids, offsets = ragged.from_list_array(
            ragged.to_list_array(self.ids, self.offsets).take(
                encoded.indices[num_cached:]
            )
        )
        return ids, offsets[np.searchsorted(boundaries, texts.offsets)]
