"""A ``tokenizers`` vocabulary within a task, at a small cost per distinct word rather than per word."""

import re

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fleetlife.llm.segment_cache import SegmentCache

# Latin letters, which no neighbour changes in normalisation. The dotted capital I turns into two characters.
_LETTERS = "".join(
    letter
    for letter in map(chr, range(0x180))
    if letter.isalpha() and len(letter.lower()) == 1
)
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")

_PROBE_TEXT = (
    f"It's  two\twords,\r\n\v\f'til 42 . Élan?! camelCase {_LETTERS}{_PUNCTUATION}"
)


class WordEncoder:
    """Gives the ids that the library gives for whole texts, without special tokens.

    A tokenizer that drops white space and parts letters from punctuation sees each distinct word once, and plain
    words go straight to its model. A probe tells whether it is of that kind; any other gets whole texts.
    """

    def __init__(self, tokenizer_file: bytes):
        tokenizer = self._tokenizer = Tokenizer.from_buffer(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._cache = None
        if tokenizer.normalizer is not None and tokenizer.pre_tokenizer is not None:
            self._spelling = {
                ord(character): self._as_model_input(character)
                for character in _LETTERS + _PUNCTUATION
            }
            if sum(self._encode_words(_PROBE_TEXT.split()), []) == self._encode_whole(
                _PROBE_TEXT
            ):
                self._cache = SegmentCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, none of which may be null."""
        if self._cache is None:
            return pa.array(
                map(self._encode_whole, texts.to_pylist()), pa.list_(pa.int32())
            )
        words = pc.ascii_split_whitespace(texts)
        return self._cache.encode(
            words.values, words.offsets.to_numpy(), self._encode_words
        )

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        spelling = self._spelling
        return [
            (
                [
                    token.id
                    for part in plain.groups()
                    if part
                    for token in tokenize(part.translate(spelling))
                ]
                if (plain := _PLAIN_WORD.fullmatch(word))
                else self._encode_whole(word)
            )
            for word in words
        ]

    def _as_model_input(self, character: str) -> str:
        normal = self._tokenizer.normalizer.normalize_str(character)
        return "".join(
            part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normal)
        )
