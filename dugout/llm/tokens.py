"""Compute token ids from a ``tokenizers`` definition, once per distinct word where the tokenizer allows it."""

import json
import re
import struct
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dugout.llm.ragged import lengths_to_offsets
from dugout.llm.texts import split_words

ID_TYPE = np.dtype("<u4")

_PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_REMEMBERED_WORDS = 250_000
_MAX_CACHED_WORD_LENGTH = 64

# The pipeline of a tokenizer that lowercases, drops whitespace, and separates letters, digits and symbols.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# An added token of this form can neither cross a word boundary nor occur inside a plain word.
_MARKER = re.compile(r"<\S+>")


class TokenEncoder:
    """Produces the same ids as running the tokenizer on a whole text, without adding special tokens.

    If the definition shows that words are tokenized independently, each distinct word is encoded only once, which is
    many times faster. Otherwise the encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        return self._by_word(texts) if self.keeps_words_apart else self._by_text(texts)

    @cached_property
    def keeps_words_apart(self) -> bool:
        definition = json.loads(self._definition)
        return (
            definition["normalizer"]
            == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
            and definition["pre_tokenizer"]
            == {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS}
            and not definition["model"].get("dropout")
            and all(
                _MARKER.fullmatch(token["content"]) and not token["normalized"]
                for token in definition["added_tokens"]
            )
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _prepared_letters(self) -> list[str]:
        """A lookup table from code point to normalized, pre-tokenized form, which lets plain words skip those steps."""
        normalize = self._tokenizer.normalizer.normalize_str
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return [
            "".join(part for part, _ in pre_tokenize(normalize(chr(code_point))))
            for code_point in range(256)
        ]

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        ids = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        is_plain = pc.match_substring_regex(
            words.distinct, f"^{_PLAIN_WORD.pattern}[.,]?$"
        )
        normalized = pc.replace_substring(
            pc.replace_substring(pc.ascii_lower(words.distinct), ".", " ."), ",", " ,"
        )
        word_parts = split_words(pc.if_else(is_plain, normalized, words.distinct))
        encoded = self._recall(
            word_parts.distinct.to_numpy(zero_copy_only=False).tolist()
        )
        lengths = np.fromiter(map(len, encoded), np.int64) // ID_TYPE.itemsize
        return words.expand(
            *word_parts.expand(
                np.frombuffer(b"".join(encoded), ID_TYPE), lengths_to_offsets(lengths)
            )
        )

    def _recall(self, words: list[str]) -> list[bytes]:
        """Return each word's packed token ids from a bounded cache, calling the tokenizer on a cache miss."""
        cache = self._known
        model = self._tokenizer.model
        translation_table = self._prepared_letters
        if len(cache) > _REMEMBERED_WORDS:
            cache.clear()

        def encode_and_cache(word: str) -> bytes:
            if _PLAIN_WORD.fullmatch(word):
                ids = [
                    token.id
                    for token in model.tokenize(word.translate(translation_table))
                ]
            else:
                ids = self._tokenizer.encode(word, add_special_tokens=False).ids
            packed = struct.pack(f"<{len(ids)}I", *ids)
            if len(word) <= _MAX_CACHED_WORD_LENGTH:
                cache[word] = packed
            return packed

        return [
            ids or encode_and_cache(word)
            for word, ids in zip(words, map(cache.get, words))
        ]
