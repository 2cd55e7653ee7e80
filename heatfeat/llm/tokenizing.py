"""Encode texts as token ids on the executors, using a Hugging Face ``tokenizers`` file."""

import json
import os
import re
import struct
from collections.abc import Callable
from itertools import count
from pathlib import Path

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from heatfeat.llm.batches import iter_word_chunks

# Pipeline of a BPE tokenizer with end-of-word markers: it lowercases, drops whitespace and splits
# letters from punctuation. Encoding a text is equivalent to concatenating the ids of its words.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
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

# Matches UTF-8 encoded ASCII and Latin-1 letters, followed by optional ASCII punctuation.
_PLAIN_WORD = re.compile(
    rb"((?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++)([!-/:-@\[-`{-~]*)"
)

# Byte-level vocabularies map bytes with no visible Latin-1 character to code points from U+0100.
_BYTE_TO_UNICODE = dict(zip([*range(0x21), *range(0x7F, 0xA1), 0xAD], count(0x100)))

# Per-worker cache limits: number of entries (about 150 bytes each) and word length in bytes.
_CACHED_WORDS, _CACHED_WORD_BYTES = 690_000, 48

_ID_FORMATS = {2: "H", 4: "I"}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes UTF-8 text as little-endian unsigned ids of ``id_bytes`` each, ending in ``end_id``.

    The tokenizer file is read on the driver and broadcast; its size depends on the vocabulary.
    With ``specials_as_text``, special token strings in the input are encoded as ordinary text.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        end_id: int,
        *,
        id_bytes: int = 4,
        specials_as_text: bool = False,
    ):
        if id_bytes not in _ID_FORMATS:
            raise ValueError("ids take 2 or 4 bytes")
        self.end_id, self.id_bytes = end_id, id_bytes
        self._end = end_id.to_bytes(id_bytes, "little")
        self._specials_as_text = specials_as_text
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )

    def __call__(self, text: bytes) -> bytes:
        # Workers reuse broadcast values across tasks, so the word cache stored here persists too.
        worker_state = self._shared.value
        if "encode" not in worker_state:
            worker_state["encode"] = self._load(worker_state["definition"])
        return worker_state["encode"](text) + self._end

    def _load(self, definition: str) -> Callable[[bytes], bytes]:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._specials_as_text
        cache = _WordCache(tokenizer, _ID_FORMATS[self.id_bytes])
        return (
            cache.word_by_word
            if _is_word_cacheable(json.loads(definition))
            else cache.at_once
        )


class _WordCache(dict):
    """Lazily caches token ids by word, since a corpus has far fewer distinct than total words."""

    def __init__(self, tokenizer: Tokenizer, id_format: str):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._id_format = id_format

    def at_once(self, text: bytes) -> bytes:
        encoded = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return self._packed(encoded.ids)

    def word_by_word(self, text: bytes) -> bytes:
        return b"".join(
            b"".join(map(self.__getitem__, words)) for words in iter_word_chunks(text)
        )

    def __missing__(self, word: bytes) -> bytes:
        if not (match := _PLAIN_WORD.fullmatch(word)):
            ids = self.at_once(word)
        elif (base_word := match[1].lower()) != word:
            ids = self[base_word] + self[match[2]]
            # Case and punctuation variants are numerous and cheap to rebuild, so stop caching
            # them once the cache is a third full.
            if len(self) > _CACHED_WORDS // 3:
                return ids
        else:
            # The pre-tokenizer never splits a letters-only word, so call the model directly.
            byte_level = (
                word.decode()
                .lower()
                .encode()
                .decode("latin-1")
                .translate(_BYTE_TO_UNICODE)
            )
            ids = self._packed([token.id for token in self._model.tokenize(byte_level)])
        if len(self) >= _CACHED_WORDS:
            # Frequent words tend to be cached early, so evict the newest entries.
            for _ in range(_CACHED_WORDS // 8):
                self.popitem()
        if len(word) <= _CACHED_WORD_BYTES:
            self[word] = ids
        return ids

    def _packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self._id_format}", *ids)


def _is_word_cacheable(definition: dict) -> bool:
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
        and not definition["model"].get("dropout")
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in definition["added_tokens"]
        )
    )
