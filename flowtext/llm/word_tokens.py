"""Token ids of whole texts from a cache of encoded words.

For tokenizers that drop white space, the ids of a text are those of its words in turn.
Every Python worker keeps the ids of the words it has met, up to a fixed number, and
looks the others up in the tokenizer library.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from flowtext.llm.windows import text_buffer

CACHE_SIZE = 500_000
#: Letters up to here have one composed form and one lower case in every Unicode version.
_LATIN_END = "ɐ"


def _byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordEncoder:
    """Encodes texts word by word, for a tokenizer that lower-cases and drops white space."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.split = regex.compile(json.loads(definition)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = _byte_letters()
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    @staticmethod
    def read_definition(path: str) -> str:
        """The tokenizer file's content, checked to be of a kind that words can be cached for."""
        definition = Tokenizer.from_file(path).to_str()
        parts = json.loads(definition)
        steps = [n["type"] for n in (parts["normalizer"] or {}).get("normalizers", [])]
        split = ((parts["pre_tokenizer"] or {}).get("pretokenizers") or [{}])[0]
        if steps != ["NFC", "Replace", "Lowercase"] or split.get("behavior") != "Removed" or not split.get("invert"):
            raise ValueError(f"{path}: not a lower-casing tokenizer that drops white space")
        return definition

    @staticmethod
    @lru_cache(maxsize=2)
    def shared(definition: str) -> WordEncoder:
        """The encoder of this Python worker."""
        return WordEncoder(definition)

    def _part(self, part: str) -> bytes:
        spelled = part if part.isascii() else "".join([self.letters[b] for b in part.encode()])
        ids = self.parts[part] = array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()
        return ids

    def _learn(self, words: list[bytes]) -> None:
        rare, parts = [], self.parts
        for word in words:
            text = word.decode()
            if (text.isascii() or max(text) < _LATIN_END) and text.isprintable() and "<|" not in text:
                text = text.lower()
                found = [text] if text.isalpha() else self.split.findall(text)
                self.words[word] = b"".join([parts[p] if p in parts else self._part(p) for p in found])
            else:
                rare.append(word)
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in rare], add_special_tokens=False)
        self.words.update((w, array("I", e.ids).tobytes()) for w, e in zip(rare, encoded))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as unsigned 32-bit numbers; NULL counts as empty."""
        data, offsets = text_buffer(texts)
        raw = data.tobytes()
        # Lower-casing A-Z first lets more words share an entry; a special token's name must stay as it is.
        raw = raw if b"<|" in raw else raw.lower()
        texts = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.tobytes()), pa.py_buffer(raw))
        split = pc.ascii_split_whitespace(texts)
        found = split.flatten().dictionary_encode()
        if not len(found):
            return [b""] * len(texts)
        one_list = pa.ListArray.from_arrays([0, len(found.dictionary)], found.dictionary)
        words = pc.binary_join(one_list, pa.scalar(" ", pa.large_string()))[0].as_py().encode().split(b" ")  # words hold no spaces
        if len(self.words) > CACHE_SIZE or len(self.parts) > CACHE_SIZE:
            self.words.clear()
            self.parts.clear()
        self._learn([w for w in words if w not in self.words])
        ids = [self.words[w] for w in words]
        ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))
        ids = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(ids), [None, pa.py_buffer(np.append(0, ends).tobytes()), pa.py_buffer(b"".join(ids))]
        )
        _, starts, data = ids.take(found.indices).buffers()
        edges = np.append(0, np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False)))
        cuts = np.frombuffer(starts, np.int64, len(found) + 1)[edges].tolist()
        data = data.to_pybytes()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]
