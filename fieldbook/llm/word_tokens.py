"""Token ids of whole texts under a tokenizer that treats white space as a mere separator."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000
#: New words encoded in one call: the library's results take far more memory than their ids.
CALL = 4096
#: Texts split into words at a time.
TEXTS = 2048
#: Marks that never join the letters in front of them into one token.
_MARKS = ".,;:!?*#$%&|)"
#: Latin, Greek and Cyrillic letters that stay single letters when a text is normalised.
_LETTER = r"A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}\x{391}-\x{3A1}\x{3A3}-\x{3CE}\x{400}-\x{481}\x{48A}-\x{52F}"


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """A tokenizer file's text, from ``folder`` or the one that TOKENIZER_DIR names.

    The driver reads it once and ships it to the tasks, which need no file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class WordTokens:
    """Ids of texts from those of their different words, remembered because words repeat.

    Valid for tokenizers that ignore case, drop white space and merge neither
    across it nor between letters and marks: the ids of a text are then those
    of its words in order.  Ids are held as little-endian 32-bit integers.
    """

    def __init__(self, json_text: str):
        self.tokenizer = Tokenizer.from_str(json_text)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        suffix = self.tokenizer.model.end_of_word_suffix
        tokens = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.ends_word = np.array([bool(suffix) and token.endswith(suffix) for token in tokens])
        self._forget()

    def _forget(self) -> None:
        self.parts, self.part_ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def _encode_together(self, words: list[str]) -> pa.Array | None:
        """Ids of words made of letters, encoded as one text; None if their ends can't be told."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        return _runs(pa.py_buffer(ids), np.append(0, ends) * 4) if len(ends) == len(words) and ends[-1] == len(ids) else None

    def _encode_apart(self, words: list[str]) -> pa.Array:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return pa.array([np.array(one.ids, "<u4").tobytes() for one in found], pa.large_binary())

    def _learn(self, parts: pa.Array) -> None:
        plain = pc.match_substring_regex(parts, f"^[{_LETTER}]+$")
        known, ids = [self.parts], [self.part_ids]
        for together, some in ((True, parts.filter(plain)), (False, parts.filter(pc.invert(plain)))):
            for at in range(0, len(some), CALL):
                known.append(some.slice(at, CALL))
                words = known[-1].to_pylist()
                found = self._encode_together(words) if together else None
                ids.append(self._encode_apart(words) if found is None else found)
        self.parts, self.part_ids = pa.concat_arrays(known), pa.concat_arrays(ids)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Ids of different words.

        Forms of one word share an entry, as the library takes most of the time.
        Control strings such as <|endoftext|> must stay whole.
        """
        stem = pc.utf8_rtrim(words, characters=_MARKS)
        free = pc.and_(pc.match_substring_regex(stem, f"[0-9{_LETTER}]$"), pc.invert(pc.match_substring(words, "<|")))
        stem = pc.if_else(free, stem, words)
        marks = pc.if_else(free, pc.replace_substring_regex(words, f"^.*[^{_MARKS}]", ""), "")
        small = pc.if_else(pc.and_(free, pc.string_is_ascii(stem)), pc.ascii_lower(stem), stem)
        both = pa.concat_arrays([small, marks]).dictionary_encode()
        if len(self.parts) > REMEMBERED_WORDS:
            self._forget()
        new = both.dictionary.filter(pc.invert(pc.is_in(both.dictionary, value_set=self.parts)))
        if len(new):
            self._learn(new)
        ids = self.part_ids.take(pc.index_in(both.dictionary, value_set=self.parts)).take(both.indices)
        return pc.binary_join_element_wise(ids.slice(0, len(words)), ids.slice(len(words)), pa.scalar(b"", pa.large_binary()))

    def encode(self, texts: pa.Array | list[str | None], end: int) -> list[bytes]:
        """Ids of each text, then the id ``end``; null counts as empty."""
        column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        return list(chain.from_iterable(self._encode(column.slice(at, TEXTS), end) for at in range(0, len(column), TEXTS)))

    def _encode(self, texts: pa.Array, end: int) -> list[bytes]:
        spaced = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), "\n", " ")
        split = pc.split_pattern(spaced, " ")
        words = split.flatten().dictionary_encode()
        ids = pa.concat_arrays([self._ids_of(words.dictionary), pa.array([end.to_bytes(4, "little")], pa.large_binary())])
        ends = pc.list_value_length(split).to_numpy().cumsum()
        found = ids.take(pa.array(np.insert(words.indices.to_numpy(), ends, len(ids) - 1)))
        at = np.frombuffer(found.buffers()[1], np.int64)[np.append(0, ends + np.arange(1, len(ends) + 1))]
        return _runs(found.buffers()[2], at).to_pylist()


def _runs(data: pa.Buffer, at: np.ndarray) -> pa.Array:
    """The bytes between each two neighbouring places."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int64)), data])


@lru_cache(maxsize=1)
def word_tokens(json_text: str) -> WordTokens:
    """The words that this process has seen so far; later tasks go on with them."""
    return WordTokens(json_text)
