"""Token ids of whole texts, each distinct word encoded once per task.

Tokenizers that drop white space encode white-space-separated parts apart from each other, and
likewise ASCII letters, digits and marks that stand side by side. So texts are cut there, distinct
parts are encoded by the tokenizer itself, and their ids are put together again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dinerank.llm.words import SPACED, Numbers, Words, words_of

#: Distinct parts whose ids a task keeps before it starts afresh.
KEPT_PARTS = 1 << 20

_BYTES = np.arange(256)
_LETTER = (_BYTES >= 65) & (_BYTES <= 90) | (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_APOSTROPHE = _BYTES == 39
_MARK = SPACED & (_BYTES < 128) & ~_LETTER & ~_DIGIT & ~_APOSTROPHE
#: 1 letter, 2 digit, 3 mark, 4 apostrophe, 0 anything that may join with its neighbours.
_KIND = (_LETTER * 1 + _DIGIT * 2 + _MARK * 3 + _APOSTROPHE * 4).astype(np.int8)


def _parts(w: Words) -> Words:
    """The words, cut further between ASCII characters of different kinds that never join."""
    kind = _KIND[w.data]
    left, right = kind[:-1], kind[1:]
    cut = (left > 0) & (right > 0) & (left != right) & (left != 4) & ((right != 4) | (left < 3))
    places = np.flatnonzero(cut) + 1
    word = np.searchsorted(w.starts, places, "right") - 1
    places = places[(word >= 0) & (places > w.starts[word]) & (places < w.ends[word])] if len(w.starts) else places[:0]
    starts, ends = np.sort(np.concatenate([w.starts, places])), np.sort(np.concatenate([w.ends, places]))
    return Words(w.first_text, w.data, w.offsets, np.searchsorted(starts, w.offsets), starts, ends)


class WordTokenizer:
    """Encodes batches of texts with a tokenizer of the library `tokenizers`, given as JSON text.

    The tokenizer must drop white space, fold ASCII case and add no tokens around a text.
    """

    def __init__(self, model: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.numbers = Numbers()
        self.ends, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, parts: list[str]) -> None:
        """Encode new parts and keep their ids.

        ASCII words are single words to the tokenizer whatever surrounds them, so its model alone
        can encode them; the rest is encoded in one go and told apart by place.
        """
        plain = np.fromiter((p.isalpha() and p.isascii() for p in parts), bool, len(parts))
        words = " ".join([parts[k] for k in np.flatnonzero(plain)]).lower().split(" ") if plain.any() else []
        tokens = list(map(self.tokenizer.model.tokenize, words))
        self._keep(hashes[plain], [t.id for word in tokens for t in word], np.fromiter(map(len, tokens), np.int64, len(tokens)))
        others = [parts[k] for k in np.flatnonzero(~plain)]
        encoded = self.tokenizer.encode(" ".join(others), add_special_tokens=False)
        ends = np.cumsum(np.fromiter(map(len, others), np.int64, len(others)) + 1)
        owner = np.searchsorted(ends, [a for a, _ in encoded.offsets], "right")
        self._keep(hashes[~plain], encoded.ids, np.bincount(owner, minlength=len(others)))

    def _keep(self, hashes: np.ndarray, ids: list[int], counts: np.ndarray) -> None:
        self.numbers.add(hashes)
        self.ids = np.concatenate([self.ids, np.array(ids, np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])

    def _encode(self, w: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts of a slice, and how many each text has."""
        w = _parts(w)
        if not len(w.starts):
            return np.zeros(0, np.uint32), np.zeros(len(w.counts), np.int64)
        hashes = w.hashes(lower=True)
        if self.numbers.n > KEPT_PARTS:
            self._forget()
        part = self.numbers.find(hashes)
        missing = np.flatnonzero(part < 0)
        if len(missing):
            new, firsts = np.unique(hashes[missing], return_index=True)
            data = w.data.tobytes()
            places = zip(w.starts[missing[firsts]].tolist(), w.ends[missing[firsts]].tolist(), strict=True)
            self._learn(new, [data[a:b].decode() for a, b in places])
            part[missing] = self.numbers.find(hashes[missing])
        begins = self.ends[part]
        n = self.ends[part + 1] - begins
        ends = np.cumsum(n)
        at = np.arange(ends[-1]) + np.repeat(begins - (ends - n), n)
        totals = np.concatenate([[0], ends])
        return self.ids[at], np.diff(totals[w.words])

    def encode(self, texts: pa.Array):
        """Yield (index of the text, its ids) for every text; NULL counts as empty."""
        odd = np.zeros(len(texts), bool)
        for content in self.special:
            odd |= pc.fill_null(pc.match_substring(texts, content), False).to_numpy(zero_copy_only=False)
        for w in words_of(texts, SPACED):
            ids, counts = self._encode(w)
            ends = np.cumsum(counts)
            for k, (end, n) in enumerate(zip(ends.tolist(), counts.tolist(), strict=True)):
                i = w.first_text + k
                if odd[i]:
                    yield i, np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
                else:
                    yield i, ids[end - n : end]


def word_tokenizer(model: str) -> WordTokenizer:
    """A tokenizer for one task. It goes with the task: worker processes live on, and so would its known parts."""
    return WordTokenizer(model)
