"""Token counts under a unigram vocabulary, one trie for all distinct words.

The best segmentation of a word extends that of its prefixes, so words that share a prefix share
the work: distinct words are walked in the order of a trie, and the forward scores of a node are
computed once. Counts at the words' ends are kept, so a word is worked out once per task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerank.llm.words import SPACED, Numbers, words_of

#: Begins every word, in place of the blank before it.
MARK = "▁"
#: Distinct words whose counts a task keeps before it starts afresh.
KEPT_WORDS = 1 << 20


def vocabulary(model: bytes) -> dict[str, float]:
    """The pieces of a sentencepiece model with their log-probabilities.

    Vocabularies list pieces by how common they are; where the model has no probabilities of its
    own, a piece's is taken to fall with its rank, as word frequencies do.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=model)
    plain = [k for k in range(model.get_piece_size()) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))]
    return {model.id_to_piece(k): -math.log(rank + 2) for rank, k in enumerate(plain)}


class Trie:
    """Walks sorted words; along the way, `scores[i]` and `counts[i]` hold for the first i characters."""

    def __init__(self, pieces: dict[str, float]) -> None:
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)
        self.unknown = min(pieces.values(), default=0.0) - 10

    def counts(self, words: list[str]) -> np.ndarray:
        """Tokens in the best segmentation of each word; characters that no piece has are a token for each byte.

        Of segmentations that are equally likely, that with the fewest tokens counts.
        """
        out, pieces, longest = np.zeros(len(words), np.int64), self.pieces, self.longest
        last, scores, counts = "", [0.0], [0]
        for k in sorted(range(len(words)), key=words.__getitem__):
            word = MARK + words[k]
            shared, most = 0, min(len(word), len(last))
            while shared < most and word[shared] == last[shared]:
                shared += 1
            del scores[shared + 1 :], counts[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                width = len(word[end - 1].encode())
                best, fewest = scores[end - 1] + self.unknown * width, counts[end - 1] + width
                for begin in range(max(0, end - longest), end):
                    score = pieces.get(word[begin:end])
                    if score is not None:
                        score += scores[begin]
                        if score > best or score == best and counts[begin] + 1 < fewest:
                            best, fewest = score, counts[begin] + 1
                scores.append(best)
                counts.append(fewest)
            last = word
            out[k] = counts[-1]
        return out


def count_tokens(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its words between ASCII white space and the tokens they come to.

    NULL and empty texts have none. Repeated rows each get their own result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, known, counts = Trie(vocabulary(model)), Numbers(), np.zeros(0, np.int64)
        for batch in batches:
            words, tokens = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for w in words_of(batch.column(1), SPACED):
                if known.n > KEPT_WORDS:
                    known, counts = Numbers(), counts[:0]
                hashes = w.hashes()
                number = known.find(hashes)
                missing = np.flatnonzero(number < 0)
                if len(missing):
                    new, firsts = np.unique(hashes[missing], return_index=True)
                    data, at = w.data.tobytes(), missing[firsts]
                    counts = np.append(counts, trie.counts([data[a:b].decode() for a, b in zip(w.starts[at].tolist(), w.ends[at].tolist(), strict=True)]))
                    known.add(new)
                    number[missing] = known.find(hashes[missing])
                here = slice(w.first_text, w.first_text + len(w.counts))
                words[here] = w.counts
                tokens[here] = np.bincount(w.text_of_word(), counts[number], minlength=len(w.counts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words), pa.array(tokens)], names=["id", "n_words", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("id"), F.col(text).cast("string")).mapInArrow(count, f"id {kind}, n_words long, n_tokens long").withColumnRenamed("id", key)
