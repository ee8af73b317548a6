"""Counting the tokens of a unigram tokenizer without building them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.text import map_rows

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 500_000


def zipf_scores(pieces: list[str]) -> list[tuple[str, float]]:
    """Log-probabilities by Zipf's law for a vocabulary that lists its pieces by falling frequency."""
    norm = math.log(sum(1 / i for i in range(1, len(pieces) + 1)))
    return [(piece, -math.log(i) - norm) for i, piece in enumerate(pieces, 1)]


class PieceCounter:
    """Counts the pieces of the most likely split of a word, for a vocabulary of scored pieces."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((s for _, s in vocabulary), default=0.0) - UNKNOWN_PENALTY

    def count(self, word: str) -> int:
        """Pieces of ``word``; neighbouring characters outside the vocabulary are one piece.

        At each end the piece that starts first wins ties, and the unknown
        character is considered only where no single-character piece exists.
        """
        ends: dict[int, list[tuple[int, float]]] = {}
        for last, match in self.automaton.iter(word):
            ends.setdefault(last + 1, []).append(match)
        # Per position: best score, pieces, and whether the last of them is unknown.
        best = [(0.0, 0, False)]
        for end in range(1, len(word) + 1):
            top, single = None, False
            for size, score in sorted(ends.get(end, ()), reverse=True):
                before = best[end - size]
                single |= size == 1
                if top is None or score + before[0] > top[0]:
                    top = (score + before[0], before[1] + 1, False)
            if not single:
                before = best[end - 1]
                if top is None or self.unknown + before[0] > top[0]:
                    top = (self.unknown + before[0], before[1] + (not before[2]), True)
            best.append(top)
        return best[-1][1]


def count_tokens(
    docs: DataFrame, vocabulary: list[tuple[str, float]], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: doc_id, n_words and n_tokens under the unigram ``vocabulary`` of (piece, log-probability).

    ASCII white space separates words; each is split on its own, with a word
    mark (U+2581) before it. Null and empty texts have no tokens. Null and
    repeated ids are counted like others. Each worker remembers the counts of
    frequent words, up to ``CACHED_WORDS``, and starts anew when that is full.
    """
    state: dict = {}

    def count(ids: list, texts: list) -> Iterator[tuple]:
        if not state:
            state.update(counter=PieceCounter(vocabulary), known={})
        counter, known = state["counter"], state["known"]
        for doc, text in zip(ids, texts):
            words = (text or b"").split()
            if len(known) > CACHED_WORDS:
                known.clear()
            for w in set(words).difference(known):
                known[w] = counter.count(WORD_START + w.decode())
            yield doc, len(words), sum(map(known.__getitem__, words))

    source = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string").cast("binary"))
    return map_rows(source, count, "doc_id bigint, n_words bigint, n_tokens bigint")
