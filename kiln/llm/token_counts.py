"""Exact token counts of texts under a sentencepiece BPE vocabulary.

Texts are cut into pre-tokens where no piece of the vocabulary can span the cut.
All new pre-tokens of a batch are held in ragged numpy arrays, and every step
merges the best-ranked pair of each of them at the same time.  What is left when
no pair can merge are the tokens; a character without a piece counts its bytes.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.batches import map_texts
from kiln.llm.memo import Memo
from kiln.llm.words import Texts, chunks

SPACE = "▁"  # stands for a space in pieces

# Pre-tokens longer than this are merged one pair at a time through a heap.
LONG = 1_000

_NEVER = np.int64(1) << 62


class PieceMerger:
    """Counts the tokens of pre-tokens by the ranks of a vocabulary's pieces."""

    def __init__(self, pieces: list[tuple[str, float]]) -> None:
        """``pieces``: the ordinary pieces with their scores; higher scores merge first."""
        ranks = {score: rank for rank, score in enumerate(sorted({s for _, s in pieces}, reverse=True))}
        self.spans_words = any(SPACE in piece.lstrip(SPACE) for piece, _ in pieces)
        symbols = {piece: i for i, (piece, _) in enumerate(pieces)}
        for piece, _ in pieces:
            for character in piece:
                symbols.setdefault(character, len(symbols))
        self._width = len(symbols)
        pairs = {}
        for piece, score in pieces:
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self._width + right] = (ranks[score], symbols[piece])
        self._pairs = pairs
        self._keys = np.array(sorted(pairs) or [-1], dtype=np.int64)
        self._ranks = np.array([pairs[k][0] for k in sorted(pairs)] or [0], dtype=np.int64)
        self._merged = np.array([pairs[k][1] for k in sorted(pairs)] or [0], dtype=np.int64)
        self._symbol = np.full(0x110000, -1, dtype=np.int64)
        self._cost = np.repeat([1, 2, 3, 4], [0x80, 0x780, 0xF800, 0x100000])
        for text, symbol in symbols.items():
            if len(text) == 1:
                self._symbol[ord(text)] = symbol
        for piece, _ in pieces:
            if len(piece) == 1:
                self._cost[ord(piece)] = 1
        # ASCII characters, and neighbours among them, that no piece holds together.
        self.apart = np.zeros((256, 256), dtype=bool)
        self.apart[:128, :128] = True
        self.alone = np.arange(256) < 128
        self.alone[32] = False
        for piece, _ in pieces:
            marked = piece.replace(SPACE, " ").encode()
            for left, right in zip(marked, marked[1:], strict=False):
                self.apart[left, right] = self.alone[left] = self.alone[right] = False

    def counts(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each word."""
        lengths = np.array([len(word) for word in words])
        points = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        symbols, costs = self._symbol[points], self._cost[points]
        word = np.repeat(np.arange(len(words)), lengths)
        found = np.zeros(len(words), dtype=np.int64)
        for i in np.flatnonzero(lengths > LONG).tolist():
            found[i] = self._count_long(symbols[word == i].tolist(), costs[word == i].tolist())
        short = lengths[word] <= LONG
        symbols, costs, word = symbols[short], costs[short], word[short]
        while len(symbols):
            ranks, merged = self._pair_ranks(symbols, word)
            firsts = np.flatnonzero(np.diff(word, prepend=-1))
            # The place breaks ties between equal ranks: the leftmost pair merges.
            best = np.minimum.reduceat(np.where(ranks < _NEVER, ranks << 32 | np.arange(len(ranks)), _NEVER), firsts)
            done = best == _NEVER
            size = np.diff(firsts, append=len(word))
            left = np.repeat(done, size)
            found += np.bincount(word[left], costs[left], len(words)).astype(np.int64)
            at = best[~done] & 0xFFFFFFFF
            symbols[at], costs[at] = merged[at], 1
            left[at + 1] = True
            symbols, costs, word = symbols[~left], costs[~left], word[~left]
        return found

    def _pair_ranks(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each symbol, the rank of its merge with the next one of its word, and the symbol it gives."""
        keys = np.full(len(symbols), -2, dtype=np.int64)
        both = (word[:-1] == word[1:]) & (symbols[:-1] >= 0) & (symbols[1:] >= 0)
        keys[:-1][both] = symbols[:-1][both] * self._width + symbols[1:][both]
        place = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[place] == keys, self._ranks[place], _NEVER), self._merged[place]

    def _count_long(self, symbols: list[int], costs: list[int]) -> int:
        """The same merges in the same order, with the candidate pairs of one long word in a heap."""
        size = len(symbols)
        following, preceding = list(range(1, size + 1)), list(range(-1, size - 1))

        def pair(i: int) -> tuple[int, int, int, int, int] | None:
            if i < 0 or (j := following[i]) >= size or min(symbols[i], symbols[j]) < 0:
                return None
            known = self._pairs.get(symbols[i] * self._width + symbols[j])
            return known and (known[0], i, symbols[i], symbols[j], known[1])

        heap = [x for i in range(size) if (x := pair(i))]
        heapq.heapify(heap)
        while heap:
            _, i, left, right, merged = heapq.heappop(heap)
            j = following[i]
            if symbols[i] != left or j >= size or symbols[j] != right:
                continue  # one of them has merged with another
            symbols[i], costs[i], symbols[j], costs[j] = merged, 1, -2, 0
            following[i] = following[j]
            if following[i] < size:
                preceding[following[i]] = i
            for changed in (preceding[i], i):
                if new := pair(changed):
                    heapq.heappush(heap, new)
        return sum(costs)


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """The ordinary pieces of a sentencepiece model and their scores."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [
        (model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]


def pretokens(texts: Texts, merger: PieceMerger) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the pre-tokens: cuts are made between neighbours that no piece holds together.

    Those are pairs of ASCII characters that the vocabulary doesn't join, and a space
    behind any other character.
    """
    data = texts.data
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[texts.offsets] = True
    cut[1:-1] |= merger.apart[data[:-1], data[1:]]
    alone = merger.alone[data]
    cut[:-1] |= alone
    cut[1:] |= alone
    if not merger.spans_words:
        after_space = np.zeros(len(data), dtype=bool)
        after_space[1:] = data[:-1] == 32
        mark = [int(b) for b in SPACE.encode()]
        after_space[3:] |= (data[:-3] == mark[0]) & (data[1:-2] == mark[1]) & (data[2:-1] == mark[2])
        cut[:-1] |= (data == 32) & ~after_space
    bounds = np.flatnonzero(cut)
    return bounds[:-1], bounds[1:]


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    Counts equal those of the sentencepiece library for a BPE model that adds a
    space in front and keeps characters and spaces as they are.  No begin or end
    marks are added, and names of special tokens within a text are ordinary text.
    A null text counts as empty and has no tokens.  ``model_file`` is sent to the
    executors.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = model_file.rsplit("/", 1)[-1]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = PieceMerger(read_pieces(SparkFiles.get(name)))
        memo = Memo(lambda spans: merger.counts(
            [span.decode().replace(" ", SPACE) for span in spans]
        ).reshape(-1, 1))
        for batch in batches:
            text = batch.column(1).cast(pa.large_string()).fill_null("")
            sizes = pc.binary_length(text)
            marked = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), text, pa.scalar("", pa.large_string()))
            found = [np.zeros(0, dtype=np.int64)]
            for _, texts in chunks(marked):
                starts, ends = pretokens(texts, merger)
                found.append(texts.per_text(texts.text_of(starts), memo.look_up(texts, starts, ends)[0]))
            tokens = np.where(sizes.to_numpy() > 0, np.concatenate(found), 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes.cast(pa.int64()), pa.array(tokens, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(
        docs.select("doc_id", "text"), count, f"doc_id {id_type}, n_bytes long, n_tokens long"
    ).withColumn("over_limit", F.col("n_tokens") > limit)
