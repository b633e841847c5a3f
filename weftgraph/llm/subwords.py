"""Sub-word encoding and decoding with a byte-pair SentencePiece model.

Texts fall apart into words that no vocabulary entry crosses, so each distinct
word is encoded once per batch.  All new words of a batch merge together in flat
numpy arrays: every round looks up the pairs of neighbouring symbols, finds each
word's best pair by a segmented minimum, merges it, and compacts the arrays,
until no pair remains.  A very long word would need very many such rounds, so its
rounds take the best pair from a table of places by rank and look only at the
places beside the last merges.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import plain_text

SPACE = "▁"
NORMAL, BYTE = 1, 6
NONE = np.iinfo(np.int64).max
#: Distinct words kept by each worker before its table starts afresh.
KNOWN_WORDS = 500_000
#: Texts encoded together.
TEXTS = 500
#: Words of more characters merge by places, each on its own.
LONG_WORD = 1_000


def read_model(path: str) -> tuple[list[str], list[float], list[int]]:
    """Pieces, scores and kinds of a model file; only plain byte-pair models with byte fallback are taken."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(os.fspath(path), "rb") as f:
        model.ParseFromString(f.read())
    rules, trained = model.normalizer_spec, model.trainer_spec
    if (trained.model_type != trained.BPE or not trained.byte_fallback or rules.precompiled_charsmap
            or not rules.add_dummy_prefix or rules.remove_extra_whitespaces or trained.treat_whitespace_as_suffix):
        raise ValueError("only byte-pair models with byte fallback and no text normalization are supported")
    return [p.piece for p in model.pieces], [p.score for p in model.pieces], [p.type for p in model.pieces]


class SubwordModel:
    """Encodes and decodes texts; ``ids`` are those of the model file."""

    def __init__(self, pieces: Sequence[str], scores: Sequence[float], kinds: Sequence[int]):
        self.size = len(pieces)
        normal = {p: i for i, p in enumerate(pieces) if kinds[i] == NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in normal):
            raise ValueError("an entry of the vocabulary crosses a word border")
        #: Lower ranks merge first; equal scores share a rank.
        self.rank = np.unique(-np.asarray(scores), return_inverse=True)[1].astype(np.int64)
        self.of_char = np.full(0x110000, -1, np.int64)
        for p, i in normal.items():
            if len(p) == 1:
                self.of_char[ord(p)] = i
        pairs, self.apart = {}, np.ones(self.size, bool)
        for p, i in normal.items():
            for cut in range(1, len(p)):
                a, b = normal.get(p[:cut]), normal.get(p[cut:])
                if a is not None and b is not None:
                    pairs[a * self.size + b] = i
                    for half in (a, b):  # merging this half can open a pair that must go first
                        self.apart[half] &= self.rank[half] < self.rank[i]
        # A table twice the pairs' number or more, probed at neighbouring slots.
        self.bits = max(4, len(pairs).bit_length() + 2)
        self.slots = np.full((1 << self.bits) + 64, -1, np.int64)
        self.merged = np.full(len(self.slots), -1, np.int64)
        self.probes = 0
        for key, made in pairs.items():
            at = home = int(self._home(np.array([key]))[0])
            while self.slots[at] >= 0:
                at += 1
            self.slots[at], self.merged[at] = key, made
            self.probes = max(self.probes, at - home + 1)
        self.names = list(map(str, range(self.size)))
        self.byte_ids = [0] * 256
        self.surface = [p.replace(SPACE, " ").encode() if kinds[i] == NORMAL else b"" for i, p in enumerate(pieces)]
        for i, p in enumerate(pieces):
            if kinds[i] == BYTE:
                self.byte_ids[int(p[1:-1], 16)] = i
                self.surface[i] = bytes([int(p[1:-1], 16)])
        lone = "".join(re.escape(c) for c in "\n\t" if self.of_char[ord(c)] < 0)
        # Marks that no entry joins to a letter before them, so that "word" and "word," share one encoding.
        marks = "".join(re.escape(c) for c in ".,;:!?" if not any(re.search(rf"\w\{c}", p) for p in normal))
        self.words = re.compile((f"{SPACE}*\\w++(?![^{SPACE}{lone}{marks}])|" if marks else "")
                                + f"{SPACE}*[^{SPACE}{lone}]+|{SPACE}+" + (f"|[{lone}]" if lone else ""))
        self.known: dict[str, tuple[int, str, bytes]] = {}
        # A long run of spaces turns into equal blocks from the left, one merge at a time; they can be cut off before.
        front = self.encode_words([SPACE * 256])[0][:8]
        self.block = len(self.surface[front[0]]) if len(set(front)) == 1 else 0

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The entry that each pair makes, or -1."""
        keys = np.where((left >= 0) & (right >= 0), left * self.size + right, -2)
        at, out = self._home(keys), np.full(len(keys), -1, np.int64)
        for _ in range(self.probes):
            hit = self.slots[at] == keys
            out[hit] = self.merged[at[hit]]
            at += 1
        return out

    def _characters(self, text: str) -> np.ndarray:
        """The entry of each character; one outside the model is its code point below -1."""
        chars = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        symbols = self.of_char[chars]
        return np.where(symbols < 0, -1 - chars, symbols)

    def _merge_by_places(self, symbols: np.ndarray) -> list[int]:
        """Merge one long word; the work grows with its merges, not with its length times its rounds."""
        end = len(symbols)
        symbols = np.r_[symbols, -1]  # a last symbol that joins nothing, also found to the left of the first
        after, before = np.arange(1, end + 2), np.arange(-1, end)
        after[end] = end
        made, alive = np.r_[self._join(symbols[:-1], symbols[1:]), -1], np.ones(end, bool)
        waiting: dict[int, list[np.ndarray]] = {}
        ranks: list[int] = []

        def await_turn(places: np.ndarray) -> None:
            places = places[made[places] >= 0]
            rank = self.rank[made[places]]
            order = np.argsort(rank, kind="stable")
            places, rank = places[order], rank[order]
            starts = np.flatnonzero(np.r_[True, rank[1:] != rank[:-1]]) if len(rank) else rank
            for r, a, b in zip(rank[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(rank)], strict=False):
                if r not in waiting:
                    waiting[r] = []
                    heappush(ranks, r)
                waiting[r].append(places[a:b])

        await_turn(np.arange(end))
        while ranks:
            rank = heappop(ranks)
            places = np.unique(np.concatenate(waiting.pop(rank)))
            places = places[(made[places] >= 0) & (self.rank[made[places]] == rank)]
            if not len(places):
                continue
            # Of places that overlap, each second from the left.
            found, fresh = places, np.r_[True, after[places[:-1]] != places[1:]]
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(places)), 0))
            places = places[(np.arange(len(places)) - run) % 2 == 0]
            entry, right = made[places], after[places]
            beyond = after[right]
            # A merge can open a pair that goes before the merges to its right.
            beside = np.r_[False, beyond[:-1] == places[1:]]
            left = np.where(beside, np.r_[-1, entry[:-1]], symbols[before[places]])
            opened = np.stack([self._join(left, entry), self._join(entry, symbols[beyond])])
            first = np.flatnonzero(((opened >= 0) & (self.rank[opened] <= rank)).any(0))
            if len(first) and first[0] + 1 < len(places):
                cut = first[0] + 1
                await_turn(found[found > places[cut - 1]])
                places, entry, right, beyond = places[:cut], entry[:cut], right[:cut], beyond[:cut]
            symbols[places], made[right], alive[right] = entry, -1, False
            after[places] = beyond
            inner = beyond < end
            before[beyond[inner]] = places[inner]
            changed = np.unique(np.r_[before[places], places])
            changed = changed[changed >= 0]
            made[changed] = self._join(symbols[changed], symbols[after[changed]])
            await_turn(changed)
        return symbols[:-1][alive].tolist()

    def encode_words(self, words: Sequence[str]) -> list[list[int]]:
        """Ids of each word, spaces written as the model writes them; characters outside the model become bytes."""
        out: list = [[]] * len(words)
        long = [i for i, w in enumerate(words) if len(w) > LONG_WORD]
        if long:
            words = list(words)
            for i in long:
                out[i], words[i] = self._merge_by_places(self._characters(words[i])), ""
        symbols = self._characters("".join(words))
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        while len(symbols):
            made = np.full(len(symbols), -1, np.int64)
            made[:-1] = self._join(symbols[:-1], symbols[1:])
            made[:-1][word[:-1] != word[1:]] = -1
            place = np.arange(len(symbols))
            order = np.where(made >= 0, (self.rank[made] << 32) | place, NONE)
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.minimum.reduceat(order, starts)
            lengths = np.diff(np.r_[starts, len(symbols)])
            done = np.repeat(best == NONE, lengths)
            if done.any():
                ready = symbols[done].tolist()
                at = 0
                for w, n in zip(word[starts[best == NONE]].tolist(), lengths[best == NONE].tolist(), strict=True):
                    out[w] = ready[at:at + n]
                    at += n
            first = best[best != NONE] & 0xFFFFFFFF
            # Every place that makes the same entry as the word's best pair, of overlapping ones each second.
            wanted = np.full(len(symbols), -2, np.int64)
            wanted[~done] = np.repeat(np.where(self.apart[made[first]], made[first], -2), lengths[best != NONE])
            same = np.flatnonzero(made == wanted)
            fresh = np.r_[True, np.diff(same) != 1] if len(same) else np.zeros(0, bool)
            run = same[np.maximum.accumulate(np.where(fresh, np.arange(len(same)), 0))] if len(same) else same
            merge = np.zeros(len(symbols), bool)
            merge[first] = merge[same[(same - run) % 2 == 0]] = True
            symbols = np.where(merge, made, symbols)
            keep = ~done
            keep[1:] &= ~merge[:-1]
            symbols, word = symbols[keep], word[keep]
        return [[i for s in ids for i in ([s] if s >= 0 else (self.byte_ids[b] for b in chr(-1 - s).encode()))]
                if ids and min(ids) < 0 else ids for ids in out]

    def split(self, text: str) -> list[str]:
        """The words of a text, which encode independently."""
        if not text:
            return []
        words = self.words.findall(SPACE + text.replace(" ", SPACE))
        if self.block and SPACE * (9 * self.block) in text.replace(" ", SPACE):
            words = [part for w in words for part in self._blocks(w)]
        return words

    def _blocks(self, word: str) -> list[str]:
        spaces = len(word) - len(word.lstrip(SPACE))
        blocks = max(0, spaces // self.block - 8)
        return [SPACE * self.block] * blocks + [word[blocks * self.block:]]

    def learn(self, texts: Sequence[list[str]]) -> None:
        """Encode the words of these texts that are not known yet, all together."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = list({w for words in texts for w in words}.difference(self.known))
        names, surface = self.names, self.surface
        for w, ids in zip(new, self.encode_words(new), strict=True):
            self.known[w] = len(ids), ",".join([names[i] for i in ids]), b"".join([surface[i] for i in ids])

    def bytes_of(self, ids: Sequence[int]) -> bytes:
        return b"".join([self.surface[i] for i in ids])

    def encode(self, text: str) -> list[int]:
        return [i for ids in self.encode_words(self.split(text)) for i in ids]

    def decode(self, ids: Sequence[int]) -> str:
        """The text of ``ids``; the space that encoding puts first is taken off again."""
        return self.bytes_of(ids).removeprefix(b" ").decode(errors="replace")


def encode_texts(docs: DataFrame, model_file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text: ``(id, n_tokens, ids, decoded)``.

    ``ids`` is a string of decimal ids joined by commas (``split`` and a cast
    make an array of it); ``decoded`` is the text that these ids decode to.  One
    row comes back per input row, repeated rows included.  A null or empty text
    has no ids and decodes to the empty text.  Other columns are not read.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_file))

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        subwords = SubwordModel(*model.value)
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.iloc[at:at + TEXTS]
                texts = [subwords.split(t) for t in part["text"]]
                subwords.learn(texts)
                known, counts, ids, decoded = subwords.known, [], [], []
                for words in texts:
                    found = [known[w] for w in words]
                    counts.append(sum([f[0] for f in found]))
                    ids.append(",".join([f[1] for f in found]))
                    decoded.append(b"".join([f[2] for f in found]).removeprefix(b" ").decode(errors="replace"))
                yield pd.DataFrame({"id": part["id"].array, "n_tokens": counts, "ids": ids, "decoded": decoded})

    rows = docs.select(F.col(id_col).alias("id"), plain_text(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInPandas(encoded, f"id {kind}, n_tokens bigint, ids string, decoded string")
            .withColumnRenamed("id", id_col))
