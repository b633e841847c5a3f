"""Token counts from a tokenizer compiled to a counting transducer.

A byte-pair vocabulary with word ends is compiled, on demand, to a
deterministic transducer: it reads a word symbol by symbol, and every
transition carries the change in the number of tokens that encode the prefix
read so far.  The sum along the path is the word's token count; no token list
is ever built.

Two facts make the automaton finite and exact.  The encoding of a prefix is
fixed by its last token, because a sequence is the encoding of its text exactly
if every two neighbours are (no merge crosses their border).  And only those
earlier positions matter from which a vocabulary entry can still grow.

Long texts are cut into chunks.  A chunk's state map says what it does from any
entry state: the piece of word before its first white space, which depends on
the entry, the tokens after that, which do not, and the open word at its end.
Maps compose associatively, so a scan over pairs joins the chunks.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import plain_text

#: White space as the tokenizer's patterns see it (Unicode White_Space).
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CONTROLS = re.compile(r"[\x1c-\x1f]")
CHUNK_CHARS = 1 << 16
#: Words and automaton states kept by each worker before its tables start afresh.
KNOWN_WORDS, KNOWN_STATES = 600_000, 200_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class CountingTransducer:
    """Counts the tokens of words; states and transitions are compiled when first met."""

    def __init__(self, vocabulary: Iterable[str], merges: Iterable[tuple[str, str]], word_end: str):
        self.word_end = word_end
        self.tokens = set(vocabulary)
        self.rank = {(a, b): r for r, (a, b) in enumerate(merges)}
        self.parts = {a + b: (a, b, r) for (a, b), r in self.rank.items()}
        # What can still grow: the last symbol of a token is a letter, or a letter with the word end.
        bodies = (t.removesuffix(word_end) for t in self.tokens)
        self.prefixes = {t[:n] for t in bodies for n in range(1, len(t))}
        self.edges: tuple[dict, dict] = {}, {}
        self.clear()

    def clear(self) -> None:
        """Forget the compiled part; state 0 is the start of a word."""
        self.borders: dict[tuple[str, str], bool] = {}
        self.states: list[tuple] = [((), "")]
        self.numbers: dict[tuple, int] = {self.states[0]: 0}
        self.steps: list[dict[str, tuple[int, int]]] = [{}]

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """Symbols that stand at one end of ``token`` while it is built, with the rank that uses each up."""
        if (out := self.edges[side].get(token)) is None:
            out, part, used = [], token, float("inf")
            while part in self.parts:
                out.append((part, used))
                *halves, used = self.parts[part]
                part = halves[side]
            out.append((part, used))
            self.edges[side][token] = out
        return out

    def _border_holds(self, left: str, right: str) -> bool:
        """Whether no merge joins the two tokens when their texts stand side by side."""
        if (known := self.borders.get((left, right))) is None:
            # Of equal pairs the leftmost merges first, hence < on one side and <= on the other.
            rank, known, rights = self.rank, True, self._edge(right, 0)
            for x, x_used in self._edge(left, 1):
                for y, y_used in rights:
                    if (x, y) in rank and rank[x, y] < x_used and rank[x, y] <= y_used:
                        known = False
            self.borders[left, right] = known
        return known

    def _compile(self, state: int, symbol: str) -> tuple[int, int]:
        """The next state and the tokens emitted on reading ``symbol``.

        A state lists the vocabulary prefixes that end here and can grow, each
        with the last token before it and the tokens before it less those so
        far, then the last token itself.
        """
        growing, last = self.states[state]
        starts = (*growing, ("", last, 0))
        for prefix, before, lag in starts:
            token = prefix + symbol
            if token in self.tokens and (not before or self._border_holds(before, token)):
                emitted = lag + 1
                break
        else:
            raise ValueError(f"the vocabulary lacks the symbol {symbol!r}")
        follows = (tuple([(p + symbol, b, n - emitted) for p, b, n in starts if p + symbol in self.prefixes]), token)
        if (number := self.numbers.get(follows)) is None:
            number = self.numbers[follows] = len(self.states)
            self.states.append(follows)
            self.steps.append({})
        self.steps[state][symbol] = number, emitted
        return number, emitted

    def count(self, symbols: str) -> int:
        """Tokens of one word, given as byte symbols."""
        if not symbols:
            return 0
        if len(self.states) > KNOWN_STATES:
            self.clear()
        state, total, steps = 0, 0, self.steps
        for symbol in symbols[:-1]:
            state, emitted = steps[state].get(symbol) or self._compile(state, symbol)
            total += emitted
        symbol = symbols[-1] + self.word_end
        return total + (steps[state].get(symbol) or self._compile(state, symbol))[1]


class TextCounter:
    """Counts the tokens of whole texts as the tokenizer file's own library does."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or kinds != ["NFC", "Replace", "Lowercase"] or not model["end_of_word_suffix"]:
            raise ValueError("only lower-case byte-pair vocabularies with word ends are supported")
        merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        self.machine = CountingTransducer(model["vocab"], merges, model["end_of_word_suffix"])
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.symbols = byte_symbols()
        self.words = re.compile(f"[^{SPACE}]+")
        self.known: dict[str, int] = {}
        self.known_pieces: dict[str, int] = {}

    def _piece(self, piece: str) -> int:
        if (n := self.known_pieces.get(piece)) is None:
            if len(self.known_pieces) > KNOWN_WORDS:
                self.known_pieces.clear()
            n = self.machine.count("".join(self.symbols[b] for b in piece.encode()))
            self.known_pieces[piece] = n
        return n

    def word(self, word: str) -> int:
        """Tokens of a stretch of text without white space."""
        if (n := self.known.get(word)) is None:
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
            letters = word.rstrip(".,")
            if letters.isascii() and letters.isalpha():
                n = self._piece(letters.lower()) + (self._piece(word[len(letters):]) if letters != word else 0)
            else:
                n = self._mixed(word)
            self.known[word] = n
        return n

    def _mixed(self, word: str) -> int:
        parts = self.special.split(word) if self.special and "<" in word else [word]
        n = len(parts) - 1
        for part in parts:
            # Letter by letter, a capital sigma is always the plain small one.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            n += self._piece(part) if part.isalpha() else sum(map(self._piece, self.pieces.findall(part)))
        return n

    def chunk_map(self, chunk: str) -> tuple[str, int | None, str]:
        """What a chunk does from any entry state: (text that ends the open word, tokens, new open word).

        Tokens are None where the chunk has no white space: it then only
        lengthens the open word.
        """
        # str.split also splits at four control characters, which are no white space here.
        words = self.words.findall(chunk) if CONTROLS.search(chunk) else chunk.split()
        if not words:
            return ("", 0, "") if chunk else ("", None, "")
        opens, closes = chunk.startswith(words[0]), chunk.endswith(words[-1])
        if len(words) == 1 and len(words[0]) == len(chunk):
            return chunk, None, ""
        head = words.pop(0) if opens else ""
        tail = words.pop() if closes else ""
        known = self.known
        return head, sum(known[w] if w in known else self.word(w) for w in words), tail

    def compose(self, a: tuple, b: tuple) -> tuple:
        """The state map of two neighbouring stretches of text."""
        if a[1] is None:
            return a[0] + b[0], b[1], b[2]
        if b[1] is None:
            return a[0], a[1], a[2] + b[0]
        return a[0], a[1] + self.word(a[2] + b[0]) + b[1], b[2]

    def text(self, text: str) -> int:
        """Tokens of a whole text."""
        maps = [self.chunk_map(text[i:i + CHUNK_CHARS]) for i in range(0, len(text), CHUNK_CHARS)] or [("", 0, "")]
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        head, tokens, tail = maps[0]
        return self.word(head) + (tokens or 0) + self.word(tail)


def count_tokens(docs: DataFrame, tokenizer_file: str, *, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every text: ``(id, n_bytes, n_tokens, over_limit)``.

    ``tokenizer_file`` is a JSON definition readable where the job is submitted.
    One row comes back per input row, repeated rows included; a null text counts
    as empty, with 0 tokens.  Other columns are not read, whatever their names.
    """
    with open(os.fspath(tokenizer_file), encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TextCounter(definition.value)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "n_bytes": batch["n_bytes"],
                                "n_tokens": [counter.text(t) for t in batch["text"]]})

    text = plain_text(text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"),
                       text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInPandas(counted, f"id {kind}, n_bytes bigint, n_tokens bigint")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
