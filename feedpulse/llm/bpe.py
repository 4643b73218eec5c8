"""BPE encoding and decoding with an automaton compiled from the merge list.

Read as a machine over tokens, byte-pair encoding accepts exactly the token sequences
that the merges would produce. The machine starts as one state that reads every symbol.
Each merge (u, v) -> w adds a gadget: where u and then v could be read, w can be read
instead, and v can no longer follow u. The state after a token then depends on that
token alone, so the machine is deterministic, and an arc between two tokens exists
unless a gadget removed it from one of the pieces that the two were built from.

A word's encoding is the only path that spells it. It is found from left to right: the
state after each character is the one token that ends there and has an arc from the state
where it begins. Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import copy
import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from feedpulse.llm.common import add_columns

WORD_END = "</w>"
#: Words (runs without white space) that a task keeps encoded; then it starts afresh.
KEPT_WORDS = 400_000
#: Longer words are encoded but not kept.
KEPT_LENGTH = 64
#: Arcs that a task keeps looked up.
KEPT_ARCS = 1_000_000
#: Long words are read in steps of so many characters, which bounds the recursion.
STEP = 200

# ASCII separators that str.split() takes for white space and the tokenizer doesn't.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class MergeAutomaton:
    """States are tokens; ``arc(a, b)`` says whether token b can be read after token a."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        symbols = byte_symbols()
        self.readable = {s: vocabulary[s] for c in symbols for s in (c, c + WORD_END)
                         if s in vocabulary}
        size = max(vocabulary.values(), default=-1) + 1
        self.born = [-1] * size
        self.parts: list[tuple[int, int]] = [(-1, -1)] * size
        self.removed: dict[tuple[int, int], int] = {}
        self.never = len(merges)
        self.arcs: dict[tuple[int, int], bool] = {}
        for rank, (u, v) in enumerate(merges):
            a, b = self.readable.get(u), self.readable.get(v)
            if a is None or b is None or not self._has_arc(a, b):
                continue  # the two never meet, so the gadget adds and removes nothing
            token = self.readable[u + v] = vocabulary[u + v]
            self.removed[a, b] = rank
            self.born[token], self.parts[token] = rank, (a, b)
        # How long a token can be that ends in these three characters.
        self.reach: dict[str, int] = {}
        for token in self.readable:
            plain = token.removesuffix(WORD_END) if len(token) > len(WORD_END) else token
            end = plain[-3:] + token[len(plain):]
            self.reach[end] = max(self.reach.get(end, 0), len(plain))

    def _has_arc(self, a: int, b: int) -> bool:
        """Follow the gadgets back: the state after a token is a copy of the one after its last
        part, and an arc is a copy of its first part's, each as it stood at the merge."""
        before = self.never
        while True:
            if self.removed.get((a, b), self.never) < before:
                return False
            born_a, born_b = self.born[a], self.born[b]
            if born_a < 0 and born_b < 0:
                return True
            if born_b >= born_a:  # arcs are copied after the merge has cut v from the state of u
                b, before = self.parts[b][0], born_b + 1
            else:
                a, before = self.parts[a][1], born_a

    def arc(self, a: int, b: int) -> bool:
        known = self.arcs.get((a, b))
        if known is None:
            if len(self.arcs) >= KEPT_ARCS:
                self.arcs.clear()
            known = self.arcs[a, b] = self._has_arc(a, b)
        return known

    def _state(self, symbols: str, end: int, tail: str, states: dict) -> None:
        """Find the token that ends at ``end`` on the only path that spells the text before it,
        looking up just those earlier states that a token could follow."""
        longest = self.reach.get(symbols[end - 3 if end > 3 else 0:end] + tail, 2)
        for start in range(end - longest if end > longest else 0, end):
            token = self.readable.get(symbols[start:end] + tail)
            if token is not None:
                if start:
                    before = states.get(start)
                    if before is None:
                        self._state(symbols, start, "", states)
                        before = states[start]
                    if not (self.arcs.get((before[0], token)) or self.arc(before[0], token)):
                        continue
                states[end] = token, start
                return

    def encode(self, symbols: str) -> list[int]:
        """Ids of the tokens on the path that spells ``symbols`` and ends the word."""
        end, states = len(symbols), {}
        for early in range(STEP, end, STEP):
            self._state(symbols, early, "", states)
        self._state(symbols, end, WORD_END, states)
        path = []
        while end:
            token, end = states[end]
            path.append(token)
        return path[::-1]


class WordTokenizer:
    """Normalizes and splits text as the vocabulary's file says, and encodes its words.

    For files with NFC and lower-case normalization, byte-level symbols, word-end marks
    and white space dropped.
    """

    def __init__(self, path: str):
        import regex
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" "))
                  for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {k: np.int32(v).tobytes() for k, v in special.items()}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") \
            if special else None
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.words = regex.compile(f"[^{_SPACE}]+")
        self.symbols = dict(enumerate(byte_symbols()))
        self.labels = [""] * (max([*model["vocab"].values(), *special.values()]) + 1)
        for label, i in [*model["vocab"].items(), *special.items()]:
            self.labels[i] = label
        self.kept: dict[str, bytes] = {}
        self.path, self.library = path, None

    def emptied(self) -> WordTokenizer:
        """The same machine, with a store of its own for words and arcs, still empty."""
        new = copy.copy(self)
        new.automaton = copy.copy(self.automaton)
        new.kept, new.automaton.arcs = {}, {}
        return new

    def _word(self, word: str) -> bytes:
        """Ids of a word without white space, as 32-bit integers."""
        plain = word.lower() if word.isascii() else \
            unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
        if plain.isascii() and plain.isprintable():
            pieces = [plain] if plain.isalpha() else self.pieces.findall(plain)
        elif "Cn" in map(unicodedata.category, plain):
            pieces = self._by_library(word)
        else:
            pieces = [p.encode("utf-8", "replace").decode("latin-1").translate(self.symbols)
                      for p in ([plain] if plain.isalpha() else self.pieces.findall(plain))]
        ids: list[int] = []
        for shown in pieces:
            ids += self.automaton.encode(shown)
        made = np.array(ids, np.int32).tobytes()
        if len(word) <= KEPT_LENGTH:
            if len(self.kept) >= KEPT_WORDS:
                self.kept.clear()
            self.kept[word] = made
        return made

    def _by_library(self, word: str) -> list[str]:
        """Pieces of a word with characters that Python's Unicode tables don't know: whether
        they are letters depends on the tables of the tokenizers library."""
        if self.library is None:
            from tokenizers import Tokenizer
            self.library = Tokenizer.from_file(self.path)
        plain = self.library.normalizer.normalize_str(word)
        return [p for p, _ in self.library.pre_tokenizer.pre_tokenize_str(plain)]

    def _plain(self, text: str) -> bytes:
        odd = any(c in text for c in _SEPARATORS)
        words = self.words.findall(text) if odd else text.split()
        kept = self.kept
        return b"".join([kept.get(w) or self._word(w) for w in words])

    def encode(self, text: str | None) -> bytes:
        """Token ids of a text, as 32-bit integers; a null text has none."""
        if not text:
            return b""
        if self.at_special is None or not any(s in text for s in self.special):
            return self._plain(text)
        return b"".join([self.special.get(part) or self._plain(part)
                         for part in self.at_special.split(text)])

    def decode(self, ids: list[int]) -> str:
        """The labels of the tokens, joined by spaces (the file names no decoder)."""
        return " ".join(map(self.labels.__getitem__, ids))


_loaded: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, compiled once in each Python process.

    What it keeps of the texts goes with the caller: a process outlives its task, and the words
    of one task would take memory from all later ones.
    """
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path].emptied()


def default_file() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode(docs: DataFrame, text: str = "text", path: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` (array of int) and ``decoded`` (the text of these ids).

    Null and empty texts give an empty array and an empty string. The strings of special
    tokens in a text become those tokens. ``path`` is the vocabulary's file, which every
    executor must have. Columns with the names of the new ones are replaced.
    """
    path = path or default_file()

    def start():
        machine = tokenizer(path)

        def make(texts):
            encoded = [machine.encode(t.as_py()) for t in texts]
            sizes = np.fromiter((len(e) // 4 for e in encoded), np.int32, len(encoded))
            ids = np.frombuffer(b"".join(encoded), np.int32)
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            decoded = [machine.decode(np.frombuffer(e, np.int32).tolist()) for e in encoded]
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)),
                    pa.array(decoded, pa.string())]
        return make

    return add_columns(docs, [text], [T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                                      T.StructField("decoded", T.StringType())], start)
