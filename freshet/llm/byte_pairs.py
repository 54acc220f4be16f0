"""Byte-pair encoding and decoding with a tokenization automaton.

The automaton reads tokens. At first it has one state and an arc for each byte, so it accepts any text, byte by byte.
Each merge (u, v) of the vocabulary, in order, adds one gadget: the state entered by u becomes a copy that lacks the
arc v, and the merged token leads from where u started to where v ended. After the last merge exactly one path spells
a given word, and it is the word's byte-pair encoding. The state entered depends on the token alone, so a state is
named by its token, and a missing arc is recognised by the numbers of the gadgets that removed it.

Texts are split into words as the vocabulary file's byte-level splitter does. Each distinct word is encoded once and
kept in a table; the texts' ids are then gathered from it.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.blocks import Block, SpanHasher, WordTable, code_points, edges, text_blocks
from freshet.llm.tables import documents

VOCABULARY = "byte_bpe_50k.json"
# Bounds of what a worker remembers between texts; beyond them it starts afresh.
KNOWN_WORDS = 1_500_000
KNOWN_ARCS = 500_000

WHITE, LETTER, NUMBER, OTHER = range(4)
# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
               0x3000]
# Endings that stay with the apostrophe before them.
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """For every code point: white space, letter, number or anything else."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8)
    table[WHITE_SPACE] = WHITE
    return table


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenAutomaton:
    """Accepts exactly the token sequences that byte-pair encoding produces."""

    def __init__(self, tokens: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
        self.tokens = tokens
        self.longest = max(map(len, tokens))
        size = max(tokens.values()) + 1
        never = len(merges)
        # The gadget that made a token, and the tokens it joined; single bytes were there before any gadget.
        self.made, self.left, self.right = [-1] * size, [-1] * size, [-1] * size
        self.gadgets: dict[int, int] = {}
        self.size, self.never = size, never
        self.reached = {t for word, t in tokens.items() if len(word) == 1}
        self.arcs: dict[int, bool] = {}
        for number, (u, v) in enumerate(merges):
            self._add_gadget(number, tokens[u], tokens[v], tokens[u + v])
        self.arcs.clear()

    def _add_gadget(self, number: int, u: int, v: int, merged: int) -> None:
        if u * self.size + v in self.gadgets or merged in self.reached or not self._has_arc(u, v):
            return
        self.gadgets[u * self.size + v] = number
        self.made[merged], self.left[merged], self.right[merged] = number, u, v
        self.reached.add(merged)

    def _has_arc(self, state: int, token: int) -> bool:
        """Whether no gadget has removed the arc ``token``, or the arcs it was built from, from ``state``.

        The state of a merged token is that of its right part when it was made, so of the right part's gadgets only
        the earlier ones count. An arc copied from that of its left part is missing if that was missing by then.
        """
        u, before = state, self.never
        while u >= 0:
            v, until = token, self.never
            while v >= 0:
                gadget = self.gadgets.get(u * self.size + v)
                if gadget is not None and gadget < before and gadget <= until:
                    return False
                v, until = self.left[v], self.made[v]
            u, before = self.right[u], self.made[u]
        return True

    def step(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow; the arcs asked for are kept as a table."""
        key = state * self.size + token
        known = self.arcs.get(key)
        if known is None:
            if len(self.arcs) > KNOWN_ARCS:
                self.arcs.clear()
            known = self.arcs[key] = self._has_arc(state, token)
        return known

    def encode(self, word: bytes) -> list[int]:
        """The labels of the only accepted path that spells ``word``.

        Longer arcs are tried first. Each prefix of a word has one accepted path as well, so a place from which no
        arc leads on is never tried again.
        """
        path: list[int] = []
        starts: list[int] = []
        place, end = 0, min(len(word), self.longest)
        closed = set()
        while place < len(word):
            while end > place:
                token = self.tokens.get(word[place:end])
                if (token is not None and token in self.reached and end not in closed
                        and (not path or self.step(path[-1], token))):
                    break
                end -= 1
            if end > place:
                path.append(token)
                starts.append(place)
                place, end = end, min(len(word), end + self.longest)
            else:
                closed.add(place)
                end, place = place - 1, starts.pop()
                path.pop()
        return path


class BytePairs:
    """Encoder and decoder for one vocabulary file; keeps the ids of the words it has met."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        to_byte = byte_characters()
        spelled = {token: bytes(map(to_byte.__getitem__, token)) for token in stored["model"]["vocab"]}
        tokens = {spelled[token]: number for token, number in stored["model"]["vocab"].items()}
        pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in stored["model"]["merges"])
        self.automaton = TokenAutomaton(tokens, [(spelled[u], spelled[v]) for u, v in pairs])
        self.special = {x["content"]: x["id"] for x in stored["added_tokens"]}
        labels = {number: word for word, number in tokens.items()}
        labels |= {number: text.encode() for text, number in self.special.items()}
        self.labels = Labels([labels.get(i, b"") for i in range(max(labels) + 1)])
        self.words = WordTable(KNOWN_WORDS)
        self.forget()

    def forget(self) -> None:
        self.firsts = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, end to end, and where each text's ids start and end."""
        text, codes, places = code_points(block)
        if not text:
            return self.ids[:0], np.zeros(len(block.offsets), np.int64)
        starts = self._word_starts(text, codes, places)
        ends = np.append(starts[1:], len(codes))
        rows = self.words.find(SpanHasher(codes)(starts, ends), self.forget,
                               lambda at: self._add([text[a:b] for a, b in zip(starts[at], ends[at])]))
        counts = self.counts[rows]
        bounds = np.concatenate(([0], np.cumsum(counts)))[np.searchsorted(starts, places)]
        return self.ids[spread(self.firsts[rows], counts)], bounds

    def _word_starts(self, text: str, codes: np.ndarray, places: np.ndarray) -> np.ndarray:
        edge = edges(places, len(codes))
        whole = []
        for special in self.special:
            at = text.find(special)
            while at >= 0:
                # Text from two rows doesn't make a special token.
                if not edge[at + 1:at + len(special)].any():
                    whole.append((at, at + len(special)))
                at = text.find(special, at + len(special))
        for start, end in whole:
            edge[[start, end]] = True
        edge = edge[:-1]
        kinds = character_kinds()[codes]
        cut = edge.copy()
        cut[1:] |= kinds[1:] != kinds[:-1]
        # A run of white space before a word gives up its last character, and a plain space joins the word.
        words = np.flatnonzero((kinds[1:] != WHITE) & (kinds[:-1] == WHITE) & ~edge[1:]) + 1
        cut[words - 1] = True
        cut[words] = codes[words - 1] != 0x20
        marks = np.flatnonzero(cut & (codes == ord("'")))
        for ending in CONTRACTIONS:
            size = len(ending)
            found = marks[marks + size < len(codes)]
            for i, letter in enumerate(ending, 1):
                found = found[(codes[found + i] == ord(letter)) & ~edge[found + i]]
            cut[found + 1] = False
            after = found + size + 1
            cut[after[after < len(codes)]] = True
        for start, end in whole:
            cut[start + 1:end] = False
        return np.flatnonzero(cut)

    def _add(self, words: list[str]) -> None:
        found = [self._encode_word(word) for word in words]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        self.firsts = np.concatenate((self.firsts, len(self.ids) + np.cumsum(counts) - counts))
        self.counts = np.concatenate((self.counts, counts))
        self.ids = np.concatenate((self.ids, np.fromiter((i for x in found for i in x), np.uint32, counts.sum())))

    def _encode_word(self, word: str) -> list[int]:
        special = self.special.get(word)
        return self.automaton.encode(word.encode()) if special is None else [special]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the arcs' labels spell; sequences that aren't UTF-8 become U+FFFD."""
        spelled = self.labels.join(ids)
        return spelled.decode("utf-8", "replace").encode()


class Labels:
    """A byte string per id, joined for many ids at once."""

    def __init__(self, labels: list[bytes]):
        self.sizes = np.fromiter(map(len, labels), np.int64, len(labels))
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(labels), np.uint8)

    def join(self, ids: np.ndarray) -> bytes:
        return self.data[spread(self.firsts[ids], self.sizes[ids])].tobytes()


def spread(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``firsts[0], firsts[0] + 1, ...``, ``counts[0]`` of them, then the same for the next."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(firsts - ends + counts, counts)


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """The encoder for a vocabulary file, compiled once in each Python worker."""
    return BytePairs(path)


def encode_texts(column: pa.Array, path: str) -> Iterator[np.ndarray]:
    """The token ids of each text, null counting as empty."""
    pairs = byte_pairs(path)
    for block in text_blocks(column):
        ids, bounds = pairs.encode(block)
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield ids[start:end]


def encode(text, vocabulary: str | None = None):
    """A column of token id arrays for a column of texts; null texts give empty arrays."""
    path = vocabulary or default_vocabulary()

    @F.arrow_udf("array<int>")
    def ids(column: pa.Array) -> pa.Array:
        return pa.array([x.astype(np.int32) for x in encode_texts(column, path)], pa.list_(pa.int32()))

    return ids(text)


def decode(ids, vocabulary: str | None = None):
    """A column of texts for a column of token id arrays; null arrays give null."""
    path = vocabulary or default_vocabulary()

    @F.arrow_udf("string")
    def texts(column: pa.Array) -> pa.Array:
        pairs = byte_pairs(path)
        return pa.array([None if x is None else pairs.decode(np.array(x, np.int64)).decode()
                         for x in column.to_pylist()], pa.string())

    return texts(ids)


def encoding_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     vocabulary: str | None = None) -> DataFrame:
    """Encode each text, decode the ids again, and return digests of both, to compare encoders without storing ids.

    Returns one row per input row: ``id_column``; ``n_tokens``; ``ids_sha256``, of the decimal ids joined by commas;
    ``decoded_sha256``, of the decoded text in UTF-8. Null texts count as empty; other columns are ignored.
    """
    path = vocabulary or default_vocabulary()

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(column: pa.Array) -> pa.Array:
        pairs = byte_pairs(path)
        decimals = decimal_labels(len(pairs.labels.sizes))
        sizes, encoded, decoded = [], [], []
        for ids in encode_texts(column, path):
            sizes.append(len(ids))
            encoded.append(hashlib.sha256(decimals.join(ids)[:-1]).hexdigest())
            decoded.append(hashlib.sha256(pairs.decode(ids)).hexdigest())
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_column), digests(F.col(text_column).cast("string")).alias("found")).select(
        id_column, "found.*")


@lru_cache(maxsize=2)
def decimal_labels(size: int) -> Labels:
    return Labels([b"%d," % i for i in range(size)])


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text they decode to."""
    return encoding_digests(documents(spark, root))
