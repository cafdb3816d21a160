"""Byte-pair encoding of a corpus by walking a trie of its distinct words.

If ``t`` is the last token of a prefix's encoding, the tokens before it are the encoding of the rest,
so one token per prefix describes the encodings of all prefixes. The last token is the longest one that
ends the prefix and would not have merged differently with the last token before it. The trie is walked
from its root, all prefixes of one length together, and a prefix that several words share is settled once.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import normalizers

from tradewatch.llm.tables import beside_rows

_NEVER = (1 << 31) - 1


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary with an end-of-word suffix, as read from a ``tokenizers`` JSON file.

    ``merges`` gives the order and the result of each merge of two token ids, ``parts`` the two ids
    that a token was merged from.
    """

    ids: dict[str, int]
    merges: dict[tuple[int, int], tuple[int, int]]
    parts: dict[int, tuple[int, int]]
    suffix: str
    split: str
    special: dict[str, int]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a word-level BPE tokenizer: lower-cased text, split by a pattern, words as bytes."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model = spec["model"]
    if model["type"] != "BPE" or not model["end_of_word_suffix"]:
        raise ValueError(f"{path} is not a BPE vocabulary with an end-of-word suffix")
    ids, merges, parts = model["vocab"], {}, {}
    for rank, (left, right) in enumerate(model["merges"]):
        pair, merged = (ids[left], ids[right]), ids[left + right]
        merges[pair] = (rank, merged)
        parts.setdefault(merged, pair)
    return Vocabulary(ids, merges, parts, model["end_of_word_suffix"],
                      spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"],
                      {t["content"]: t["id"] for t in spec["added_tokens"]})


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if it can be printed, else one from 256 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


#: Prefixes that words share are sought up to this length. What is longer is settled for each word, and
#: one by one once so few words are left.
_SHARED, _FEW = 64, 16


class TrieEncoder:
    """Encodes words given as bytes. Holds the vocabulary as arrays: a trie of its tokens read from their
    ends, and for each token the merges at either end that made it."""

    def __init__(self, vocabulary: Vocabulary):
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        self.size = max(vocabulary.ids.values()) + 1
        edges: dict[int, int] = {}
        parents, ends = [0], ({}, {})
        self.lengths = np.zeros(self.size + 1, dtype=np.int32)
        for token, i in vocabulary.ids.items():
            node, letters = 0, token.removesuffix(vocabulary.suffix)
            for letter in reversed(letters):
                key = node << 8 | byte[letter]
                node = edges.setdefault(key, len(parents))
                if node == len(parents):
                    parents.append(key >> 8)
            ends[letters != token][node] = i
            self.lengths[i] = len(letters)
        self.keys = np.array(sorted(edges), dtype=np.int32)
        self.nodes = np.array([edges[key] for key in self.keys.tolist()], dtype=np.int32)
        # Row 0 is for tokens within a word, row 1 for those that end it; -1 stands for no token.
        self.longest = np.full((2, len(parents)), -1, dtype=np.int32)
        self.shorter = np.full((2, self.size), -1, dtype=np.int32)
        for last, found in enumerate(ends):
            longest = self.longest[last]
            for node, parent in enumerate(parents):
                longest[node] = found.get(node, longest[parent])
                if node in found:
                    self.shorter[last, found[node]] = longest[parent] if node else -1
        merges = sorted((left * self.size + right, rank) for (left, right), (rank, _) in vocabulary.merges.items())
        self.pairs, self.ranks = np.array(merges, dtype=np.int64).reshape(-1, 2).T.copy()
        self.edges = [self._edges(vocabulary, side) for side in (1, 0)]
        self.known = np.zeros(1, dtype=np.int64)

    def _edges(self, vocabulary: Vocabulary, side: int) -> tuple[np.ndarray, np.ndarray]:
        """The tokens that stood at one end of each token while it was built, latest first, each with
        the ranks of the merges that made it and that took it up; and where each token's rows begin."""
        rows, begins = [], [0]
        for token in range(self.size):
            taken = _NEVER
            while token in vocabulary.parts:
                pair = vocabulary.parts[token]
                made = vocabulary.merges[pair][0]
                rows.append((token, made, taken))
                taken, token = made, pair[side]
            rows.append((token, -1, taken))
            begins.append(len(rows))
        return np.array(rows, dtype=np.int32), np.array(begins, dtype=np.int32)

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether text that holds the two tokens side by side is encoded as just these.

        It isn't if two tokens met at the border and would have merged before either was taken up
        from its own side. Of merges of one rank the leftmost comes first.
        """
        (a_rows, a_begins), (b_rows, b_begins) = self.edges
        apart, i, rows = np.ones(len(left), dtype=bool), 0, np.arange(len(left))
        while len(rows := rows[apart[rows] & (a_begins[left[rows]] + i < a_begins[left[rows] + 1])]):
            j, some = 0, rows
            while len(some := some[b_begins[right[some]] + j < b_begins[right[some] + 1]]):
                a, a_made, a_taken = a_rows[a_begins[left[some]] + i].T
                b, b_made, b_taken = b_rows[b_begins[right[some]] + j].T
                pair = a.astype(np.int64) * self.size + b
                at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
                rank = self.ranks[at]
                apart[some[(self.pairs[at] == pair) & (a_made <= b_taken) & (b_made < a_taken)
                           & (rank < a_taken) & (rank <= b_taken)]] = False
                some, j = some[apart[some]], j + 1
            i += 1
        return apart

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_compare``, which remembers pairs in a table of fixed size; a newer pair takes an older one's place."""
        if len(self.known) == 1:
            self.known = np.zeros(1 << 19, dtype=np.int64)
        pair = left.astype(np.int64) * self.size + right + 1
        slot = (pair * 0x9E3779B1 >> 13) & (len(self.known) - 1)
        found = self.known[slot]
        apart = (found & 1).astype(bool)
        new = np.flatnonzero(found >> 1 != pair)
        if len(new):
            _, first, same = np.unique(pair[new], return_index=True, return_inverse=True)
            first = new[first]
            fresh = self._compare(left[first], right[first])
            self.known[slot[first]] = pair[first] << 1 | fresh
            apart[new] = fresh[same]
        return apart

    def _ending(self, data: np.ndarray, at: np.ndarray, room: np.ndarray) -> np.ndarray:
        """The node of the token trie reached from each position ``at`` backwards, over ``room`` letters at most."""
        out = np.zeros(len(at), dtype=np.int32)
        rows, node, back = np.arange(len(at)), out, 0
        while len(rows):
            key = node << 8 | data[at - back]
            found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            on = self.keys[found] == key
            rows, node, at, room = rows[on], self.nodes[found[on]], at[on], room[on]
            out[rows] = node
            back += 1
            on = room > back
            rows, node, at, room = rows[on], node[on], at[on], room[on]
        return out

    def _settle(self, token: np.ndarray, states: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int,
                last: int) -> np.ndarray:
        """The last token of each prefix, of which ``token`` is the longest that could be."""
        rows = np.arange(len(token))
        while len(rows):
            if token[rows].min() < 0:
                raise ValueError("the vocabulary lacks a single byte")
            before = (sizes if np.isscalar(sizes) else sizes[rows]) - self.lengths[token[rows]]
            rows, before = rows[before > 0], before[before > 0]
            rows = rows[~self.stay_apart(states[starts[rows] + before - 1], token[rows])]
            token[rows] = self.shorter[last, token[rows]]
        return token

    def encode(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of distinct words in sorted order, end to end, and how many each word has.

        ``states`` holds for each letter the last token of the encoding of the prefix that it ends. Only
        tokens that end a word can end the whole word, and only the others its prefixes.
        """
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        starts = np.cumsum(sizes) - sizes
        shared, rows = np.zeros(len(words), dtype=np.int64), np.arange(1, len(words))
        for n in range(_SHARED):  # the letters that a word shares with the one before, whose last has no state
            rows = rows[(sizes[rows] > n) & (sizes[rows - 1] > n + 1)]
            rows = rows[data[starts[rows] + n] == data[starts[rows - 1] + n]]
            shared[rows] += 1
        fresh = np.arange(len(data)) - np.repeat(starts, sizes)
        at = np.flatnonzero(fresh >= np.repeat(shared, sizes))
        states = np.zeros(len(data), dtype=np.int32)
        states[at] = self.longest[0, self._ending(data, at, fresh[at] + 1)]
        n, rows = 1, np.flatnonzero(sizes > 1)
        while len(rows) > (_FEW if n > _SHARED else 0):
            new = shared[rows] < n
            own = starts[rows[new]]
            states[own + n - 1] = self._settle(states[own + n - 1], states, own, n, 0)
            owner = rows[np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))]
            states[starts[rows] + n - 1] = states[starts[owner] + n - 1]
            n += 1
            rows = rows[sizes[rows] > n]
        for row in rows.tolist():
            own = slice(starts[row], starts[row] + sizes[row] - 1)
            states[own] = self._settle_rest(states[own], n - 1)
        end = starts + sizes - 1
        token = self._settle(self.longest[1, self._ending(data, end, sizes)], states, starts, sizes, 1)
        rows, left, steps = np.arange(len(words)), sizes, []
        counts = np.zeros(len(words), dtype=np.int64)
        while len(rows):
            steps.append((rows, token))
            counts[rows] += 1
            left = left - self.lengths[token]
            rows, left = rows[left > 0], left[left > 0]
            token = states[starts[rows] + left - 1]
        ids, ends = np.empty(counts.sum(), dtype=np.int32), np.cumsum(counts)
        for n, (rows, token) in enumerate(steps):
            ids[ends[rows] - 1 - n] = token
        return ids, counts

    def _settle_rest(self, states: np.ndarray, settled: int) -> list[int]:
        """Settle the states of one word after those that are settled. Most are right from the start, so
        the pairs that they form are compared all at once."""
        before = np.arange(len(states)) - self.lengths[states]
        right = states[before >= 0]
        left = states[before[before >= 0]]
        known = dict(zip(zip(left.tolist(), right.tolist()), self.stay_apart(left, right).tolist()))
        states = states.tolist()
        for n in range(settled, len(states)):
            token = states[n]
            while (before := n - int(self.lengths[token])) >= 0:
                pair = states[before], token
                if pair not in known:
                    known[pair] = bool(self.stay_apart(np.array(pair[:1]), np.array(pair[1:]))[0])
                if known[pair]:
                    break
                token = int(self.shorter[0, token])
                if token < 0:
                    raise ValueError("the vocabulary lacks a single byte")
            states[n] = token
        return states


class TextEncoder:
    """Encodes whole texts: each distinct word of a group of texts once. Nothing is kept from one group
    to the next but which tokens stay apart, so memory depends on the group alone."""

    def __init__(self, vocabulary: Vocabulary):
        self.trie = TrieEncoder(vocabulary)
        self.split, self.special = vocabulary.split, vocabulary.special
        names = {i: t for t, i in (vocabulary.ids | vocabulary.special).items()}
        self.names = np.array([names.get(i, "") for i in range(max(names) + 1)], dtype=object)
        self.numbers = np.array([str(i) for i in range(len(self.names))], dtype=object)

    def words(self, text: str) -> list[str]:
        """The words of a text in order; the strings of special tokens stay whole."""
        if any(token in text for token in self.special):
            parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.words(part))]
        text = text.lower() if text.isascii() else _NORMAL.normalize_str(text)
        return regex.findall(self.split, text)

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        split = [self.words(text) for text in texts]
        distinct = set().union(*split)
        special = [token for token in self.special if token in distinct]
        words = sorted(distinct.difference(special))
        ids, counts = self.trie.encode([word.encode() for word in words])
        ids = np.concatenate([ids, np.array([self.special[token] for token in special], dtype=np.int32)])
        counts = np.concatenate([counts, np.ones(len(special), dtype=np.int64)])
        begins, place = np.cumsum(counts) - counts, {word: i for i, word in enumerate([*words, *special])}
        out = []
        for found in split:
            at = np.fromiter(map(place.__getitem__, found), dtype=np.int64, count=len(found))
            n = counts[at]
            out.append(ids[np.repeat(begins[at] - np.cumsum(n) + n, n) + np.arange(n.sum())])
        return out


_NORMAL = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text",
                 results: str = "n_tokens long, ids_sha256 string, decoded_sha256 string") -> DataFrame:
    """Each row of ``docs`` as ``row``, with those of these columns that ``results`` names:

    ``n_tokens``; ``ids``, the token ids; ``decoded``, the tokens of these ids joined by spaces as the
    vocabulary spells them; and ``ids_sha256`` and ``decoded_sha256``, digests of the decimal ids
    joined by spaces and of the decoded text. A null or empty text has no tokens, an empty table gives
    an empty result, and repeated rows and other columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(TextEncoder(vocabulary))
    names = [part.split()[0] for part in results.split(",")]

    def run(texts: pa.Array) -> list[pa.Array]:
        encoder, out = shared.value, {name: [] for name in names}
        for group in _groups(texts):
            for ids in encoder.encode(group):
                for name in names:
                    out[name].append(_RESULTS[name](ids, encoder))
        return [pa.array(out[name], _TYPES.get(name, pa.string())) for name in names]

    return beside_rows(docs, text_col, run, results)


def _groups(texts: pa.Array, characters: int = 1_000_000) -> Iterable[list[str]]:
    """Texts about a million characters at a time; a null is an empty text."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size > characters:
            yield group
            group, size = [], 0
    if group:
        yield group


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


_RESULTS: dict[str, Callable[[np.ndarray, TextEncoder], object]] = {
    "n_tokens": lambda ids, encoder: len(ids),
    "ids": lambda ids, encoder: ids,
    "decoded": lambda ids, encoder: " ".join(encoder.names[ids].tolist()),
    "ids_sha256": lambda ids, encoder: _digest(" ".join(encoder.numbers[ids].tolist())),
    "decoded_sha256": lambda ids, encoder: _digest(" ".join(encoder.names[ids].tolist())),
}
_TYPES = {"n_tokens": pa.int64(), "ids": pa.list_(pa.int32())}
