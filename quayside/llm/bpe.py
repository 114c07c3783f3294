"""Byte-pair encoding of whole columns with a public tokenizer file.

A batch's texts are cut into words, and each distinct word is encoded once,
all of them together.  An index maps every pair of neighbouring symbols to all
the positions where it occurs; the pairs that occur are merged by ascending
rank, each at all of its positions at once, and every merge moves the positions
next to it to the lists of their new pairs.

The file is a ``tokenizers`` JSON file with a BPE model over byte characters
that marks word ends with a suffix, lower-cases its input and drops white space.
"""

from __future__ import annotations

import json
import unicodedata
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.text_arrays import blocks, ragged, words_of


# The words of so much text are encoded together.
VOCABULARY_BYTES = 12_000_000


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where Latin-1 prints it, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class BytePairTokenizer:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, vocabulary = spec["model"], spec["model"]["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        # A line end separates the words that are cut in one go.
        self.pattern = split["pattern"]["Regex"] + r"|\n"
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = 1 + max([*vocabulary.values(), *self.special.values()])
        tokens = [""] * self.size
        for token, i in [*vocabulary.items(), *self.special.items()]:
            tokens[i] = token
        self.tokens = pa.array(tokens, pa.large_string())
        characters = _byte_characters()
        self.inner = np.array([vocabulary[c] for c in characters], dtype=np.int64)
        self.last = np.array([vocabulary[c + suffix] for c in characters], dtype=np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.left = np.array([vocabulary[a] for a, _ in merges], dtype=np.int64)
        self.right = np.array([vocabulary[b] for _, b in merges], dtype=np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)
        made = np.full(self.size, -1)
        np.maximum.at(made, self.merged, np.arange(len(merges)))
        if (np.maximum(made[self.left], made[self.right]) >= np.arange(len(merges))).any():
            raise ValueError("a merge uses a symbol that only a later merge makes")
        pairs = self.left * self.size + self.right
        self.ranks = np.argsort(pairs)
        self.pairs = pairs[self.ranks]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, -1 for pairs that never merge."""
        pair = left * self.size + right
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[place] == pair, self.ranks[place], -1)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of non-empty words, one after another, and the number of each word's ids."""
        size = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        ends = np.cumsum(size)
        symbol = self.inner[data]
        symbol[ends - 1] = self.last[data[ends - 1]]
        following = np.arange(1, len(data) + 1)
        following[ends - 1] = -1
        before = np.arange(-1, len(data) - 1)
        before[ends - size] = -1
        index: dict[int, list[np.ndarray]] = defaultdict(list)

        def enter(at: np.ndarray) -> None:
            rank = self._rank(symbol[at], symbol[following[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            if len(at):
                order = np.argsort(rank, kind="stable")
                at, rank = at[order], rank[order]
                cuts = [0, *(np.flatnonzero(rank[1:] != rank[:-1]) + 1).tolist(), len(rank)]
                for r, a, b in zip(rank[cuts[:-1]].tolist(), cuts, cuts[1:]):
                    index[r].append(at[a:b])

        enter(np.flatnonzero(following >= 0))
        for rank in range(len(self.merged)):
            lists = index.pop(rank, None)
            if lists is None:
                continue
            at = np.unique(np.concatenate(lists)) if len(lists) > 1 else lists[0]
            left, right = self.left[rank], self.right[rank]
            after = following[at]
            # Positions may have been merged away or into another pair since they were entered.
            at = at[(symbol[at] == left) & (after >= 0) & (symbol[after] == right)]
            if left == right and len(at) > 1:
                # In a run of equal symbols, every second position starts a merge.
                start = np.flatnonzero(np.append(True, following[at[:-1]] != at[1:]))
                at = at[(np.arange(len(at)) - np.repeat(start, np.diff(np.append(start, len(at))))) % 2 == 0]
            if not len(at):
                continue
            after = following[at]
            beyond = following[after]
            symbol[at], symbol[after] = self.merged[rank], -1
            following[at] = beyond
            more = beyond >= 0
            before[beyond[more]] = at[more]
            earlier = before[at]
            enter(np.concatenate([earlier[earlier >= 0], at[more]]))
        kept = np.flatnonzero(symbol >= 0)
        return symbol[kept], np.diff(np.searchsorted(kept, np.append(0, ends)))

    def _pieces(self, words: list[str]) -> tuple[list, np.ndarray]:
        """The parts that each word is encoded in, and their number for each word.

        A part is a string, or the id of a special token that a word contains.
        """
        text = "\n".join(words)
        if not any(s in text for s in self.special):
            found = self._cut(text)
            breaks = np.array([i for i, piece in enumerate(found) if piece == "\n"], dtype=np.int64)
            count = np.diff(np.concatenate([[-1], breaks, [len(found)]])) - 1
            return [piece for piece in found if piece != "\n"], count
        pieces, count = [], []
        marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        for word in words:
            own = [x for part in marks.split(word) for x in ([self.special[part]] if part in self.special else self._cut(part))]
            pieces += own
            count.append(len(own))
        return pieces, np.array(count, dtype=np.int64)

    def _cut(self, text: str) -> list[str]:
        if not text.isascii():
            # Lower-case a capital sigma as a letter, wherever in a word it stands.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return regex.findall(self.pattern, text.lower())

    def encode_vocabulary(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of distinct white-space separated words, one after another, and each word's number of ids."""
        special = np.array([any(s in w for s in self.special) for w in words], dtype=bool)
        # Words with special tokens are cut one by one, all others together.
        plain, marked = np.flatnonzero(~special), np.flatnonzero(special)
        order = np.concatenate([plain, marked])
        pieces, count = [], []
        for part in (plain, marked):
            if len(part):
                own, n = self._pieces([words[i] for i in part.tolist()])
                pieces += own
                count.append(n)
        distinct = {p: i for i, p in enumerate(dict.fromkeys(p for p in pieces if isinstance(p, str)))}
        ids, size = self.encode_words([p.encode() for p in distinct]) if distinct else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        # Special tokens follow the words' ids as entries of one id each.
        extra = np.array(list(self.special.values()), dtype=np.int64)
        place = distinct | {i: len(distinct) + k for k, i in enumerate(self.special.values())}
        ids, size = np.concatenate([ids, extra]), np.concatenate([size, np.ones(len(extra), np.int64)])
        start = np.cumsum(size) - size
        piece = np.fromiter((place[p] for p in pieces), dtype=np.int64, count=len(pieces))
        count = np.concatenate(count) if count else np.zeros(0, np.int64)
        first = np.cumsum(count) - count
        back = np.argsort(order, kind="stable")
        piece = piece[ragged(first[back], count[back])]
        count = count[back]
        owner = np.repeat(np.arange(len(words)), count)
        return ids[ragged(start[piece], size[piece])], np.bincount(owner, weights=size[piece], minlength=len(words)).astype(np.int64)

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of token ids for every text; an empty list for null."""
        out = [self._encode(part) for _, part in blocks(texts, VOCABULARY_BYTES)]
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    def _encode(self, texts: pa.Array) -> pa.Array:
        parts, counts = [], []
        for _, block in blocks(texts):
            words = words_of(block)
            size = words.ends - words.starts
            letters = words.raw[ragged(words.starts, size)]
            offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
            own = pa.StringArray.from_buffers(len(size), pa.py_buffer(offsets), pa.py_buffer(letters))
            parts.append(own.dictionary_encode())
            counts.append(words.counts())
        parts = pa.chunked_array(parts).unify_dictionaries().chunks
        ids, size = self.encode_vocabulary(parts[0].dictionary.to_pylist())
        ids, start = ids.astype(np.int32), np.cumsum(size) - size
        out = []
        for part, count in zip(parts, counts):
            word = part.indices.to_numpy()
            total = np.concatenate([[0], np.cumsum(size[word])])
            offsets = total[np.concatenate([[0], np.cumsum(count)])]
            out.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids[ragged(start[word], size[word])])))
        return pa.concat_arrays(out)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The tokens of each list joined by spaces, special tokens included."""
        out = []
        for start in range(0, len(ids), 1000):
            part = ids.slice(start, 1000)
            tokens = self.tokens.take(part.flatten())
            lists = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(pc.fill_null(part.value_lengths(), 0).to_numpy())]), tokens)
            out.append(pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string()))
        return pa.concat_arrays(out) if out else pa.array([], pa.string())


def encode(tokenizer: BytePairTokenizer, text: str = "text") -> Column:
    """Token ids of a text column, as ``array<int>``; null and empty texts have none."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encoded(texts: pa.Array) -> pa.Array:
        return tokenizer.encode(texts)

    return encoded(text)


def decode(tokenizer: BytePairTokenizer, ids: str = "ids") -> Column:
    """The text that a column of token ids stands for."""

    @F.arrow_udf(T.StringType())
    def decoded(lists: pa.Array) -> pa.Array:
        return tokenizer.decode(lists)

    return decoded(ids)
