"""Byte-pair encoding of whole texts by a streaming transducer, and decoding.

For every prefix of a word, merging ends in one certain last token, and that token follows
from the last tokens of a few shorter prefixes: a candidate fits when no merge would have
crossed its left border while both sides were being built.  So a word is read once from left
to right.  No later token can begin further back than the longest token is long: that length
is the lookahead.  Tokens before the place where the chains of all prefixes within it meet
are final and leave the buffer, which keeps memory constant however long a word is.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

# Words and runs of text kept with their tokens in each task's process; the store is emptied when full.
CACHED_WORDS = 300_000
CACHED_PAIRS = 500_000
# Documents whose tokens are held at once.
SLICE_ROWS = 200
_NEVER = 1 << 60


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary: its own, or one from U+0100 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(b) for b in own} | {b: chr(256 + k) for k, b in enumerate(sorted(set(range(256)) - set(own)))}


class Transducer:
    """Encodes and decodes by the merge list of a tokenizer file (JSON, merges with word ends)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.ids = model["vocab"]
        self.names = {i: name for name, i in self.ids.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.marks = {content[0] for content in self.special}
        self.split = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
        self.letters = byte_letters()
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.rank = {(self.ids[a], self.ids[b]): k for k, (a, b) in enumerate(merges)}
        # Each token's rightmost and leftmost parts from one symbol up, with the merge that ends each part.
        self.right = {i: [(i, _NEVER)] for i in self.ids.values()}
        self.left = {i: [(i, _NEVER)] for i in self.ids.values()}
        self.whole = set(self.ids.values())
        for k, (a, b) in enumerate(merges):
            x, y, token = self.ids[a], self.ids[b], self.ids[a + b]
            if x not in self.whole or y not in self.whole or self._crossing(x, y) != (x, y):
                self.whole.discard(token)  # merging its own symbols gives other tokens
            self.right[token] = [*self.right[y][:-1], (y, k), (token, _NEVER)]
            self.left[token] = [*self.left[x][:-1], (x, k), (token, _NEVER)]
        self.lookahead = max(len(name.removesuffix(self.end)) for name in self.ids)
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}
        self.spoken: dict[str, str] = {}

    def _crossing(self, x: int, y: int) -> tuple[int, int] | None:
        """The first parts of neighbours ``x`` and ``y`` that merge across their border, if any do."""
        right, left, i, j = self.right[x], self.left[y], 0, 0
        while True:
            (a, a_ends), (b, b_ends) = right[i], left[j]
            merge = self.rank.get((a, b), _NEVER)
            if merge < _NEVER and merge < a_ends and merge <= b_ends:
                return a, b
            if a_ends == b_ends == _NEVER:
                return None
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _fits(self, x: int, y: int) -> bool:
        known = self.pairs.get((x, y))
        if known is None:
            if len(self.pairs) >= CACHED_PAIRS:
                self.pairs.clear()
            known = self.pairs[x, y] = self._crossing(x, y) is None
        return known

    def _last(self, word: str, end: int, borders: dict[int, tuple[int, int]], base: int) -> tuple[int, int]:
        """Last token of the prefix of length ``end``, and where it begins; shorter prefixes only as needed."""
        ids, pairs = self.ids, self.pairs
        final = end == len(word)
        for start in range(max(base, end - self.lookahead), end):
            token = ids.get(word[start:] + self.end if final else word[start:end])
            if token is None or token not in self.whole:
                continue
            if start:
                before = (borders.get(start) or self._last(word, start, borders, base))[0]
                fits = pairs.get((before, token))
                if not (self._fits(before, token) if fits is None else fits):
                    continue
            borders[end] = token, start
            return borders[end]
        raise ValueError("the vocabulary lacks a symbol of the text")

    def encode_word(self, word: str) -> Iterator[int]:
        """Tokens of one word, written in byte letters, each as soon as it is final."""
        reach, size, base = self.lookahead, len(word), 0
        borders: dict[int, tuple[int, int]] = {}
        for end in (*range(8 * reach, size, 8 * reach), size):
            ends = {end} if end == size else set(range(end - reach + 1, end + 1))
            while len(ends) > 1:
                furthest = max(ends)
                ends.remove(furthest)
                ends.add((borders.get(furthest) or self._last(word, furthest, borders, base))[1])
            stable = final = ends.pop()
            tokens = []
            while final > base:
                token, final = borders.get(final) or self._last(word, final, borders, base)
                tokens.append(token)
            yield from reversed(tokens)
            borders = {k: v for k, v in borders.items() if k >= stable} if end < size else borders
            base = stable

    def encode_chunk(self, chunk: str) -> bytes:
        """Tokens of a run of text without white space, as little-endian unsigned 32-bit integers."""
        known = self.words.get(chunk)
        if known is not None:
            return known
        out = []
        for part in self.split_special.split(chunk) if not self.marks.isdisjoint(chunk) else [chunk]:
            if part in self.special:
                out.append(_packed([self.special[part]]))
            else:
                plain = "".join(c.lower() for c in unicodedata.normalize("NFC", part)) if not part.isascii() else part.lower()
                for word in self.split.findall(plain):
                    known = self.words.get(word)
                    if known is None:
                        letters = "".join(map(self.letters.__getitem__, word.encode()))
                        known = self._keep(self.words, word, _packed(list(self.encode_word(letters))))
                    out.append(known)
        return self._keep(self.words, chunk, b"".join(out))

    @staticmethod
    def _keep(store: dict, key: str, value):
        if len(store) >= CACHED_WORDS:
            store.clear()
        store[key] = value
        return value

    def ids_of(self, text: str) -> bytes:
        """All tokens of a text as little-endian unsigned 32-bit integers."""
        known, encode = self.words.get, self.encode_chunk
        return b"".join([known(chunk) or encode(chunk) for chunk in _chunks(text)])

    def names_of(self, text: str) -> str:
        """The names of all tokens of a text, joined by spaces: what decoding its tokens gives."""
        known, spell = self.spoken.get, self._spelled
        return " ".join([name for chunk in _chunks(text) if (name := known(chunk) or spell(chunk))])

    def _spelled(self, chunk: str) -> str:
        return self._keep(self.spoken, chunk, self.decode(np.frombuffer(self.encode_chunk(chunk), dtype="<u4").tolist()))

    def decode(self, tokens: Iterable[int]) -> str:
        """Names of the tokens, a space between each two, as files without a decoder ask for."""
        return " ".join(map(self.names.__getitem__, tokens))

    def text(self, tokens: Iterable[int]) -> Iterator[str]:
        """Plain text of a token stream, each character as soon as its bytes are complete."""
        bytes_of = {letter: b for b, letter in self.letters.items()}
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for token in tokens:
            name = self.names[token]
            if name in self.special:
                yield state.decode(b"", True) + name
                state.reset()
            else:
                ended = bool(self.end) and name.endswith(self.end)
                yield state.decode(bytes(map(bytes_of.__getitem__, name.removesuffix(self.end)))) + " " * ended
        yield state.decode(b"", True)


_SEPARATORS = regex.compile("[\x1c-\x1f]")  # Python splits words at these, Unicode does not
_GAP = regex.compile(r"\p{White_Space}+")


def _chunks(text: str) -> list[str]:
    return text.split() if not _SEPARATORS.search(text) else _GAP.split(text)


def _packed(tokens: list[int]) -> bytes:
    packed = array("I", tokens)
    if packed.itemsize != 4 or array("H", [1]).tobytes() != b"\x01\x00":
        return b"".join(t.to_bytes(4, "little") for t in tokens)
    return packed.tobytes()


_LOADED: dict[str, Transducer] = {}


def encode_documents(docs: DataFrame, tokenizer_file: str, tokens: bool = False) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    With ``tokens`` the ids themselves, as the array ``ids``, take the place of the digests, and
    no token is decoded.  Null and empty texts
    have no tokens.  The tokenizer file is read on the caller's machine and shipped to the
    executors; each process keeps the tokens of up to ``CACHED_WORDS`` words.
    """
    context = docs.sparkSession.sparkContext
    context.addFile(tokenizer_file)
    name = tokenizer_file.rsplit("/", 1)[-1]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _LOADED:
            _LOADED[name] = Transducer(SparkFiles.get(name))
        coder = _LOADED[name]
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(first, SLICE_ROWS)
                texts = [text.as_py() or "" for text in part.column(1)]
                found = list(map(coder.ids_of, texts))
                counts = np.array([len(ids) // 4 for ids in found], dtype=np.int64)
                columns = [part.column(0), pa.array(counts)]
                if tokens:
                    ids = np.frombuffer(b"".join(found), dtype="<i4")
                    columns.append(pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), ids))
                else:
                    columns += [pa.array([hashlib.sha256(x).hexdigest() for x in digested], pa.string())
                                for digested in (found, (coder.names_of(text).encode() for text in texts))]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "n_tokens", *(["ids"] if tokens else ["ids_sha256", "decoded_sha256"])]
    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(
        encoded, "doc_id long, n_tokens long, " + ("ids array<int>" if tokens else "ids_sha256 string, decoded_sha256 string"))
