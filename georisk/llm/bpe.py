"""Byte-level BPE as a finite-state transducer, and its streaming inverse.

Merging pairs until nothing merges has to look at a piece of text again and again. The
same result can be read off from left to right: a sequence of tokens is what merging
yields exactly if every two neighbours in it would stay apart on their own. So a
transducer can read bytes and follow the tokens in progress: its state is the last whole
token and the place in the tree of tokens that the bytes since then lead to.

Many pieces are read side by side, as arrays. Texts are cut before words first. No piece of
the split pattern reaches across such a place, and words repeat, so most are looked up.

Encoded ids are packed as little-endian unsigned 32-bit integers. Defined results for
unusual input: NULL and empty texts have no ids and decode to an empty text; bytes that
are no valid UTF-8 decode to the replacement character; repeated rows are encoded alike;
an empty table stays empty; columns other than the named ones are not read.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files of this vocabulary family.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PLAIN_SPACE = re.compile(r"(?<=\S) (?=\S)")
# A space before a visible character always begins a piece of the usual pattern.
_WORD_START = re.compile(r" (?=\S)")
# Bounds on what a worker remembers, in entries; beyond them it starts afresh.
KEPT_WORDS = 500_000
KEPT_PAIRS = 1 << 20
KEPT_CODES = 200_000
# Pieces from this length on are encoded one by one, and such words are not remembered.
LONG_PIECE = 60
PIECES_AT_ONCE = 10_000
IDS_AT_ONCE = 4096
ROWS_AT_ONCE = 256


class OddSpace(Exception):
    """A space that does not stand between two visible characters."""


class WordMemo(dict):
    """What was worked out for words that follow a single space.

    Looking up a missing word works it out. Beyond `kept` words, those not used since the
    last time it was full are forgotten."""

    def __init__(self, kept: int = KEPT_WORDS):
        super().__init__()
        self.kept, self.older = kept // 2, {}

    def of_piece(self, text: str):
        """The value of any stretch of text."""
        raise NotImplementedError

    def __missing__(self, word: str):
        value = self.older.get(word)
        if value is None:
            if not word or word[0].isspace() or word[-1].isspace():
                raise OddSpace
            value = self.of_piece(" " + word)
        if len(self) >= self.kept:
            self.older = dict(self)
            self.clear()
        if len(word) < 200:
            self[word] = value
        return value

    def of_text(self, text: str) -> list:
        """The values of the parts of `text`, cut before plain spaces."""
        first, *words = text.split(" ")
        try:
            if words and (not first or first[-1].isspace()):
                raise OddSpace
            values = list(map(self.__getitem__, words))
        except OddSpace:
            first, *words = _PLAIN_SPACE.split(text)
            values = [self.of_piece(" " + w) if w[0].isspace() or w[-1].isspace() else self[w] for w in words]
        return [self.of_piece(first), *values] if first else values


class Transducer:
    """Encodes pieces of text by a table of ranked tokens (bytes to id, lower merges first)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        # The tokens as a tree: the next node by node and byte. A node that ends a token has its id;
        # the others, the root first, are numbered from `_root` on.
        self._root = max(self.tokens, default=-1) + 1
        nodes = {b"": self._root, **ranks}
        for token in ranks:
            while (token := token[:-1]) not in nodes:
                nodes[token] = self._root + len(nodes)
        self._next = {nodes[token[:-1]] << 8 | token[-1]: node for token, node in nodes.items() if token}
        # The same for many at once, in the order of the keys; the last one is never met.
        self._keys = np.array([*sorted(self._next), (1 << 31) - 1], np.int32)
        self._nodes = np.array([*map(self._next.get, self._keys[:-1].tolist()), -1], np.int32)
        self._lengths = np.zeros(self._root, np.int32)
        self._lengths[list(self.tokens)] = [len(token) for token in self.tokens.values()]
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._apart: dict[int, bool] = {}
        # Pairs known to stay apart or not, as 2 * pair + answer, each at the place its number gives.
        self._pairs = np.full(KEPT_PAIRS, -1, np.int64)

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes `token`; None for one that starts as a single byte."""
        if token not in self._halves:
            parts = [bytes([b]) for b in self.tokens[token]]
            while len(parts) > 2:
                best = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], 1 << 62))
                parts[best : best + 2] = [parts[best] + parts[best + 1]]
            self._halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self._halves[token]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of the two tokens together gives just these two.

        Goes back in time, undoing the latest merge first, and looks at the tokens that
        touch at the border: they would have merged if that came before either was used up."""
        never = 1 << 62
        a, b, a_ends, b_ends = left, right, never, never
        while True:
            merge = self.ranks.get(self.tokens[a] + self.tokens[b], never)
            if merge < a_ends and merge <= b_ends and merge != never:
                known = False
                break
            a_halves, b_halves = self.halves(a), self.halves(b)
            if b_halves and (b >= a or not a_halves):
                b, b_ends = b_halves[0], b
            elif a_halves:
                a, a_ends = a_halves[1], a
            else:
                known = True
                break
        return known

    def _all_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """`stay_apart` for many pairs; those met before are looked up."""
        pairs = left << 30 | right
        places = (left * 40_503 + right * 2_654_435) % KEPT_PAIRS
        answers = self._pairs[places]
        new = np.flatnonzero(answers >> 1 != pairs)
        if new.size:
            asked, which = np.unique(pairs[new], return_inverse=True)
            told = np.array([self.stay_apart(pair >> 30, pair & (1 << 30) - 1) for pair in asked.tolist()])
            answers[new] = pairs[new] << 1 | told[which]
            self._pairs[places[new]] = answers[new]
        return (answers & 1).astype(bool)

    def encode_all(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids of many pieces, read side by side. None may be empty.

        First all tokens are found that start anywhere. Then, from left to right, those are kept
        that go on from the last token of what lies before them: one for each place where a token can
        end. Going back from the end of a piece gives its tokens."""
        if not pieces:
            return []
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        stops = np.cumsum(lengths)
        starts = stops - lengths
        text = np.frombuffer(b"".join(pieces), np.uint8)
        stop_of, offset = np.repeat(stops, lengths), np.arange(len(text)) - np.repeat(starts, lengths)
        at, ends, node, found = np.arange(len(text)), np.arange(len(text)), np.full(len(text), self._root, np.int32), []
        while at.size:
            keys = node << 8 | text[ends]
            places = np.searchsorted(self._keys, keys)
            on = self._keys[places] == keys
            at, ends, node = at[on], ends[on], self._nodes[places[on]]
            whole = node < self._root
            found.append((at[whole], ends[whole], node[whole]))
            on = ends + 1 < stop_of[at]
            at, ends, node = at[on], ends[on] + 1, node[on]
        at, ends, token = (np.concatenate(parts) for parts in zip(*found))
        order = np.argsort(offset[at], kind="stable")
        at, ends, token = at[order], ends[order], token[order].astype(np.int64)
        last = np.full(len(text), -1, np.int64)
        bounds = np.searchsorted(offset[at], np.arange(lengths.max() + 1))
        last[ends[: bounds[1]]] = token[: bounds[1]]
        for low, high in zip(bounds[1:-1], bounds[2:]):
            right = token[low:high]
            apart = self._all_apart(last[at[low:high] - 1], right)
            last[ends[low:high][apart]] = right[apart]
        used, place, start = np.zeros(len(text), bool), stops - 1, starts
        while place.size:
            used[place] = True
            place = place - self._lengths[last[place]]
            on = place >= start
            place, start = place[on], start[on]
        packed = last[used].astype("<u4").tobytes()
        cuts = [0, *(np.cumsum(used)[stops - 1] * 4).tolist()]
        return [packed[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, piece: bytes) -> list[int]:
        """The ids of a piece of at least one byte."""
        if (token := self.ranks.get(piece)) is not None:
            return [token]
        next_of, root = self._next.get, self._root
        ids: list[int] = []
        at, size, dead = 0, len(piece), set()
        while at < size:
            # Read on to the end of the longest token that starts here.
            node, token, end = root, None, at
            for place in range(at, size):
                node = next_of(node << 8 | piece[place])
                if node is None:
                    break
                if node < root:
                    token, end = node, place + 1
            while True:
                if token is not None and end not in dead:
                    if not ids:
                        break
                    pair = ids[-1] << 30 | token
                    if pair not in self._apart:
                        if len(self._apart) >= KEPT_PAIRS // 4:
                            self._apart.clear()
                        self._apart[pair] = self.stay_apart(ids[-1], token)
                    if self._apart[pair]:
                        break
                if end > at:
                    end -= 1
                    token = self.ranks.get(piece[at:end])
                elif ids:
                    # No way leads on from here, whatever came before: shorten the token before.
                    dead.add(at)
                    end, token = at, None
                    at -= len(self.tokens[ids.pop()])
                else:
                    raise ValueError("the vocabulary lacks single bytes")
            ids.append(token)
            at = end
        return ids


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    lines = (line.split() for line in rank_file.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Encoder:
    """Packed token ids of texts.

    The words of many texts are encoded side by side, each once. The last `kept` of them and as
    many before are remembered for the texts that follow."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN, kept: int = KEPT_CODES):
        self.transducer = Transducer(read_ranks(rank_file))
        self.packed = {i: i.to_bytes(4, "little") for i in self.transducer.tokens}
        self.pieces, self.usual = regex.compile(pattern).findall, pattern == SPLIT_PATTERN
        self.kept, self.codes, self.older = kept, {}, {}

    def cut(self, text: str) -> tuple[str, ...] | list[str]:
        # A word of letters alone is one piece of the usual pattern.
        return (text,) if self.usual and text[0] == " " and text[1:].isalpha() else self.pieces(text)

    def codes_of(self, cuts: dict[str, tuple[str, ...] | list[str]]) -> dict[str, bytes]:
        """The packed ids of each key, whose pieces are given."""
        ranks, packed, known, others = self.transducer.ranks, self.packed, {}, []
        for piece in {piece for cut in cuts.values() for piece in cut}:
            token = ranks.get(piece.encode())
            if token is not None:
                known[piece] = packed[token]
            elif len(piece) < LONG_PIECE:
                others.append(piece)
            else:
                known[piece] = b"".join([packed[i] for i in self.transducer.encode(piece.encode())])
        for start in range(0, len(others), PIECES_AT_ONCE):
            part = others[start : start + PIECES_AT_ONCE]
            known.update(zip(part, self.transducer.encode_all([piece.encode() for piece in part])))
        return {word: known[cut[0]] if len(cut) == 1 else b"".join([known[piece] for piece in cut]) for word, cut in cuts.items()}

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        parts = [_WORD_START.split(text or "") for text in texts]
        # The first word of a text has no space before it.
        firsts = [words.pop(0) for words in parts]
        codes = [list(map(self.codes.get, words)) for words in parts]
        unknown = {word for words, found in zip(parts, codes) for word, code in zip(words, found) if code is None}
        new = {word: self.older[word] for word in unknown if word in self.older}
        new |= self.codes_of({word: self.cut(" " + word) for word in unknown if word not in new})
        self.codes.update((word, code) for word, code in new.items() if len(word) < LONG_PIECE)
        if len(self.codes) > self.kept:
            self.codes, self.older = {}, self.codes
        first = self.codes_of({word: self.cut(word) for word in firsts if word}) | {"": b""}
        return [
            first[start] + b"".join([new[word] if code is None else code for word, code in zip(words, found)])
            for start, words, found in zip(firsts, parts, codes)
        ]

    def encode(self, text: str | None) -> bytes:
        return self.encode_all([text])[0]


class Decoder:
    """Turns ids into text as they arrive, holding back the bytes of an unfinished character."""

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: list[int], last: bool = False) -> str:
        return self.utf8.decode(b"".join(map(self.tokens.__getitem__, ids)), last)


_kept: dict[str, object] = {}


def kept_in_worker(make: Callable[..., object], *args: bytes | str) -> object:
    """`make(*args)`, made once for each Python worker and kept from task to task."""
    key = hashlib.sha256(repr((make.__qualname__, args)).encode()).hexdigest()
    if key not in _kept:
        _kept.clear()
        _kept[key] = make(*args)
    return _kept[key]


def free_kept() -> None:
    """Forget what earlier tasks kept in this Python worker; for tasks that have no use for it.

    Spark reuses workers, so what an encoder remembers and memory that is free but not given back
    would stay taken in each of them."""
    _kept.clear()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def token_table(rank_file: bytes) -> dict[int, bytes]:
    """The bytes of every token by id."""
    return {rank: token for token, rank in read_ranks(rank_file).items()}


def small_parts(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in parts of ROWS_AT_ONCE, so that few texts are Python objects at a time."""
    for batch in rows:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def read_vocabulary(path: str) -> bytes:
    """The vocabulary file, read where the job starts; workers get it as a broadcast of its size."""
    with open(path, "rb") as file:
        return file.read()


def encode(
    docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN, text: str = "text", forget: bool = False
) -> DataFrame:
    """(doc_id, ids): the packed token ids of every whole text, without special tokens.

    With `forget`, every task frees what its encoder remembered when it ends. That costs time, as
    the next one starts afresh, but leaves the memory to the jobs that follow in the session."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker(Encoder, shared.value, pattern)
        for part in small_parts(rows):
            ids = pa.array(encoder.encode_all(part["text"].to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([part["doc_id"], ids], ["doc_id", "ids"])
        if forget:
            free_kept()

    return docs.select("doc_id", F.col(text).alias("text")).mapInArrow(batches, "doc_id long, ids binary")


def decode(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """`encoded` with the text that its ids stand for, as column `text`."""
    shared = encoded.sparkSession.sparkContext.broadcast(rank_file)

    def text_of(packed: bytes | None, tokens: dict[int, bytes]) -> str:
        decoder, ids = Decoder(tokens), np.frombuffer(packed or b"", "<u4").tolist()
        parts = [decoder.feed(ids[i : i + IDS_AT_ONCE]) for i in range(0, len(ids), IDS_AT_ONCE)]
        return "".join(parts) + decoder.feed([], last=True)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = kept_in_worker(token_table, shared.value)
        for part in small_parts(rows):
            texts = pa.array([text_of(ids, tokens) for ids in part["ids"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(batches, "doc_id long, ids binary, text string")
