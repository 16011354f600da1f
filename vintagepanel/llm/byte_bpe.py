"""Byte-level BPE encoding and decoding with a published table of merge ranks.

A text is cut by the vocabulary's split pattern; each piece is encoded on its
own. A piece that is a vocabulary entry is that one token. Any other piece
starts as single bytes, and the adjacent pair whose joined bytes have the
lowest rank (the leftmost on ties) is merged until no pair has a rank.

The pairs of a piece live in a segment tree over byte positions. Its root is
the leftmost lowest pair, and a merge changes the entries of three neighbours,
so a piece of n bytes costs n log n steps however long it is.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagepanel.llm.tables import send_package

#: The split pattern published with the rank tables.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space as Unicode defines it; the ``regex`` module's ``\s`` also takes U+001C to U+001F.
_WHITE = r"\t-\r \x85\xa0  -     　"

_NO_PAIR = 1 << 62


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 text and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece by rank-ordered merges over a segment tree."""
    n = len(piece)
    if n == 0:
        return []
    width = 1 << (n - 1).bit_length()
    tree = [_NO_PAIR] * (2 * width)
    following = list(range(1, n + 1))  # where the next live part begins
    before = list(range(-1, n - 1))
    for i in range(n - 1):
        rank = ranks.get(piece[i : i + 2])
        if rank is not None:
            tree[width + i] = rank << 32 | i
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update(i: int, key: int) -> None:
        node = width + i
        tree[node] = key
        while node > 1:
            node >>= 1
            low = min(tree[2 * node], tree[2 * node + 1])
            if tree[node] == low:
                break
            tree[node] = low

    def pair_key(i: int) -> int:
        middle = following[i]
        if middle >= n:
            return _NO_PAIR
        rank = ranks.get(piece[i : following[middle]])
        return _NO_PAIR if rank is None else rank << 32 | i

    while tree[1] != _NO_PAIR:
        i = tree[1] & 0xFFFFFFFF
        absorbed = following[i]
        following[i] = following[absorbed]
        if following[i] < n:
            before[following[i]] = i
        update(absorbed, _NO_PAIR)
        update(i, pair_key(i))
        if before[i] >= 0:
            update(before[i], pair_key(before[i]))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : following[i]]])
        i = following[i]
    return ids


class PairRanks:
    """Rank of the token that two adjacent tokens join into, looked up in arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        keys, joined = [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    keys.append(left << 32 | right)
                    joined.append(rank)
        order = np.argsort(np.array(keys, dtype=np.int64))
        self.keys = np.array([-1, *keys], dtype=np.int64)[np.r_[0, order + 1]]
        self.joined = np.array([-1, *joined], dtype=np.int64)[np.r_[0, order + 1]]

    def keyed(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Tree entries: rank and position, or the no-pair value where nothing joins."""
        wanted = left << 32 | right
        found = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        joins = (self.keys[found] == wanted) & (left >= 0) & (right >= 0)
        return np.where(joins, self.joined[found] << 32 | at, _NO_PAIR)


def merge_pieces(pieces: list[bytes], byte_ids: np.ndarray, pairs: PairRanks) -> list[bytes]:
    """Packed token ids of many short pieces, one segment tree a row.

    Each step merges the lowest pair of every unfinished piece at once. The
    result is that of :func:`merge_piece` for each piece.
    """
    sizes = np.array([len(p) for p in pieces])
    n, width = len(pieces), 1 << int(sizes.max() - 1).bit_length()
    place = np.arange(width)
    live = place < sizes[:, None]
    ids = np.full((n, width + 1), -1, dtype=np.int64)  # the last column stands for "no neighbour"
    ids[:, :width][live] = byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
    following = np.where(place + 1 < sizes[:, None], place + 1, width)
    before = np.broadcast_to(np.where(place > 0, place - 1, width), (n, width)).copy()
    tree = np.full((n, 2 * width), _NO_PAIR, dtype=np.int64)
    tree[:, width : 2 * width - 1] = pairs.keyed(ids[:, : width - 1], ids[:, 1:width], place[:-1])
    level = width
    while level > 1:
        level >>= 1
        tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
    row = np.flatnonzero(tree[:, 1] != _NO_PAIR)
    while len(row):
        low = tree[row, 1]
        i = low & 0xFFFFFFFF
        absorbed = following[row, i]
        after = following[row, absorbed]
        ids[row, i] = low >> 32
        ids[row, absorbed] = -1
        following[row, i] = after
        inner = after < width
        before[row[inner], after[inner]] = i[inner]
        earlier = before[row, i]
        changes = [
            (row, absorbed, np.full(len(row), _NO_PAIR)),
            (row, i, pairs.keyed(ids[row, i], ids[row, after], i)),
        ]
        led = earlier < width
        changes.append((row[led], earlier[led], pairs.keyed(ids[row[led], earlier[led]], ids[row[led], i[led]], earlier[led])))
        for at, leaf, key in changes:
            node = leaf + width
            tree[at, node] = key
            for _ in range(width.bit_length() - 1):
                node = node >> 1
                tree[at, node] = np.minimum(tree[at, 2 * node], tree[at, 2 * node + 1])
        row = row[tree[row, 1] != _NO_PAIR]
    kept = ids[:, :width] >= 0
    packed = ids[:, :width][kept].astype("<u4").tobytes()
    ends = np.cumsum(kept.sum(axis=1)) * 4
    return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


class ByteBpe:
    """Encoder and decoder for one rank table.

    Encoded words are remembered, at most ``memory`` of them, because words
    repeat; forgetting them only costs time.
    """

    #: Texts are encoded together up to this many characters.
    CHUNK_CHARS = 1_000_000
    #: Pieces over this many bytes get a tree of their own.
    SHORT_PIECE = 64
    #: So few pieces of a size are merged one by one; arrays would cost more.
    FEW_PIECES = 32

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, memory: int = 200_000):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pairs = PairRanks(ranks)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        unicode_pattern = pattern.replace(r"[^\s", "[^" + _WHITE).replace(r"\S", f"[^{_WHITE}]").replace(r"\s", f"[{_WHITE}]")
        self._pieces = regex.compile(unicode_pattern).findall
        self._memory = memory
        self._known: dict[str, bytes | None] = {}

    def _learn(self, pieces: set[str]) -> dict[str, bytes]:
        """Packed ids of pieces not seen before."""
        found: dict[str, bytes] = {}
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            data = piece.encode("utf-8", "replace")
            whole = self.ranks.get(data)
            if whole is not None:
                found[piece] = whole.to_bytes(4, "little")
            elif len(data) > self.SHORT_PIECE:
                found[piece] = np.array(merge_piece(data, self.ranks), dtype="<u4").tobytes()
            else:
                by_width.setdefault((len(data) - 1).bit_length(), []).append((piece, data))
        for group in by_width.values():
            if len(group) < self.FEW_PIECES:
                found.update((piece, np.array(merge_piece(data, self.ranks), dtype="<u4").tobytes()) for piece, data in group)
                continue
            for k in range(0, len(group), 20_000):
                part = group[k : k + 20_000]
                packed = merge_pieces([data for _, data in part], self.byte_ids, self.pairs)
                found.update(zip((piece for piece, _ in part), packed))
        return found

    def _encode_whole(self, text: str) -> bytes:
        """One text through the split pattern, without the memory of words."""
        pieces = self._pieces(text)
        return b"".join(map(self._learn(set(pieces)).__getitem__, pieces))

    def _learn_words(self, words: set[str]) -> None:
        """Remember the ids of words that follow a single space.

        No match of the split pattern goes from a visible character to a space,
        so a word with its leading space is encoded alike in every text. Where
        white space meets that space, runs of it depend on the neighbours: such
        words are marked ``None``.
        """
        split = {w: self._pieces(" " + w) if w and w == w.strip() else None for w in words}
        known = self._learn(set().union(*filter(None, split.values())))
        for word, pieces in split.items():
            self._known[word] = b"".join(map(known.__getitem__, pieces)) if pieces else None

    def encode_packed(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        chunk: list[str] = []
        size = 0
        for k, text in enumerate(texts):
            chunk.append(text)
            size += len(text)
            if size >= self.CHUNK_CHARS or k == len(texts) - 1:
                split = [t.split(" ") for t in chunk]
                new = set().union(*split).difference(self._known)
                if len(self._known) + len(new) > self._memory:
                    self._known.clear()
                    new = set().union(*split)
                self._learn_words(new)
                for t, (first, *words) in zip(chunk, split):
                    packed = list(map(self._known.__getitem__, words))
                    if None in packed or first != first.strip():
                        out.append(self._encode_whole(t))
                    else:
                        out.append(self._encode_whole(first) + b"".join(packed))
                chunk, size = [], 0
        return out

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_packed([text])[0], dtype="<u4").tolist()

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that the ids stand for; an unknown id raises ``KeyError``."""
        return b"".join(map(self.tokens.__getitem__, ids))


def _load(name: str) -> ByteBpe:
    """The encoder of this Python worker, read once from the file Spark sent along."""
    if name not in _LOADED:
        with open(SparkFiles.get(name), "rb") as file:
            _LOADED[name] = ByteBpe(read_ranks(file))
    return _LOADED[name]


_LOADED: dict[str, ByteBpe] = {}


def _sent(docs: DataFrame, ranks_file: str) -> str:
    """Give the executors this library and the rank table; the name they know the table by."""
    send_package(docs.sparkSession)
    docs.sparkSession.sparkContext.addFile(ranks_file)
    return ranks_file.rstrip("/").rsplit("/", 1)[-1]


def _parts(texts: pd.Series, most: int = ByteBpe.CHUNK_CHARS) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``most`` characters, so that results take bounded memory."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= most:
            yield part
            part, size = [], 0
    if part:
        yield part


def encode_texts(docs: DataFrame, ranks_file: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the packed token ids of every whole text, a binary column ``into``.

    Ids are little-endian unsigned 32-bit integers, without special tokens.
    NULL and empty texts get an empty value. A column already named ``into``
    is replaced; other columns stay as they are. ``ranks_file`` is a path on
    the machine that runs the Spark driver, sent to the executors by Spark.
    """
    name = _sent(docs, ranks_file)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = _load(name)
        for texts in chain.from_iterable(map(_parts, batches)):
            yield pd.Series(bpe.encode_packed(texts), dtype=object)

    return docs.withColumn(into, encode(F.col(text)))


def decode_tokens(docs: DataFrame, ranks_file: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for, a binary column ``into``.

    The bytes are those of the text, so casting them to string restores it.
    NULL and empty ids give an empty value.
    """
    name = _sent(docs, ranks_file)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = _load(name)
        for packed in batches:
            yield pd.Series(
                [bpe.decode(np.frombuffer(p, dtype="<u4").tolist()) if p else b"" for p in packed], dtype=object
            )

    return docs.withColumn(into, decode(F.col(ids)))


def encode_and_decode(docs: DataFrame, ranks_file: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` as :func:`encode_texts` does, and ``decoded``, the bytes read back from them.

    Both come from one Python function, so each task holds the rank table once.
    """
    name = _sent(docs, ranks_file)

    @F.pandas_udf("token_ids binary, decoded binary")
    def there_and_back(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = _load(name)
        for texts in chain.from_iterable(map(_parts, batches)):
            packed = bpe.encode_packed(texts)
            decoded = [bpe.decode(np.frombuffer(p, dtype="<u4").tolist()) for p in packed]
            yield pd.DataFrame({"token_ids": pd.Series(packed, dtype=object), "decoded": pd.Series(decoded, dtype=object)})

    both = docs.withColumn("__both", there_and_back(F.col(text)))
    return both.withColumns({"token_ids": F.col("__both.token_ids"), "decoded": F.col("__both.decoded")}).drop("__both")
