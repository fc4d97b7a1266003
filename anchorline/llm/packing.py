"""Token ids packed into fixed-length training rows.

Documents are tokenised and packed by best-fit decreasing: the longest piece
first, each into the row with the least room that still holds it.  A segment
tree over room sizes finds that row in logarithmic time.  Documents longer
than a row are split, and every piece records where it starts, so that all
token ids can be restored.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

# Split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space of this length would exhaust the matcher of that pattern.
LONG_GAP = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{100000,}")
# What a segment adds to a group besides its tokens, so that empty texts fill groups too.
SEGMENT_COST = 16
PACKED = (
    "token_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<bigint>, piece_starts array<bigint>"
)


class Tokenizer:
    """Byte-level BPE of whole texts."""

    def __init__(self, ranks: bytes) -> None:
        pairs = (line.split() for line in ranks.splitlines() if line)
        vocabulary = {base64.b64decode(a): int(b) for a, b in pairs}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        # Takes any text as one word.
        self.single = tiktoken.Encoding("whole", pat_str="(?s:.+)", mergeable_ranks=vocabulary, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        ids, done = [], 0
        for gap in LONG_GAP.finditer(text):
            # The last blank belongs to the word that follows.
            end = gap.end() - (gap.end() < len(text))
            ids += self.encoding.encode_ordinary(text[done : gap.start()])
            ids += self.single.encode_ordinary(text[gap.start() : end])
            done = end
        return np.array(ids + self.encoding.encode_ordinary(text[done:]), "<u2")


class RoomTree:
    """Segment tree over the rooms 0 to ``size`` that rows have left."""

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.rows: list[list[int]] = [[] for _ in range(size + 1)]
        self.filled = [0] * (2 * self.leaves)

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        node = room + self.leaves
        while node:
            self.filled[node] += 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Removes and returns ``(room, row)`` of a row with the least room that is at least ``need``."""
        node = need + self.leaves
        while not self.filled[node]:
            # Up until a sibling to the right has a row.
            while node & 1:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        while node:
            self.filled[node] -= 1
            node >>= 1
        return room, self.rows[room].pop()


def best_fit_decreasing(lengths: list[int], size: int) -> list[list[int]]:
    """Indexes of the pieces in each row; no length exceeds ``size``."""
    tree, rows = RoomTree(size), []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, row = tree.take(lengths[piece]) or (size, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        tree.add(room - lengths[piece], row)
    return rows


def pack_rows(documents: list[tuple[int | None, np.ndarray]], size: int) -> pa.RecordBatch:
    """Packs tokenised documents into rows of at most ``size`` tokens."""
    pieces = [(d, at, ids[at : at + size]) for d, ids in documents for at in range(0, max(1, len(ids)), size)]
    columns: list[list] = [[], [], [], [], []]
    for row in best_fit_decreasing([len(p[2]) for p in pieces], size):
        lengths = [len(pieces[i][2]) for i in row]
        columns[0].append(b"".join([pieces[i][2].tobytes() for i in row]))
        columns[1].append(np.concatenate([np.arange(n, dtype="<u2") for n in lengths]).tobytes())
        columns[2].append(np.cumsum([0, *lengths]))
        columns[3].append([pieces[i][0] for i in row])
        columns[4].append([pieces[i][1] for i in row])
    kinds = (pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()))
    names = ["token_ids", "position_ids", "cu_seqlens", "doc_ids", "piece_starts"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)


def pack_tokens(
    documents: DataFrame, size: int = 2048, tokenizer_dir: str | None = None, group_tokens: int = 1 << 22
) -> DataFrame:
    """Rows of at most ``size`` token ids from ``documents`` (``doc_id``, ``text``).

    Columns: ``token_ids`` and ``position_ids`` (little-endian unsigned 16-bit
    numbers; positions restart at 0 with each segment), ``cu_seqlens`` (where
    segments begin, and the end), ``doc_ids`` and ``piece_starts`` (each
    segment's document and its first token there).  Every document appears:
    NULL and empty texts as segments of no tokens, repeated rows each time.

    Each task packs groups of about ``group_tokens`` tokens as it reads, so
    its memory does not grow with the partition.  ``tokenizer_dir`` holds the
    vocabulary ``byte_bpe_50k.tiktoken`` and defaults to ``TOKENIZER_DIR``.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, group, held = Tokenizer(ranks.value), [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = tokenizer.encode(text.as_py() or "")
                group.append((doc, ids))
                held += len(ids) + SEGMENT_COST
                if held >= group_tokens:
                    yield pack_rows(group, size)
                    group, held = [], 0
        if group:
            yield pack_rows(group, size)

    return documents.selectExpr("cast(doc_id as bigint) as doc_id", "text").mapInArrow(pack, PACKED)
