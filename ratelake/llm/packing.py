"""Token ids packed into fixed-length training sequences.

Documents are tokenised and packed where they are read, without a shuffle. Each
task fills a buffer of bounded size, cuts documents longer than a sequence into
pieces, and packs the buffer's pieces best-fit-decreasing: longest first, each
into the sequence with the least room that still holds it. A segment tree over
the possible amounts of room finds that sequence in logarithmic time. Documents
move only within their buffer, so the order of the input is kept on the large.

Every row is one sequence of a packed id matrix, ready to be read without copying:

- `token_ids` and `position_ids`: little-endian unsigned integers, 2 bytes each if
  the vocabulary (or the sequence length) allows, else 4; unused places are 0;
- `cu_seqlens`: cumulative segment lengths from 0, as attention kernels take them;
  positions start again from 0 at each;
- `doc_ids` and `doc_offsets`: each segment's document and its place in there, in
  tokens, so that documents can be put together again without loss.

A null or empty text has no tokens and thus no segment. Repeated rows are packed
separately.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from ratelake.session import read_table

SEQUENCE_LENGTH = 2048
BUFFER_TOKENS = 1 << 22
ROWS_PER_BATCH = 256
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


# The split pattern looks ahead after white space and runs out of stack on very long runs.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


@cache
def tokenizer(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from the contents of a rank file."""
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={}
    )


def token_ids(ranks: bytes, text: str) -> list[int]:
    """The text's tokens. Long runs of white space are encoded apart, as the pattern
    would split them: all but the last character, which belongs to what follows."""
    ids, done = [], 0
    for run in LONG_BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += tokenizer(ranks).encode_ordinary(text[done : run.start()])
        ids += tokenizer(ranks, r"\s+").encode_ordinary(text[run.start() : end])
        done = end
    return ids + tokenizer(ranks).encode_ordinary(text[done:])


def narrow(most: int) -> str:
    """The little-endian type for numbers below `most`."""
    return "<u2" if most <= 1 << 16 else "<u4"


class RoomTree:
    """Open sequences by the room they have left."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.held = [0] * (2 * self.leaves)
        self.open = [[] for _ in range(length + 1)]

    def add(self, room: int, sequence: int) -> None:
        insort(self.open[room], sequence)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of at least `length`."""
        node = length + self.leaves
        if not self.held[node]:
            while node > 1 and (node & 1 or not self.held[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.held[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return room, self.open[room].pop(0)

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.held[node] += change
            node >>= 1


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Pack pieces into sequences; returns the numbers of each sequence's pieces."""
    rooms, sequences = RoomTree(capacity), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        room, sequence = rooms.take(length) or (capacity, len(sequences))
        if sequence == len(sequences):
            sequences.append([])
        sequences[sequence].append(piece)
        if room > length:
            rooms.add(room - length, sequence)
    return sequences


def packed_rows(pieces: list[tuple], length: int, id_type: str) -> Iterator[dict]:
    """One row per sequence from pieces (document, offset, ids)."""
    for members in best_fit(np.array([len(ids) for _, _, ids in pieces]), length):
        parts = [pieces[m] for m in members]
        ends = np.cumsum([0, *(len(ids) for _, _, ids in parts)])
        ids, places = np.zeros(length, id_type), np.zeros(length, narrow(length))
        for start, end, (_, _, own) in zip(ends, ends[1:], parts):
            ids[start:end] = own
            places[start:end] = np.arange(end - start)
        yield {
            "token_ids": ids.tobytes(),
            "position_ids": places.tobytes(),
            "cu_seqlens": ends.tolist(),
            "doc_ids": [doc for doc, _, _ in parts],
            "doc_offsets": [offset for _, offset, _ in parts],
        }


def pack_documents(
    docs: DataFrame, rank_file: str, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Pack the texts of `docs` (doc_id, text) with the tokenizer of a local rank file."""
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = narrow(tokenizer(ranks.value).n_vocab)
    schema = pa.schema(
        [
            ("token_ids", pa.binary()),
            ("position_ids", pa.binary()),
            ("cu_seqlens", pa.list_(pa.int32())),
            ("doc_ids", pa.list_(pa.int64())),
            ("doc_offsets", pa.list_(pa.int64())),
        ]
    )

    def batches_of(pieces: list[tuple]) -> Iterator[pa.RecordBatch]:
        rows = []
        for row in packed_rows(pieces, sequence_length, id_type):
            rows.append(row)
            if len(rows) == ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, held = [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array(token_ids(ranks.value, text.as_py() or ""), id_type)
                for start in range(0, len(ids), sequence_length):
                    pieces.append((doc.as_py(), start, ids[start : start + sequence_length]))
                    held += len(pieces[-1][2])
                    if held >= BUFFER_TOKENS:
                        yield from batches_of(pieces)
                        pieces, held = [], 0
        yield from batches_of(pieces)

    return docs.select("doc_id", "text").mapInArrow(
        run,
        "token_ids binary, position_ids binary, cu_seqlens array<int>, "
        "doc_ids array<long>, doc_offsets array<long>",
    )


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed with the tokenizer found in the folder that TOKENIZER_DIR names."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
