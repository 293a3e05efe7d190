"""Term counts of many texts at once, by packing terms into machine words.

Terms are runs of ASCII letters and non-ASCII characters, with A-Z as a-z. All of
them can be told from the UTF-8 bytes, so a batch of texts is one byte array and
no text is handled alone. Terms are dealt out by length:

- up to 8 bytes become one unsigned 64-bit word, up to 16 bytes two words; these
  are radix-sorted by 16-bit digits;
- longer ones go to buckets of 32, 64, 128 ... bytes, each sorted by its bytes.

Equal terms then stand in runs, in the order of the texts, and are counted as runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# What each byte becomes: terms' bytes themselves, in lower case; all others 0.
BYTES = np.arange(256, dtype=np.uint8)
UPPER = (BYTES >= ord("A")) & (BYTES <= ord("Z"))
LETTERS = (BYTES >= 0x80) | UPPER | ((BYTES >= ord("a")) & (BYTES <= ord("z")))
FOLDED = np.where(LETTERS, BYTES + 32 * UPPER, 0).astype(np.uint8)


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by several uint64 columns, the first one counting most."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in (0, 16, 32, 48):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                # numpy sorts 16-bit integers by radix if asked for a stable order.
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def packed_words(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Up to 8 bytes from each start as one big-endian number, zeros after the term."""
    at_each_byte = np.ndarray(len(text) - 7, ">u8", text, strides=(1,))
    unused = (8 * (8 - np.minimum(lengths, 8))).astype(np.uint64)
    return (at_each_byte[starts].astype(np.uint64) >> unused) << unused


def sorted_buckets(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per length bucket: which terms it holds, in sorted order, and the terms in that order."""
    short = np.flatnonzero(lengths <= 8)
    if len(short):
        word = packed_words(text, starts[short], lengths[short])
        order = radix_order([word])
        yield short[order], word[order].astype(">u8").view("S8")
    middle = np.flatnonzero((lengths > 8) & (lengths <= 16))
    if len(middle):
        at, length = starts[middle], lengths[middle]
        words = [packed_words(text, at, length), packed_words(text, at + 8, length - 8)]
        order = radix_order(words)
        yield middle[order], np.stack(words, 1)[order].astype(">u8").view("S16")[:, 0]
    width = 32
    while width < 2 * lengths.max(initial=0):
        long = np.flatnonzero((lengths > max(16, width // 2)) & (lengths <= width))
        if len(long):
            places = np.arange(width)
            inside = places < lengths[long, None]
            taken = np.where(inside, text[np.where(inside, starts[long, None] + places, 0)], 0)
            terms = taken.astype(np.uint8).view(f"S{width}")[:, 0]
            order = np.argsort(terms, kind="stable")
            yield long[order], terms[order]
        width *= 2


def counted_terms(
    texts: list[bytes], groups: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(terms, groups, places, texts) per length bucket: how often each group holds each
    term, and in how many of its texts. `groups` is each text's group and must ascend."""
    # A zero byte ends each text; eight more let every start be read as a whole word.
    text = FOLDED[np.frombuffer(b"\0".join([b"", *texts, b"\0" * 8]), np.uint8)]
    ends_of_texts = np.cumsum([len(t) + 1 for t in texts])
    edges = np.flatnonzero(np.diff(text != 0)) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    text_of = np.searchsorted(ends_of_texts, starts, side="left")
    for members, terms in sorted_buckets(text, starts, lengths):
        own_text = text_of[members]
        own_group = groups[own_text]
        new_run = np.r_[True, (terms[1:] != terms[:-1]) | (own_group[1:] != own_group[:-1])]
        new_text = new_run | np.r_[True, own_text[1:] != own_text[:-1]]
        runs = np.flatnonzero(new_run)
        yield (
            terms[runs],
            own_group[runs],
            np.diff(np.r_[runs, len(terms)]),
            np.add.reduceat(new_text.astype(np.int64), runs),
        )
