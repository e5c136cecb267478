"""Content-defined chunking, and exact reconstruction of a text's BPE encoding from its encoded chunks."""

import re
from array import array
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tabwright.llm.batches import to_code_points, to_list_array
from tabwright.llm.vocabulary import Vocabulary

WINDOW_CHARS = 16
ID_BYTES = 4

# A word starts at a space that follows a non-whitespace character and extends to the next such space.
WORD_START = re.compile(r" (?<=\S )")

_ROLLING_HASH_BASE = 0x9E3779B1


def find_chunk_boundaries(text: str, mean_chars: int) -> list[int]:
    """Return chunk offsets, including 0 and ``len(text)``. Splits follow windows whose rolling hash is below a threshold.

    Boundaries depend only on nearby characters, so a passage is split the same way wherever it occurs. They may fall
    inside words. Every chunk except the last contains a word start, which avoids re-encoding a long word at
    multiple boundaries.
    """
    hashes, width = to_code_points(text), 1
    while width < WINDOW_CHARS:
        hashes = (
            hashes[:-width] * np.uint32(pow(_ROLLING_HASH_BASE, width, 1 << 32))
            + hashes[width:]
        )
        width = 2 * width
    boundaries = [0]
    for offset in (
        np.flatnonzero(
            hashes[:-1] * np.uint32(_ROLLING_HASH_BASE) < (1 << 32) // mean_chars
        )
        + width
    ).tolist():
        if offset - boundaries[-1] >= mean_chars // 8 and WORD_START.search(
            text, max(boundaries[-1], offset - mean_chars), offset
        ):
            boundaries.append(offset)
    return [*boundaries, len(text)]


def pack_token_ids(ids: pa.ListArray) -> list[bytes]:
    """Pack each list of ids into int32 bytes, which are fast to compare and splice."""
    data = ids.values.to_numpy().tobytes()
    offsets = (ids.offsets.to_numpy() * ID_BYTES).tolist()
    return [data[start:end] for start, end in pairwise(offsets)]


class ChunkEncoder:
    """Chunk-based BPE encoder. ``shared`` is a cache mapping pre-encoded chunks to their packed ids."""

    def __init__(self, definition: str, mean_chars: int, shared: dict[str, bytes]):
        self.vocabulary = Vocabulary(definition)
        self.mean_chars = mean_chars
        self.shared = shared

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode the distinct uncached chunks and initial boundary windows in one batch, then merge them per text."""
        chunks, segments = [], []
        for text in texts:
            boundaries = find_chunk_boundaries(text, self.mean_chars)
            chunks.append(
                [
                    (start, end, *_initial_window(text, start, end))
                    for start, end in pairwise(boundaries)
                ]
            )
            for start, end, low, high in chunks[-1]:
                segments += (
                    text[start:end],
                    text[low:start],
                    text[start:high],
                    text[low:high],
                )
        uncached = [
            segment for segment in dict.fromkeys(segments) if segment not in self.shared
        ]
        batch_cache = dict(
            zip(uncached, pack_token_ids(self.vocabulary.encode(uncached)))
        )

        def get_ids(segment: str) -> bytes:
            ids = batch_cache.get(segment)
            return (
                ids
                if ids is not None
                else self.shared.get(segment) or self._encode_one(segment)
            )

        merged = [
            _merge_encoded_chunks(text, text_chunks, get_ids)
            for text, text_chunks in zip(texts, chunks)
        ]
        return to_list_array(
            np.frombuffer(b"".join(merged), np.int32),
            [len(ids) // ID_BYTES for ids in merged],
        )

    def _encode_one(self, segment: str) -> bytes:
        return array("i", self.vocabulary.encode_one(segment)).tobytes()


def _initial_window(text: str, start: int, end: int) -> tuple[int, int]:
    """Return the span of the word split at ``start`` plus one word on each side. The first chunk needs no window."""
    if not start:
        return 0, 0
    low = _word_start_before(text, start - 1)
    high = _word_start_after(text, start, end)
    return _word_start_before(text, low - 1), _word_start_after(text, high + 1, end)


def _merge_encoded_chunks(
    text: str, chunks: list[tuple[int, ...]], get_ids: Callable[[str], bytes]
) -> bytearray:
    """Concatenate the chunks' ids, re-encoding a window around each boundary.

    The window doubles until it matches both sides exactly: its halves encode to the ids they replace, and it starts
    and ends with the same tokens as those halves. A sequence is a valid BPE encoding if every adjacent token pair
    is, so the spliced ids equal the encoding of the whole text. In the worst case the window grows to that text.
    """
    ids = bytearray()
    for start, end, low, high in chunks:
        chunk_ids = get_ids(text[start:end])
        while True:
            left_ids = get_ids(text[low:start])
            right_ids = get_ids(text[start:high])
            window_ids = get_ids(text[low:high])
            left_matches = low == 0 or (
                ids.endswith(left_ids) and window_ids[:ID_BYTES] == left_ids[:ID_BYTES]
            )
            right_matches = high == end or (
                chunk_ids.startswith(right_ids)
                and window_ids[-ID_BYTES:] == right_ids[-ID_BYTES:]
            )
            if left_matches and right_matches:
                break
            margin = (high - low + 1) // 2
            low = _word_start_before(text, low - margin)
            high = _word_start_after(text, high + margin, end)
        ids[len(ids) - len(left_ids) :] = window_ids + chunk_ids[len(right_ids) :]
    return ids


def _word_start_before(text: str, pos: int) -> int:
    pos = text.rfind(" ", 0, max(pos + 1, 0))
    while pos > 0 and text[pos - 1].isspace():
        pos = text.rfind(" ", 0, pos)
    return max(pos, 0)


def _word_start_after(text: str, pos: int, end: int) -> int:
    match = WORD_START.search(text, pos, end)
    return match.start() if match else end
