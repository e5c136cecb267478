"""Vectorised byte-level BPE merges over batches of short pre-tokenized pieces."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabwright.llm.batches import GOLDEN_RATIO_64, to_list_array

MAX_PIECE_BYTES = 40
SLOT_BITS = 20

_COLLISION_SLOT = -1


def byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, otherwise the next unused one from U+0100."""
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else chr(next(fallback_code_points))
        for char in map(chr, range(256))
    ]


class MergeTable:
    """BPE merge lookup table. ``model`` is the tokenizer file section with the vocabulary and ranked merges."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.inner_ids = np.array([vocab[char] for char in byte_alphabet()])
        self.last_ids = np.array([vocab[char + suffix] for char in byte_alphabet()])
        self.merged_ids = np.array([vocab[left + right] for left, right in pairs])
        # Rank len(pairs) is a sentinel for "no merge".
        self.keys = np.array(
            [*(vocab[left] << 32 | vocab[right] for left, right in pairs), -1]
        )
        self.by_key = np.argsort(self.keys)
        slots = _hash_to_slots(self.keys[:-1])
        self.rank_in_slot = np.full(1 << SLOT_BITS, len(pairs), np.int32)
        self.rank_in_slot[slots] = np.where(
            np.bincount(slots)[slots] > 1, _COLLISION_SLOT, np.arange(len(pairs))
        )

    def apply(self, pieces: pa.StringArray) -> pa.ListArray:
        """Encode pieces of up to ``MAX_PIECE_BYTES`` as token ids by repeatedly merging the lowest-rank pair.

        Ties go to the leftmost pair. Pieces of equal length are batched as the rows of a matrix, and after each
        merge they move to the batch that is one token shorter.
        """
        lengths = pc.binary_length(pieces).to_numpy()
        buffer = pc.binary_join(to_list_array(pieces, [len(pieces)]), "")[0].as_buffer()
        data = np.frombuffer(buffer, np.uint8)
        starts = np.cumsum(lengths) - lengths
        token_ids = np.full(len(data), -1, np.int32)
        piece_indices = np.empty(0, int)
        symbols = np.empty((0, lengths.max(initial=0)), int)
        for length in range(lengths.max(initial=0), 0, -1):
            positions = np.arange(length)
            new_indices = np.flatnonzero(lengths == length)
            new_symbols = data.take(starts[new_indices, None] + positions)
            new_symbols = np.column_stack(
                [
                    self.inner_ids.take(new_symbols[:, :-1]),
                    self.last_ids.take(new_symbols[:, -1]),
                ]
            )
            piece_indices = np.concatenate([piece_indices, new_indices])
            symbols = np.concatenate([symbols, new_symbols])

            ranks = self._ranks(
                symbols[:, :-1] << 32 | symbols[:, 1:]
                if length > 1
                else -np.ones_like(symbols)
            )
            best_pos = ranks.argmin(axis=1)
            best_rank = ranks[np.arange(len(best_pos)), best_pos]
            can_merge = best_rank < len(self.merged_ids)
            token_ids[starts[piece_indices[~can_merge], None] + positions] = symbols[
                ~can_merge
            ]

            piece_indices = piece_indices[can_merge]
            symbols = symbols[can_merge]
            best_pos = best_pos[can_merge]
            symbols[np.arange(len(best_pos)), best_pos] = self.merged_ids.take(
                best_rank[can_merge]
            )
            symbols = symbols[positions != best_pos[:, None] + 1].reshape(
                len(best_pos), length - 1
            )
        return to_list_array(
            token_ids[token_ids >= 0],
            np.add.reduceat(token_ids >= 0, starts, dtype=np.int32),
        )

    def _ranks(self, keys: np.ndarray) -> np.ndarray:
        ranks = self.rank_in_slot.take(_hash_to_slots(keys))
        collisions = np.flatnonzero(ranks == _COLLISION_SLOT)
        sorted_positions = np.searchsorted(
            self.keys, keys.take(collisions), sorter=self.by_key
        )
        ranks.put(collisions, self.by_key.take(sorted_positions, mode="clip"))
        return np.where(self.keys.take(ranks) == keys, ranks, len(self.merged_ids))


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - SLOT_BITS)).view(np.int64)
