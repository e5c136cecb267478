"""A published BPE tokenizer, as tasks use it."""

import json
import os
import re
import unicodedata
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tabwright.llm.batches import to_list_array
from tabwright.llm.merges import MAX_PIECE_BYTES, MergeTable, byte_alphabet

# The more text is encoded at once, the more of its pieces repeat.
ENCODING_SLICE_BYTES = 5 << 18

# The splitting patterns of byte-level tokenizers without and with marks for word ends.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Code points that NFC leaves alone and that all Unicode versions class and lower-case alike: line ends, Latin
# without the dotted capital I, Cyrillic, dashes and quotes, the euro sign, kana and the unified ideographs.
PLAIN_RANGES = (
    (0x09, 0x0D),
    (0x20, 0x7E),
    (0xA1, 0x12F),
    (0x131, 0x17F),
    (0x400, 0x45F),
    (0x2010, 0x2027),
    (0x20AC, 0x20AC),
    (0x3041, 0x3094),
    (0x30A1, 0x30FA),
    (0x4E00, 0x9FA5),
)

_LOWERCASE_NORMALIZER = {"type": "Lowercase"}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_TOKEN_IDS_TYPE = pa.list_(pa.int32())

PreTokenizer = Callable[[str], list[str] | None]


def resolve_tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """A tokenizer file in the given folder, or else in the one that the variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def read_tokenizer_definition(path: str) -> str:
    return Path(path).read_text(encoding="utf-8")


class Vocabulary:
    """Encodes exactly as the tokenizer does without special tokens, truncation or padding.

    Plain texts under a usual byte-level tokenizer take a quicker way: they are split here, and each distinct piece
    is merged once. Any other text or tokenizer is left to the tokenizer itself.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        settings = json.loads(definition)
        self._split = _build_pre_tokenizer(settings)
        self._merges = MergeTable(settings["model"]) if self._split else None

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        if not self._split:
            return pa.array(map(self.encode_one, texts), _TOKEN_IDS_TYPE)
        split = list(map(self._split, texts))
        plain = [pieces for pieces in split if pieces is not None]
        pieces = pa.array(
            list(chain.from_iterable(plain)), pa.string()
        ).dictionary_encode()
        ids = self._merged(pieces.dictionary).take(pieces.indices)
        firsts = np.cumulative_sum(
            list(map(len, plain)), dtype=np.int64, include_initial=True
        )
        others = pa.array(
            (self.encode_one(text) for text, own in zip(texts, split) if own is None),
            _TOKEN_IDS_TYPE,
        )
        is_plain = np.array([own is not None for own in split], bool)
        return _interleave(
            is_plain,
            pa.ListArray.from_arrays(ids.offsets.take(firsts), ids.values),
            others,
        )

    def encode_one(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids, special tokens included. Without a decoder, tokens are joined by spaces."""
        if self.tokenizer.decoder is not None:
            return pa.array(
                [
                    self.tokenizer.decode(row, skip_special_tokens=False)
                    for row in ids.to_pylist()
                ]
            )
        return pc.binary_join(
            to_list_array(
                self._tokens.take(ids.flatten()), ids.value_lengths().to_numpy()
            ),
            " ",
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size())),
            pa.string(),
        )

    def _merged(self, pieces: pa.StringArray) -> pa.ListArray:
        is_short = pc.binary_length(pieces).to_numpy() <= MAX_PIECE_BYTES
        alphabet = byte_alphabet()
        spelled = (
            "".join(map(alphabet.__getitem__, it.encode()))
            for it in pieces.filter(~is_short).to_pylist()
        )
        long_ones = pa.array(
            (
                [token.id for token in self.tokenizer.model.tokenize(it)]
                for it in spelled
            ),
            _TOKEN_IDS_TYPE,
        )
        return _interleave(
            is_short, self._merges.apply(pieces.filter(is_short)), long_ones
        )


def _interleave(is_first: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    places = (
        np.where(is_first, np.cumsum(is_first), len(first) + np.cumsum(~is_first)) - 1
    )
    return pa.concat_arrays([first, second]).take(places) if len(second) else first


def _build_pre_tokenizer(settings: dict) -> PreTokenizer | None:
    """A function from a text to its normalized pieces, or to None if it is not plain; None for an unusual tokenizer."""
    normalizers = _get_stage_steps(settings["normalizer"])
    pattern = _get_split_pattern(_get_stage_steps(settings["pre_tokenizer"]))
    model = settings["model"]
    added = settings["added_tokens"]
    # The pattern with word ends drops all white space, so it does not matter whether that was squeezed first.
    harmless = [
        _LOWERCASE_NORMALIZER,
        {"type": "NFC"},
        *([_WHITESPACE_NORMALIZER] if pattern == WORD_END_PATTERN else []),
    ]
    ends = ("", model.get("end_of_word_suffix") or "")
    is_usual = (
        pattern in (BYTE_LEVEL_PATTERN, WORD_END_PATTERN)
        and all(step in harmless for step in normalizers)
        and not (normalizers and any(token["normalized"] for token in added))
        and model.get("type") == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and all(
            char + end in model["vocab"] for char in byte_alphabet() for end in ends
        )
    )
    if not is_usual:
        return None

    plain = [chr(point) for low, high in PLAIN_RANGES for point in range(low, high + 1)]
    for category in "LN":
        members = "".join(
            char for char in plain if unicodedata.category(char)[0] == category
        )
        pattern = pattern.replace(rf"?\p{{{category}}}", f"?[{members}]").replace(
            rf"\p{{{category}}}", members
        )
    find_pieces = re.compile(pattern).findall
    find_foreign = re.compile(
        "[^" + "".join(rf"\u{low:04x}-\u{high:04x}" for low, high in PLAIN_RANGES) + "]"
    ).search
    specials = [token["content"] for token in added]
    lowers = _LOWERCASE_NORMALIZER in normalizers

    def split(text: str) -> list[str] | None:
        if find_foreign(text) or any(map(text.__contains__, specials)):
            return None
        return find_pieces(text.lower() if lowers else text)

    return split


def _get_split_pattern(steps: list[dict]) -> str | None:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    return None


def _get_stage_steps(stage: dict | None) -> list[dict]:
    return (
        []
        if stage is None
        else stage.get("normalizers") or stage.get("pretokenizers") or [stage]
    )
