"""A vectorized BPE tokenizer that loads the JSON format of the `tokenizers` library.

Two families are supported: plain byte-level BPE, and BPE with end-of-word suffixes that lowercases
text and drops whitespace. In both, text can be split at a *stable cut* without changing any token:

- before ASCII whitespace that follows a non-whitespace character, and
- between an ASCII letter and an ASCII punctuation mark that occurs in no added token.

No alternative in their split patterns matches across or looks past such a position, no added token
spans it, lowercasing is per character, and NFC never composes an ASCII character with the preceding
one. Any other tokenizer is rejected, because these guarantees may not hold for it.
"""

from __future__ import annotations

import json
import re
import string
from dataclasses import dataclass
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from relist.llm.arrays import (
    NOT_SPACE,
    TextArray,
    sizes_to_offsets,
    byte_class,
    to_list_array,
    concat_ranges,
)
from relist.llm.merges import MergeTable

# Limit the file size because the tokenizer is broadcast to every executor.
MAX_FILE_BYTES = 64 * 1024**2

# Normalizer and pre-tokenizer configs of the two supported families, as serialized in the file.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_BYTE_LEVEL_CONFIG = (None, _BYTE_LEVEL | {"use_regex": True})
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_LOWERCASE_WORD_CONFIG = (
    {
        "type": "Sequence",
        "normalizers": [{"type": "NFC"}, _COLLAPSE_WHITESPACE, {"type": "Lowercase"}],
    },
    {
        "type": "Sequence",
        "pretokenizers": [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}],
    },
)

# Vocabularies map printable bytes to themselves and all other bytes to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE), 0x100)
)

_LETTERS = byte_class(rb"[A-Za-z]")
_VISIBLE = byte_class(rb"[^\x00-\x20]")

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = byte_class(rb"[\x80\x81\x9A\xC2]")

# A matching segment is a single word in both families and is unchanged by NFC.
_LATIN_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"


@dataclass(frozen=True)
class Encoding:
    """Concatenated token `ids` for a batch of texts, and the token count before each stable cut."""

    ids: np.ndarray
    cuts: np.ndarray
    ids_before: np.ndarray

    def before(self, cuts: np.ndarray) -> np.ndarray:
        return self.ids_before[np.searchsorted(self.cuts, cuts)]


class Tokenizer:
    """A tokenizer loaded from a file. Only the machine that constructs it needs the file."""

    def __init__(self, path: str) -> None:
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
        content = Path(path).read_text(encoding="utf-8")
        spec = json.loads(content)
        _validate_spec(spec)
        hf_tokenizer = tokenizers.Tokenizer.from_str(content)
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer

        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._at_added = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        safe_punctuation = set(string.punctuation).difference(*self._added)
        self._marks = bytes(chr(byte) in safe_punctuation for byte in range(256))

        model = spec["model"]
        vocab = model["vocab"] | self._added
        alphabet = [
            chr(code) for code in sorted(_UNICODE_TO_BYTE, key=_UNICODE_TO_BYTE.get)
        ]
        self._inner_symbols = np.array([vocab[char] for char in alphabet])
        suffix = model["end_of_word_suffix"] or ""
        self._last_symbols = np.array([vocab[char + suffix] for char in alphabet])
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
        )
        self.merges = MergeTable(
            *merges.reshape(-1, 3).T.copy(), max(vocab.values()) + 1
        )

        # Without a decoder, the library joins the raw token strings with spaces.
        self._joint = pa.scalar(b"" if spec["decoder"] else b" ", pa.large_binary())
        id_to_bytes = {
            token_id: _token_to_bytes(token) if spec["decoder"] else token.encode()
            for token, token_id in vocab.items()
        }
        self._pieces = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.large_binary()
        )

    def stable_cuts(self, texts: TextArray) -> np.ndarray:
        """Return the byte offsets where `texts.raw` can be split without changing any token."""
        after_visible = texts.flags(_VISIBLE).copy()
        after_visible[1:] &= ~texts.flags(_UNICODE_SPACE_BYTES)[:-1]
        is_cut = np.zeros(len(texts.raw) + 1, bool)
        is_cut[1:-1] = after_visible[:-1] & ~texts.flags(NOT_SPACE)[1:]
        is_cut[1:-1] |= texts.flags(_LETTERS)[:-1] & texts.flags(self._marks)[1:]
        is_cut[texts.bounds] = True
        return np.flatnonzero(is_cut)

    def encode(self, texts: TextArray) -> Encoding:
        """Encode each distinct segment between stable cuts once, then gather ids in text order."""
        cuts = self.stable_cuts(texts)
        segments = TextArray(texts.raw, cuts).to_arrow().dictionary_encode()
        ids, starts, counts = self._encode_segments(
            segments.dictionary.cast(pa.large_string())
        )
        segment_indices = segments.indices.to_numpy()
        starts = starts[segment_indices]
        counts = counts[segment_indices]
        return Encoding(
            ids[concat_ranges(starts, counts)], cuts, sizes_to_offsets(counts)
        )

    def _encode_segments(
        self, segments: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus each segment's start offset and token count."""
        is_simple = pc.match_substring_regex(segments, _LATIN_WORD_PATTERN)
        simple_words = segments.filter(is_simple)
        if self._normalizer is not None:
            simple_words = pc.utf8_lower(pc.ascii_ltrim(simple_words, " "))
        pretokenized = [
            self._words(text)
            for text in segments.filter(pc.invert(is_simple)).to_pylist()
        ]
        other_words = [word for words in pretokenized for word in words]
        # Use a one-byte placeholder for each added token; its id is filled in below.
        word_bytes = (word if isinstance(word, bytes) else b"?" for word in other_words)
        parts = [
            simple_words.cast(pa.large_binary()),
            pa.array(word_bytes, pa.large_binary()),
        ]
        words = TextArray.of(pa.concat_arrays(parts))

        data = np.frombuffer(words.raw, np.uint8)
        last_offsets = words.bounds[1:] - 1
        symbols = self._inner_symbols[data]
        symbols[last_offsets] = self._last_symbols[data[last_offsets]]
        for word_index, word in enumerate(other_words, len(simple_words)):
            if isinstance(word, int):
                symbols[last_offsets[word_index]] = word
        tokens = self.merges.encode(symbols, words.bounds)

        starts = np.flatnonzero(tokens >= 0)
        n_words = np.concatenate(
            (np.ones(len(simple_words), int), np.fromiter(map(len, pretokenized), int))
        )
        bounds = np.searchsorted(starts, words.bounds[sizes_to_offsets(n_words)])
        inverse_order = np.empty(len(segments), int)
        inverse_order[np.argsort(~np.asarray(is_simple), kind="stable")] = np.arange(
            len(segments)
        )
        return (
            tokens[starts].astype("<i4"),
            bounds[inverse_order],
            np.diff(bounds)[inverse_order],
        )

    def _words(self, segment: str) -> list[bytes | int]:
        """Split a segment into words and added token ids, using the library's Unicode tables."""
        words: list[bytes | int] = []
        for piece in self._at_added.split(segment):
            if piece in self._added:
                words.append(self._added[piece])
                continue
            if self._normalizer is not None:
                piece = self._normalizer.normalize_str(piece)
            words += [
                _token_to_bytes(word)
                for word, _ in self._splitter.pre_tokenize_str(piece)
            ]
        return words

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """Decode a ragged array of token ids into texts, skipping unknown ids."""
        in_range = (ids >= 0) & (ids < len(self._pieces))
        pieces = self._pieces.take(pa.array(ids, mask=~in_range))
        if pieces.null_count:
            bounds = np.searchsorted(
                np.flatnonzero(np.asarray(pieces.is_valid())), bounds
            )
        joined = pc.binary_join(to_list_array(pieces.drop_null(), bounds), self._joint)
        return [text.decode(errors="replace") for text in joined.to_pylist()]


def _token_to_bytes(token: str) -> bytes:
    """Convert a byte-level token to raw bytes, falling back to UTF-8 for any other token."""
    if all(ord(char) in _UNICODE_TO_BYTE for char in token):
        return token.translate(_UNICODE_TO_BYTE).encode("latin-1")
    return token.encode()


def _validate_spec(spec: dict[str, Any]) -> None:
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip", "normalized")
    checks = {
        "model": model.get("type") == "BPE"
        and not any(map(model.get, unsupported_model_options)),
        "normalizer or pre_tokenizer": (spec["normalizer"], spec["pre_tokenizer"])
        in (_BYTE_LEVEL_CONFIG, _LOWERCASE_WORD_CONFIG),
        "decoder": not spec["decoder"] or spec["decoder"]["type"] == "ByteLevel",
        "added_tokens": not any(
            any(map(token.get, unsupported_token_options))
            or re.search(r"\s", token["content"])
            for token in added_tokens
        ),
    }
    if unsupported := [
        component for component, is_supported in checks.items() if not is_supported
    ]:
        raise ValueError(f"the tokenizer has an unsupported {', '.join(unsupported)}")
