"""Vectorized tokenization and word hashing on UTF-8 buffers, avoiding Python strings."""

import unicodedata
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES_PER_BATCH = 1 << 20

_IS_WORD_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which mixes each input bit into all 64 output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of ``texts``, treating nulls as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive batches of whole texts, sized to keep intermediate arrays small."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    split_indices = np.flatnonzero(np.diff(end_offsets // BYTES_PER_BATCH)) + 1
    for start, stop in pairwise([0, *split_indices, len(texts)]):
        yield texts[start:stop]


class TokenizedWords:
    """Lowercased tokens of letters, marks and digits; ``row`` holds each token's text index."""

    def __init__(self, texts: pa.Array) -> None:
        lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
        data, offsets = get_text_buffers(
            pc.binary_join_element_wise(lowercased, "", " ")
        )
        padded = data.tobytes() + bytes(8)
        self._eight_from = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
        in_word = np.frombuffer(bytearray(padded.translate(_IS_WORD_BYTE)), bool)
        in_word[self._wide_separators(data)] = False
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self._start = boundaries[::2]
        self._length = boundaries[1::2] - boundaries[::2]
        self.per_text = np.diff(np.searchsorted(self._start, offsets))
        self.row = np.repeat(np.arange(len(texts)), self.per_text)

    def _load(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        return self._eight_from[start] & _LOW_BYTE_MASKS[np.minimum(length, 8)]

    def _wide_separators(self, data: np.ndarray) -> np.ndarray:
        """Return the byte offsets of non-ASCII whitespace, punctuation and symbols."""
        lead_offsets = np.flatnonzero(data >= 0xC0)
        widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
        codes = self._load(lead_offsets, widths)
        separators = [
            code
            for code in np.unique(codes).tolist()
            if unicodedata.category(code.to_bytes(4, "little").decode()[0])[0]
            not in "LMN"
        ]
        is_separator = np.isin(codes, np.array(separators, np.uint64))
        return ranges(lead_offsets[is_separator], widths[is_separator])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = splitmix64_finalize(self._load(self._start, self._length))
        offset = 8
        pending = np.flatnonzero(self._length > offset)
        while len(pending):
            chunk = self._load(
                self._start[pending] + offset, self._length[pending] - offset
            )
            hashes[pending] = splitmix64_finalize(hashes[pending] ^ chunk)
            offset += 8
            pending = pending[self._length[pending] > offset]
        return hashes

    def stem_hashes(self, n_bytes: int) -> np.ndarray:
        """Hash the first ``n_bytes`` of each word, so that inflected forms share a hash."""
        return splitmix64_finalize(
            ~self._load(self._start, np.minimum(self._length, n_bytes))
        )


def count_terms(
    rows: np.ndarray, hashes: np.ndarray, n_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``row, term, count`` sorted by row and term; a term is a hash's low ``n_bits``."""
    mask = (1 << n_bits) - 1
    keys, counts = np.unique(
        (rows << n_bits) | (hashes.view(np.int64) & mask), return_counts=True
    )
    return keys >> n_bits, keys & mask, counts
