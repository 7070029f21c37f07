"""Vectorized XXH64 hashing of word shingles, without allocating a string per shingle."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldcensus.llm.terms import ranges, get_text_buffers

# The five primes of the XXH64 specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ").lower()


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))


def _xxh64_round(state: np.ndarray | int, lane: np.ndarray) -> np.ndarray:
    return _rotate_left(state + lane * _P2, 31) * _P1


_TAIL_STEPS = {
    8: lambda state, lane: _rotate_left(state ^ _xxh64_round(0, lane), 27) * _P1 + _P4,
    4: lambda state, lane: _rotate_left(state ^ (lane & 0xFFFFFFFF) * _P1, 23) * _P2
    + _P3,
    1: lambda state, lane: _rotate_left(state ^ (lane & 0xFF) * _P5, 11) * _P1,
}


def _process_stripes(
    uint64_view: np.ndarray, starts: np.ndarray, n_stripes: np.ndarray, seed: int
) -> np.ndarray:
    """Return the hash state of each byte range after processing its full 32-byte stripes."""
    seeds = [[(seed + offset) % 2**64] for offset in (_P1 + _P2, _P2, 0, -_P1)]
    states = np.tile(np.array(seeds, np.uint64), len(starts))
    active = np.arange(len(starts))
    for stripe in range(n_stripes.max(initial=0)):
        active = active[n_stripes[active] > stripe]
        lanes = uint64_view[starts[active] + 32 * stripe + np.arange(0, 32, 8)[:, None]]
        states[:, active] = _xxh64_round(states[:, active], lanes)
    merged = sum(map(_rotate_left, states, (1, 7, 12, 18)))
    for state in states:
        merged = (merged ^ _xxh64_round(0, state)) * _P1 + _P4
    return merged


def xxh64(
    content: bytes, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    """Compute the XXH64 hash of each given byte range of ``content``."""
    uint64_view = np.ndarray(len(content) + 1, "<u8", content + bytes(8), strides=(1,))
    state = np.full(len(starts), (seed + _P5) % 2**64, np.uint64)
    long_indices = np.flatnonzero(lengths >= 32)
    state[long_indices] = _process_stripes(
        uint64_view, starts[long_indices], lengths[long_indices] // 32, seed
    )
    state += lengths.astype(np.uint64)
    ends, remaining = starts + lengths, lengths % 32
    for size, step in _TAIL_STEPS.items():
        while len(active := np.flatnonzero(remaining >= size)):
            state[active] = step(
                state[active], uint64_view[ends[active] - remaining[active]]
            )
            remaining[active] -= size
    state = (state ^ (state >> 33)) * _P2
    state = (state ^ (state >> 29)) * _P3
    return state ^ (state >> 32)


def shingle_hashes(
    texts: pa.Array, n_words: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in order, and the number of shingles per text.

    Words are split on ASCII whitespace, lowercased (A-Z only) and joined with a single space. A
    text with fewer than ``n_words`` words yields one shingle, or none if it has no words.
    """
    content, offsets = get_text_buffers(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    normalized = np.frombuffer(
        content.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
    )
    in_word = normalized != _SPACE
    is_word_end = np.roll(in_word, 1) & ~in_word
    compacted = normalized[in_word | is_word_end]
    word_ends = np.flatnonzero(compacted == _SPACE)
    word_offsets = np.searchsorted(np.flatnonzero(is_word_end), offsets)
    words_per_text = np.diff(word_offsets)
    shingle_counts = np.maximum(words_per_text - n_words + 1, words_per_text > 0)
    first_word = ranges(word_offsets[:-1], shingle_counts)
    last_word = (
        first_word + np.repeat(np.minimum(words_per_text, n_words), shingle_counts) - 1
    )
    starts = np.append(0, word_ends + 1)[first_word]
    return (
        xxh64(compacted.tobytes(), starts, word_ends[last_word] - starts, seed),
        shingle_counts,
    )
