"""Directly addressable codes for unsigned 32-bit integers (Brisaboa, Ladra and Navarro, 2013).

Level 0 stores the lowest bits of every value, and each later level stores the next bits of values that need
more. A continuation bitmap flags those values, and a flag's rank (the set bits before it) is the value's index
on the next level. Any value can therefore be accessed with a few small reads, without decoding the rest.

Layout, all little-endian:

    uint64        number of levels
    per level     uint64 chunk width in bits (1 to 8), uint64 number of chunks
    per level     the bit-packed chunks, eight per `width` bytes; then, except on the last level,
                  the bitmap, and a directory with the uint32 rank at every 512th bit
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAX_CHUNK_BITS = 8
RANK_STRIDE = 512
_BITS_PER_CONTINUATION_FLAG = 1 + 32 / RANK_STRIDE


class _Level(NamedTuple):
    width: int
    size: int
    chunks_at: int
    bitmap_at: int
    directory_at: int


def encode(values: np.ndarray) -> bytes:
    """Encode fewer than 2**32 values, using the chunk widths that minimise the encoded size."""
    widths = find_optimal_chunk_widths(values)
    header, sections = [len(widths)], []
    for depth, width in enumerate(widths, 1):
        header += [width, len(values)]
        sections.append(_pack(values.astype(np.uint8) & (1 << width) - 1, width))
        if depth < len(widths):
            has_more_bits = values >= 1 << width
            bitmap = np.packbits(has_more_bits, bitorder="little")
            sections += [bitmap.tobytes(), _build_rank_directory(bitmap, len(values))]
            values = values.compress(has_more_bits) >> width
    return b"".join([np.array(header, "<u8").tobytes(), *sections])


def find_optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimise the encoded size, by dynamic programming over each level's start bit."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    chunk_counts = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, max_bits)),
    ]
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0, [])}
    for start in reversed(range(max_bits)):
        candidates = []
        for end in range(start + 1, min(start + MAX_CHUNK_BITS, max_bits) + 1):
            remaining_bits, remaining_widths = best[end]
            level_bits = chunk_counts[start] * (
                end - start + (_BITS_PER_CONTINUATION_FLAG if end < max_bits else 0)
            )
            candidates.append(
                (level_bits + remaining_bits, [end - start, *remaining_widths])
            )
        best[start] = min(candidates)
    return best[0][1]


class CodeReader:
    """Random-access reader for values encoded at byte offset `origin`, backed by `read_at(size, position)`."""

    def __init__(self, read_at: Callable[[int, int], bytes], origin: int = 0):
        self._read_at = read_at
        n_levels = int.from_bytes(read_at(8, origin), "little")
        level_headers = np.frombuffer(
            read_at(16 * n_levels, origin + 8), "<u8"
        ).reshape(n_levels, 2)
        self._levels = []
        offset = origin + 8 + 16 * n_levels
        for width, size in level_headers.tolist():
            n_groups = _ceil_div_8(size)
            self._levels.append(
                _Level(
                    width,
                    size,
                    offset,
                    offset + n_groups * width,
                    offset + n_groups * (width + 1),
                )
            )
            offset = self._levels[-1].directory_at + 4 * (size // RANK_STRIDE + 1)

    def __len__(self) -> int:
        return self._levels[0].size

    @property
    def end(self) -> int:
        """The exclusive end offset of the encoded data, in bytes."""
        return self._levels[-1].bitmap_at

    def read(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in `[start, stop)`. Reading a single value takes constant time at any index."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"{start}:{stop} is not within the {len(self)} values")
        return self._read_level(0, int(start), int(stop))

    def _read_level(self, depth: int, start: int, stop: int) -> np.ndarray:
        level = self._levels[depth]
        first_group = start // 8
        n_groups = _ceil_div_8(stop) - first_group
        value_slice = slice(start % 8, start % 8 + stop - start)
        packed = self._read_at(
            n_groups * level.width, level.chunks_at + first_group * level.width
        )
        values = _unpack(packed, level.width)[value_slice].astype("<u4")
        if depth + 1 < len(self._levels):
            bitmap = np.frombuffer(
                self._read_at(n_groups, level.bitmap_at + first_group), np.uint8
            )
            continued = np.flatnonzero(
                np.unpackbits(bitmap, bitorder="little").view(bool)[value_slice]
            )
            if len(continued):
                next_start = self._rank(level, start)
                values[continued] |= (
                    self._read_level(depth + 1, next_start, next_start + len(continued))
                    << level.width
                )
        return values

    def _rank(self, level: _Level, index: int) -> int:
        block, bit_offset = divmod(index, RANK_STRIDE)
        base_rank = int.from_bytes(
            self._read_at(4, level.directory_at + 4 * block), "little"
        )
        bitmap = self._read_at(
            _ceil_div_8(bit_offset), level.bitmap_at + block * RANK_STRIDE // 8
        )
        return (
            base_rank
            + (int.from_bytes(bitmap, "little") & (1 << bit_offset) - 1).bit_count()
        )


def _ceil_div_8(size: int) -> int:
    return -(-size // 8)


def _build_rank_directory(bitmap: np.ndarray, size: int) -> bytes:
    full_blocks = bitmap[: size // RANK_STRIDE * RANK_STRIDE // 8].reshape(
        -1, RANK_STRIDE // 8
    )
    popcounts = np.bitwise_count(full_blocks).sum(axis=1, dtype=np.int64)
    return np.append(0, np.cumsum(popcounts)).astype("<u4").tobytes()


def _pack(chunks: np.ndarray, width: int) -> bytes:
    groups = np.pad(chunks, (0, -len(chunks) % 8)).reshape(-1, 8)
    words = np.zeros(len(groups), "<u8")
    for i in range(8):
        words |= groups[:, i].astype("<u8") << i * width
    return words.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpack(packed: bytes, width: int) -> np.ndarray:
    groups = np.zeros((len(packed) // width, 8), np.uint8)
    groups[:, :width] = np.frombuffer(packed, np.uint8).reshape(-1, width)
    words = groups.view("<u8").ravel().copy()
    for i in range(8):
        groups[:, i] = words >> i * width & (1 << width) - 1
    return groups.ravel()
