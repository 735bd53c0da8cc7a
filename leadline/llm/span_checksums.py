"""Vectorized CRC-32 of many overlapping spans of one buffer, using a lookup table indexed by position and byte value.

A CRC is linear: it is the XOR of a length-dependent constant and one term per byte, which depends only on the byte and
its distance from the end. Spans therefore never need to be copied or scanned sequentially. The table covers one block
of distances; a longer span is split into blocks from its end, and the per-block results are combined.
"""

import numpy as np

from leadline.llm.batches import sizes_to_offsets, split_by_size

# The CRC-32 polynomial in reflected bit order, and the mask used as both the initial value and the final XOR.
CRC32_POLYNOMIAL = np.uint32(0xEDB88320)
CRC32_MASK = np.uint32(0xFFFFFFFF)

BLOCK_BYTES = 64

# Look up terms in batches of this size so that the index arrays stay in the CPU cache.
TERMS_PER_BATCH = 1 << 16


class SpanChecksums:
    """Computes span checksums from lookup tables, which take a few milliseconds to build."""

    def __init__(self) -> None:
        crc_table = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            crc_table = crc_table >> 1 ^ (crc_table & 1) * CRC32_POLYNOMIAL

        def advance_by_zeros(registers: np.ndarray) -> np.ndarray:
            """Return an array whose row ``n`` holds the register values after ``n`` zero bytes are appended."""
            rows = [registers]
            for _ in range(BLOCK_BYTES):
                rows.append(rows[-1] >> 8 ^ crc_table[rows[-1] & 0xFF])
            return np.array(rows)

        self._terms = advance_by_zeros(crc_table).ravel()
        self._length_constants = advance_by_zeros(np.array([CRC32_MASK]))[:, 0]
        byte_lanes = np.arange(256, dtype=np.uint32) << np.array(
            [[0], [8], [16], [24]], np.uint32
        )

        # Shift table n maps each byte of a register to its contribution after 2 ** n blocks of zeros.
        self._leaps = [advance_by_zeros(byte_lanes)[-1]]

    def of(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the checksum of ``data[start:end]`` for each span. Spans must not be empty."""
        lengths = ends - starts
        last_block_sizes = np.minimum(lengths, BLOCK_BYTES)
        registers = (
            self._block_sums(data, ends, last_block_sizes)
            ^ self._length_constants[last_block_sizes]
        )
        long_spans = np.flatnonzero(lengths > BLOCK_BYTES)
        registers[long_spans] = self._folded(
            data, ends[long_spans], lengths[long_spans]
        )
        return registers ^ CRC32_MASK

    def _block_sums(
        self, data: np.ndarray, ends: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """XOR the terms of the last ``sizes`` bytes before each offset in ``ends``."""
        sums = np.empty(len(ends), np.uint32)
        for start, stop in split_by_size(sizes, TERMS_PER_BATCH):
            counts = sizes[start:stop]
            offsets = sizes_to_offsets(counts)
            distances = np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)
            byte_values = data.take(np.repeat(ends[start:stop] - 1, counts) - distances)
            sums[start:stop] = np.bitwise_xor.reduceat(
                self._terms.take(distances << 8 | byte_values), offsets[:-1]
            )
        return sums

    def _folded(
        self, data: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Combine block sums, advancing each past the blocks after it with one shift per set bit of their count."""
        block_counts = -(-lengths // BLOCK_BYTES)
        offsets = sizes_to_offsets(block_counts)
        blocks_after = np.arange(offsets[-1]) - np.repeat(offsets[:-1], block_counts)
        sizes = np.minimum(
            np.repeat(lengths, block_counts) - blocks_after * BLOCK_BYTES, BLOCK_BYTES
        )
        sums = self._block_sums(
            data, np.repeat(ends, block_counts) - blocks_after * BLOCK_BYTES, sizes
        )
        first_blocks = offsets[1:] - 1
        sums[first_blocks] ^= self._length_constants[sizes[first_blocks]]
        for bit in range(int(blocks_after.max(initial=0)).bit_length()):
            if bit == len(self._leaps):
                self._leaps.append(_advance_registers(self._leaps[-1], self._leaps[-1]))
            to_advance = np.flatnonzero(blocks_after >> bit & 1)
            sums[to_advance] = _advance_registers(self._leaps[bit], sums[to_advance])
        return np.bitwise_xor.reduceat(sums, offsets[:-1])


def _advance_registers(shift_table: np.ndarray, registers: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.reduce(
        [lane[registers >> 8 * i & 0xFF] for i, lane in enumerate(shift_table)]
    )
