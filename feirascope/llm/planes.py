"""Byte-plane and bit-plane compression for integer ids.

The high bits of ids have low entropy, but sequential storage interleaves them with the high-entropy
low bits. Transposing the ids into planes lets the compressor model each plane separately.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard


@dataclass(frozen=True)
class PlaneCodec:
    """Encodes ids below 2 ** `id_bits` as one Zstandard frame per byte or bit plane, least significant first."""

    id_bits: int
    plane_bits: int = 8
    level: int = 1

    def __post_init__(self):
        if self.plane_bits not in (1, 8) or not 1 <= self.id_bits <= 32:
            raise ValueError("planes must be 1 or 8 bits wide, and ids from 1 to 32")

    @property
    def planes(self) -> int:
        return -(-self.id_bits // self.plane_bits)

    def compress(self, ids: np.ndarray) -> list[bytes]:
        """Compress ids into one frame per plane. Frames are checksummed, so a corrupt frame fails to decompress."""
        if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 1 << self.id_bits:
            raise ValueError(f"ids must fit in {self.id_bits} bits")
        planes = [
            (ids >> plane_idx * self.plane_bits).astype(np.uint8)
            for plane_idx in range(self.planes)
        ]
        if self.plane_bits == 1:
            planes = [np.packbits(plane & 1, bitorder="little") for plane in planes]
        compressor = zstandard.ZstdCompressor(self.level, write_checksum=True)
        return [compressor.compress(plane) for plane in planes]

    def decompress(self, frames: Sequence[bytes], count: int) -> np.ndarray:
        ids = np.zeros(count, np.uint32)
        decompressor = zstandard.ZstdDecompressor()
        for plane_idx, frame in enumerate(frames):
            plane = np.frombuffer(decompressor.decompress(frame), np.uint8)
            if self.plane_bits == 1:
                plane = np.unpackbits(plane, count=count, bitorder="little")
            ids |= plane.astype(np.uint32) << plane_idx * self.plane_bits
        return ids
