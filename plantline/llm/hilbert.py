"""Places on a Hilbert curve, so that points near each other get near numbers."""

from __future__ import annotations

import numpy as np

#: Dimensions that a place takes account of, and the bits of each: 63 bits in all.
KEY_DIMENSIONS, KEY_BITS = 9, 7


def curve_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of ``cells``, whole numbers below ``2 ** bits``, on the curve.

    Going down from the highest bit, each level of the curve is the same
    pattern, mirrored or turned by the cell that it lies in; those turns are
    undone first, and the remaining bits, read across the dimensions as a Gray
    code, are the place.
    """
    x = cells.T.astype("int64").copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in range(len(x)):
            mirrored = (x[axis] >> level & 1).astype(bool)
            swap = np.where(mirrored, 0, (x[0] ^ x[axis]) & below)
            x[0] = np.where(mirrored, x[0] ^ below, x[0] ^ swap)
            x[axis] ^= swap
    place = np.zeros(x.shape[1], "int64")
    parity = np.zeros(x.shape[1], "int64")
    for level in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            parity ^= x[axis] >> level & 1
            place = place << 1 | parity
    return place


class CurveScale:
    """Cuts the widest dimensions of a sample of vectors into equal cells."""

    def __init__(self, sample: np.ndarray):
        low, high = np.quantile(sample, [0.01, 0.99], axis=0)
        self.axes = np.argsort(low - high, kind="stable")[:KEY_DIMENSIONS]
        self.low, self.width = low[self.axes], np.maximum((high - low)[self.axes], 1e-300)

    def places(self, vectors: np.ndarray) -> np.ndarray:
        share = np.clip((vectors[:, self.axes] - self.low) / self.width, 0, 1)
        cells = np.minimum(share * (1 << KEY_BITS), (1 << KEY_BITS) - 1)
        return curve_places(cells.astype("int64"), KEY_BITS)
