"""Stream VByte (Lemire, Kurz and Rupp, 2018) encoding of frequency ranks.

Each value takes one to four little-endian data bytes. Lengths are stored separately in control bytes, two bits per
value with the first value in the lowest bits. Each control byte indexes a 256-row lookup table that masks which of the
sixteen bytes of four values are stored, so encoding and decoding are fully vectorized. Values are zero-padded to a
multiple of four.
"""

from __future__ import annotations

import numpy as np

_LENGTH_TABLE = ((np.arange(256)[:, None] >> [0, 2, 4, 6]) & 3) + 1
_BYTE_MASKS = (np.arange(4) < _LENGTH_TABLE[:, :, None]).reshape(256, 16)


def rank_by_frequency(counts: np.ndarray) -> np.ndarray:
    """Return the ids with a nonzero count, sorted by descending frequency and then by ascending id."""
    observed_ids = np.flatnonzero(counts)
    return observed_ids[np.argsort(-counts[observed_ids], kind="stable")].astype("<u4")


def encode(ids: np.ndarray, ranking: np.ndarray) -> tuple[bytes, bytes]:
    """Encode each id's position in `ranking` as control and data bytes. The top 256 ranks take one data byte."""
    ranks = np.zeros(int(ranking.max(initial=0)) + 1, "<u4")
    ranks[ranking] = np.arange(len(ranking))
    return pack(ranks.take(ids))


def decode(control: bytes, data: bytes, count: int, ranking: np.ndarray) -> np.ndarray:
    return ranking.take(unpack(control, data, count))


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    values = np.concatenate((values, np.zeros(-len(values) % 4, "<u4")), dtype="<u4")
    codes = sum((values >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return (
        control.tobytes(),
        values.view(np.uint8)
        .compress(_BYTE_MASKS.take(control, axis=0).ravel())
        .tobytes(),
    )


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    byte_positions = np.flatnonzero(
        _BYTE_MASKS.take(np.frombuffer(control, np.uint8), axis=0)
    )
    if len(byte_positions) != len(data) or len(control) != (count + 3) // 4:
        raise ValueError(
            "the control bytes do not fit the data bytes or the number of values"
        )
    values = np.zeros(16 * len(control), np.uint8)
    values[byte_positions] = np.frombuffer(data, np.uint8)
    return values.view("<u4")[:count]
