"""Stream VByte codec: unsigned 32-bit integers in one to four bytes, with lengths stored separately.

A control byte holds the lengths of four values, two bits each, with the first value in the lowest
bits. The data bytes follow in little-endian order (Lemire, Kurz and Rupp, "Stream VByte", 2018).
Since no data byte has to be inspected to find the next value, decoding is a table lookup and a
scatter.
"""

import numpy as np

from courtcast.execution import register_module_by_value

register_module_by_value(__name__)

_SHIFTS = np.arange(0, 8, 2)
# For each control byte, a mask of which of the 16 bytes of its four values are stored.
_BYTE_MASKS = (
    np.arange(4) <= ((np.arange(256)[:, None] >> _SHIFTS) & 3)[..., None]
).reshape(256, 16)


def control_size(count: int) -> int:
    """Return the number of control bytes for ``count`` values."""
    return (count + 3) // 4


def _get_data_byte_indices(control: np.ndarray, count: int) -> np.ndarray:
    return np.flatnonzero(_BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count])


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode ``values`` and return the control bytes and the data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    codes = np.zeros(4 * control_size(len(values)), np.uint8)
    for bits in (8, 16, 24):
        codes[: len(values)] += values >= 1 << bits
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return (
        control.tobytes(),
        values.view(np.uint8)[_get_data_byte_indices(control, len(values))].tobytes(),
    )


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` values as little-endian unsigned 32-bit integers."""
    decoded = np.zeros(4 * count, np.uint8)
    decoded[_get_data_byte_indices(np.frombuffer(control, np.uint8), count)] = (
        np.frombuffer(data, np.uint8)
    )
    return decoded.view("<u4")
