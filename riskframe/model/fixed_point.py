"""Fixed-point encoding of complex sums, for order-independent addition and good compression."""

import math
import struct

import numpy as np
import pyarrow as pa

# Header fields: total pair count, nonzero pair count, bytes per value.
_HEADER_FORMAT = "<QQB"


def quantization_step(magnitude: float, bits: int) -> float:
    """Return the power-of-two step size at which `magnitude` occupies `bits` bits."""
    return math.ldexp(1.0, math.frexp(magnitude)[1] - bits)


def quantize(sums: np.ndarray, step: float) -> np.ndarray:
    """Return interleaved real and imaginary parts, each as the nearest integer number of steps."""
    scaled = sums.ravel().view(sums.real.dtype) * (1 / step)
    return np.rint(scaled, out=scaled).astype(np.int64)


def dequantize(quantized: np.ndarray, step: float) -> np.ndarray:
    """Convert the output of `quantize` back to complex numbers."""
    return (quantized * step).view(np.complex128)


def pack(quantized: np.ndarray) -> bytes:
    """Serialize and compress the nonzero pairs, with a bitmap of their positions.

    Values are zigzag-encoded and split into byte planes so the high-order bytes compress well.
    """
    is_nonzero = (quantized[::2] | quantized[1::2]) != 0
    nonzero = quantized.reshape(-1, 2).compress(is_nonzero, axis=0)
    zigzag = (nonzero << 1) ^ (nonzero >> 63)
    width = math.ceil(int(zigzag.view(np.uint64).max(initial=0)).bit_length() / 8)
    byte_planes = zigzag.view(np.uint8).reshape(-1, 2, 8)[:, :, :width].T
    # Each byte plane has its own distribution, so compress it as a separate frame.
    streams = [
        np.packbits(is_nonzero),
        *(plane.copy() for pair in byte_planes for plane in pair),
    ]
    frames = [pa.compress(stream, "zstd", asbytes=True) for stream in streams]
    return b"".join(
        [struct.pack(_HEADER_FORMAT, len(is_nonzero), len(nonzero), width), *frames]
    )


def unpack(packed: pa.Buffer | bytes) -> np.ndarray:
    """Deserialize the quantized values written by `pack`."""
    n_pairs, n_nonzero, width = struct.unpack_from(_HEADER_FORMAT, packed)
    bitmap_size = math.ceil(n_pairs / 8)
    frames = packed[struct.calcsize(_HEADER_FORMAT) :]
    payload = np.frombuffer(
        pa.decompress(frames, bitmap_size + 2 * n_nonzero * width, "zstd"), np.uint8
    )
    value_bytes = np.zeros((n_nonzero, 2, 8), np.uint8)
    for i, plane in enumerate(payload[bitmap_size:].reshape(2 * width, n_nonzero)):
        value_bytes[:, i % 2, i // 2] = plane
    zigzag = value_bytes.ravel().view(np.uint64)
    is_nonzero = (
        np.unpackbits(payload[:bitmap_size], count=n_pairs).view(bool).repeat(2)
    )
    quantized = np.zeros(2 * n_pairs, np.int64)
    quantized[is_nonzero] = (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)
    return quantized
