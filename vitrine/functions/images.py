"""NumPy pixel kernels for decoded images.

Images arrive as Spark image structs: ``height, width, nChannels`` and
row-major ``data`` bytes with channels in B, G, R(, A) order. Kernels take and
return ``uint8`` arrays of shape (height, width, channels) in that stored order
unless a function says otherwise.
"""

from __future__ import annotations

import math
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa

WHITE = 255


def as_array(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)


def pack(img: np.ndarray, source: np.ndarray | None = None) -> bytes:
    """The pixels without loss in a small form: their compressed differences from what is expected of them.

    Expected is the enlarged ``source``, if the image was made from a smaller one, which is then packed with them. So
    enlarging an image hardly adds to what is stored. Otherwise it is what the neighbours above and to the left show.
    """
    h, w, _ = img.shape
    if source is not None and source.size < img.size:
        apart = img.transpose(2, 0, 1) - _expected(source, h, w)
        return struct.pack("<2H", *source.shape[:2]) + pa.compress(source.tobytes() + apart.tobytes(), codec="zstd", asbytes=True)
    planes = img.transpose(2, 0, 1)
    down = planes.copy()
    down[:, 1:] -= planes[:, :-1]
    both = down.copy()
    both[:, :, 1:] -= down[:, :, :-1]
    return struct.pack("<2H", 0, 0) + pa.compress(both.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes, height: int, width: int, channels: int) -> np.ndarray:
    """The image that ``pack`` was given."""
    h, w = struct.unpack_from("<2H", packed)
    first = h * w * channels
    data = pa.decompress(memoryview(packed)[4:], first + height * width * channels, codec="zstd", asbytes=True)
    planes = np.frombuffer(data, np.uint8, offset=first).reshape(channels, height, width)
    if first:
        source = np.frombuffer(data, np.uint8, first).reshape(h, w, channels)
        planes = planes + _expected(source, height, width)
    else:
        planes = planes.cumsum(axis=2, dtype=np.uint8).cumsum(axis=1, dtype=np.uint8)
    return np.ascontiguousarray(planes.transpose(1, 2, 0))


@lru_cache(maxsize=4096)
def _whole_weights(size_in: int, size_out: int) -> np.ndarray:
    return np.rint(resample_matrix(size_in, size_out).astype(np.float64) * (1 << 20))


def _expected(source: np.ndarray, height: int, width: int) -> np.ndarray:
    """Planes of the enlarged image, the same on every machine: products and sums of whole numbers below 2 ** 53 are exact."""
    down, across = _whole_weights(source.shape[0], height), _whole_weights(source.shape[1], width).T
    found = np.empty((source.shape[2], height, width), np.uint8)
    for plane, out in zip(source.transpose(2, 0, 1).astype(np.float64), found):
        sums = down @ plane @ across
        sums *= 2.0 ** -40
        np.rint(sums, out=sums)
        np.clip(sums, 0, 255, out=sums)
        out[:] = sums
    return found


def content_box(img: np.ndarray) -> tuple[int, int, int, int]:
    """``(top, left, height, width)`` of the smallest box holding every non-white
    pixel (a pixel is white when all channels are 255); the full image when all
    pixels are white."""
    h, w = img.shape[:2]
    nonwhite = ~(img[:, :, :3] == WHITE).all(axis=2)
    rows = np.flatnonzero(nonwhite.any(axis=1))
    if rows.size == 0:
        return 0, 0, h, w
    cols = np.flatnonzero(nonwhite.any(axis=0))
    return int(rows[0]), int(cols[0]), int(rows[-1] - rows[0] + 1), int(cols[-1] - cols[0] + 1)


def trim(img: np.ndarray) -> np.ndarray:
    top, left, h, w = content_box(img)
    return img[top:top + h, left:left + w]


def pad_to_square(img: np.ndarray) -> np.ndarray:
    """Add ``|w - h| // 2`` white rows above and below (or columns left and right)."""
    h, w = img.shape[:2]
    d = abs(w - h) // 2
    if d == 0:
        return img
    if w > h:
        pad = ((d, d), (0, 0), (0, 0))
    else:
        pad = ((0, 0), (d, d), (0, 0))
    return np.pad(img, pad, mode="constant", constant_values=WHITE)


def grayscale(img: np.ndarray) -> np.ndarray:
    """One luminance channel from B, G, R: (19595 R + 38470 G + 7471 B + 32768) >> 16."""
    b = img[:, :, 0].astype(np.uint32)
    g = img[:, :, 1].astype(np.uint32)
    r = img[:, :, 2].astype(np.uint32)
    return ((19595 * r + 38470 * g + 7471 * b + 32768) >> 16).astype(np.uint8)


def _cubic(x: np.ndarray, a: float = -0.5) -> np.ndarray:
    x = np.abs(x)
    out = np.zeros_like(x)
    near = x < 1
    far = (x >= 1) & (x < 2)
    out[near] = ((a + 2) * x[near] - (a + 3)) * x[near] ** 2 + 1
    out[far] = (((x[far] - 5) * x[far] + 8) * x[far] - 4) * a
    return out


def _triangle(x: np.ndarray) -> np.ndarray:
    return np.clip(1.0 - np.abs(x), 0.0, None)


@lru_cache(maxsize=4096)
def resample_matrix(size_in: int, size_out: int, kernel: str = "bicubic") -> np.ndarray:
    """Dense ``(size_out, size_in)`` weights of a separable resampling filter.

    The kernel widens when shrinking (antialiasing), as usual for image
    libraries; each output row of weights sums to 1.
    """
    support_base, fn = (2.0, _cubic) if kernel == "bicubic" else (1.0, _triangle)
    scale = size_in / size_out
    filterscale = max(scale, 1.0)
    support = support_base * filterscale
    centers = (np.arange(size_out) + 0.5) * scale
    matrix = np.zeros((size_out, size_in), dtype=np.float64)
    for i, center in enumerate(centers):
        lo = max(int(center - support + 0.5), 0)
        hi = min(int(center + support + 0.5), size_in)
        j = np.arange(lo, hi)
        wts = fn((j - center + 0.5) / filterscale)
        total = wts.sum()
        if total != 0:
            matrix[i, lo:hi] = wts / total
    matrix = matrix.astype(np.float32)
    matrix.setflags(write=False)
    return matrix


def _separable(img: np.ndarray, wy: np.ndarray, wx: np.ndarray) -> np.ndarray:
    """``wy @ img @ wx.T`` per channel, as two BLAS matrix products."""
    h, w, c = img.shape
    rows = wy @ img.astype(np.float32).reshape(h, w * c)
    rows = rows.reshape(wy.shape[0], w, c).transpose(0, 2, 1)
    return (rows @ wx.T).transpose(0, 2, 1)


def resize(img: np.ndarray, height: int, width: int, kernel: str = "bicubic") -> np.ndarray:
    """Resize with a separable filter as two matrix products; result rounded to uint8."""
    h, w, _ = img.shape
    out = _separable(img, resample_matrix(h, height, kernel), resample_matrix(w, width, kernel))
    return np.clip(np.rint(out), 0, 255).astype(np.uint8, order="C")


def to_rgb(img: np.ndarray) -> np.ndarray:
    """B, G, R(, A) or one gray channel to R, G, B."""
    if img.shape[2] == 1:
        return np.repeat(img, 3, axis=2)
    return img[:, :, 2::-1]


def model_input(img: np.ndarray, size: int = 224) -> np.ndarray:
    """Three RGB channels, bilinear stretch to ``size`` x ``size``, scaled to 0..1 (float32).

    Each channel lies together in memory, which products, sums and counts are fast on.
    """
    planes = to_rgb(img).transpose(2, 0, 1).astype(np.float32, order="C")
    _, h, w = planes.shape
    out = resample_matrix(h, size, "bilinear") @ planes @ resample_matrix(w, size, "bilinear").T
    out *= np.float32(1.0 / 255.0)
    return out.transpose(1, 2, 0)


def augment(img: np.ndarray, flip_h: bool, flip_v: bool, angle: float, shift_y: float, shift_x: float) -> np.ndarray:
    """Flip, rotate by ``angle`` radians about the centre and shift by fractions of
    each side, sampling the nearest source pixel and reflecting at the edges."""
    h, w = img.shape[:2]
    if flip_h:
        img = img[:, ::-1]
    if flip_v:
        img = img[::-1]
    yy, xx = np.meshgrid(np.arange(h, dtype=np.float64), np.arange(w, dtype=np.float64), indexing="ij")
    cy, cx = (h - 1) / 2.0, (w - 1) / 2.0
    ty, tx = yy - shift_y * h - cy, xx - shift_x * w - cx
    cos, sin = math.cos(angle), math.sin(angle)
    sy = cos * ty - sin * tx + cy
    sx = sin * ty + cos * tx + cx

    def reflect(v: np.ndarray, n: int) -> np.ndarray:
        v = np.rint(v).astype(np.int64)
        if n == 1:
            return np.zeros_like(v)
        period = 2 * n
        v = np.mod(v, period)
        return np.where(v >= n, period - 1 - v, v)

    return img[reflect(sy, h), reflect(sx, w)]


GRID = 4
HIST_BINS = 4


@lru_cache(maxsize=16)
def _grid_rows(size: int) -> np.ndarray:
    """``(GRID, size)`` ones and zeros that sum up the rows of each grid cell."""
    edges = np.linspace(0, size, GRID + 1).astype(int)
    place = np.arange(size)
    return ((place >= edges[:-1, None]) & (place < edges[1:, None])).astype(np.float32)


def colour_features(tensor: np.ndarray) -> np.ndarray:
    """A fixed, weight-free backbone over a model input tensor (H, W, 3 in 0..1):
    per-cell mean colour on a 4 x 4 grid, global mean and spread per channel, and
    a 4-bin histogram per channel (66 values), i.e. pooled colour statistics."""
    planes = np.ascontiguousarray(tensor.transpose(2, 0, 1))  # no copy for what model_input returns
    c, h, w = planes.shape
    by_row, by_column = _grid_rows(h), _grid_rows(w)
    sums = by_row @ planes @ by_column.T
    cells = (sums / np.outer(by_row.sum(axis=1), by_column.sum(axis=1))).transpose(1, 2, 0)
    mean = sums.sum(axis=(1, 2), dtype=np.float64) / (h * w)
    spread, hist = [], []
    for plane, middle in zip(planes.reshape(c, -1), mean):
        apart = plane - np.float32(middle)
        spread.append(math.sqrt(float(apart @ apart) / plane.size))
        above = [plane.size, *(np.count_nonzero(plane >= np.float32(k / HIST_BINS)) for k in range(1, HIST_BINS)), 0]
        hist += [(a - b) / plane.size for a, b in zip(above[:-1], above[1:])]
    return np.concatenate([cells.reshape(-1), mean, spread, hist]).astype(np.float32)
