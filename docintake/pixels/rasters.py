"""Geometry helpers for RGB rasters: ``uint8`` arrays of shape (height, width, 3) with a top-left origin.

Most scans are grayscale. Their rasters are read-only views that broadcast one channel to three, and
these helpers process only the underlying channel.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np

# A pixel counts as ink if the sum of its three channels is below this threshold.
INK_THRESHOLD = 384
# ImageNet channel statistics (R, G, B), which detection networks are trained with.
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_STDS = (0.229, 0.224, 0.225)


class ImageError(ValueError):
    """Raised when the input cannot be decoded to a usable raster."""


class UnsupportedImage(ImageError):
    """Raised when an image may be valid but requires Pillow to decode."""

    PREFIX = "unsupported without Pillow: "

    def __str__(self) -> str:
        return self.PREFIX + self.args[0]


class Margins(NamedTuple):
    """A distance in pixels for each side of a box."""

    left: int = 0
    top: int = 0
    right: int = 0
    bottom: int = 0


def as_rgb(channels: np.ndarray) -> np.ndarray:
    """Broadcast a one- or three-channel array to an RGB raster without copying."""
    return np.broadcast_to(channels, (*channels.shape[:2], 3))


def distinct_channels(raster: np.ndarray) -> np.ndarray:
    """Return the single channel of a grayscale view, or all three channels of any other raster."""
    return raster if raster.strides[2] else raster[..., :1]


def paint(region: np.ndarray, fill: np.ndarray) -> None:
    """Write ``fill`` into ``region`` in place.

    ``fill`` must have the same size or be a single pixel, and have the same channels or a single channel.
    """
    # Avoid NumPy's default broadcasting, which would copy a gray level or colour in slow three-byte inner loops.
    if fill.shape == region.shape or fill.size == 1:
        region[:] = fill
    elif fill.shape[2] == 1:
        for channel in range(3):
            region[..., channel] = fill[..., 0]
    else:
        region[:] = fill.repeat(region.shape[1], axis=1)


def to_bytes(raster: np.ndarray) -> bytes:
    """Return the interleaved RGB bytes in row-major order."""
    if raster.strides[1:] == (3, 1):
        return raster.tobytes()
    interleaved = np.empty(raster.shape, np.uint8)
    for channel in range(3):
        interleaved[..., channel] = raster[..., channel]
    return interleaved.tobytes()


def ink_mask(raster: np.ndarray) -> np.ndarray:
    """Return a boolean (height, width) mask of the dark pixels."""
    if not raster.strides[2]:
        return raster[..., 0] < INK_THRESHOLD // 3
    return (
        raster[..., 0].astype(np.uint16) + raster[..., 1] + raster[..., 2]
        < INK_THRESHOLD
    )


def compute_scaled_size(width: int, height: int, size: int) -> tuple[int, int]:
    """Return (width, height) scaled so that the longer side is about ``size``, preserving the aspect ratio."""
    short, long = sorted((width, height))
    new_short = max(1, round(Fraction(size * short, long)))
    new_long = new_short * long // short
    return (new_short, new_long) if width <= height else (new_long, new_short)


def _resize_rows(plane: np.ndarray, target: np.ndarray) -> None:
    """Resample rows into ``target`` with a triangle filter, widened when downsampling to preserve thin lines."""
    scale = len(plane) / len(target)
    support = max(scale, 1.0)
    centres = (np.arange(len(target)) + 0.5) * scale - 0.5
    taps = (
        np.floor(centres - support).astype(int)
        + 1
        + np.arange(int(np.ceil(2 * support)))[:, None]
    )
    weights = np.maximum(1 - np.abs(taps - centres) / support, 0) * (
        (taps >= 0) & (taps < len(plane))
    )
    weights = (weights / weights.sum(axis=0)).astype(np.float32)
    plane = np.ascontiguousarray(plane)
    buffer = np.empty_like(target)
    target[:] = 0
    for rows, weight in zip(taps, weights):
        target += np.multiply(
            plane.take(rows, axis=0, mode="clip"), weight[:, None], out=buffer
        )


def to_tensor(
    raster: np.ndarray,
    width: int,
    height: int,
    means: tuple[float, ...] = CHANNEL_MEANS,
    stds: tuple[float, ...] = CHANNEL_STDS,
) -> np.ndarray:
    """Resize bilinearly and normalise, returning a channel-first ``float32`` array of shape (3, height, width)."""
    planes = distinct_channels(raster).T
    tensor = np.empty((3, height, width), np.float32)
    columns = np.empty((width, raster.shape[0]), np.float32)
    for plane, resized in zip(planes, tensor):
        _resize_rows(plane, columns)
        _resize_rows(columns.T, resized)
    for channel in (2, 1, 0):
        np.multiply(
            tensor[channel % len(planes)],
            1 / (255 * stds[channel]),
            out=tensor[channel],
        )
        tensor[channel] -= means[channel] / stds[channel]
    return tensor
