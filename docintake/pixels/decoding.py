"""Read the size of JPEG and PNG images and decode them to RGB. The format is detected from the magic bytes."""

from __future__ import annotations

import importlib.util
import io
import struct
import zlib
from typing import NamedTuple

import numpy as np

from docintake.pixels import jpeg, png
from docintake.pixels.cutouts import Cutout
from docintake.pixels.rasters import ImageError, as_rgb


def detect_image_format(content: bytes | None) -> str:
    """Return ``jpeg`` or ``png`` based on the file signature."""
    if not content:
        raise ImageError("empty file")
    if content.startswith(jpeg.SIGNATURE):
        return "jpeg"
    if content.startswith(png.SIGNATURE):
        return "png"
    raise ImageError("neither JPEG nor PNG")


def read_image_size(content: bytes | None) -> tuple[int, int]:
    """Read the main image's (width, height) from the header without decoding any pixels."""
    width, height = (jpeg if detect_image_format(content) == "jpeg" else png).size(
        content
    )
    if width < 0 or height < 0:
        raise ImageError("invalid size in header")
    return width, height


class Page(NamedTuple):
    """The result of decoding a file. On failure, ``error`` is set and ``pixels`` is empty."""

    format: str | None
    pixels: Cutout
    error: str | None = None


class Decoder:
    """Decodes images of any size to RGB.

    Uses Pillow if it is installed on the driver, and NumPy otherwise. The backend choice is serialised
    with the decoder, so all tasks decode consistently and a worker without Pillow raises an error.
    """

    def __init__(self) -> None:
        self._decode = (
            _decode_with_pillow
            if importlib.util.find_spec("PIL")
            else _decode_with_numpy
        )

    def __call__(self, content: bytes | None) -> np.ndarray:
        if 0 in read_image_size(content):
            raise ImageError("image without pixels")
        raster = self._decode(content)
        raster.flags.writeable = False
        return raster

    def open(self, content: bytes | None) -> Page:
        """Decode ``content``, reporting any :class:`ImageError` in ``Page.error`` instead of raising it."""
        try:
            return Page(detect_image_format(content), Cutout.of(self(content)))
        except ImageError as error:
            return Page(None, Cutout(), str(error))


def _decode_with_pillow(content: bytes) -> np.ndarray:
    from PIL import Image

    Image.MAX_IMAGE_PIXELS = None
    try:
        image = Image.open(io.BytesIO(content))
        # Pillow would clip 16-bit grayscale to white instead of scaling it.
        if image.mode.startswith("I"):
            return as_rgb((np.asarray(image) >> 8).astype(np.uint8)[..., None])
        return np.asarray(image.convert("RGB"))
    except (OSError, SyntaxError, ValueError) as error:
        raise ImageError(f"damaged image: {error}") from error


def _decode_with_numpy(content: bytes) -> np.ndarray:
    try:
        return (jpeg if detect_image_format(content) == "jpeg" else png).decode(content)
    except ImageError:
        raise
    except (
        LookupError,
        ValueError,
        ArithmeticError,
        struct.error,
        zlib.error,
    ) as error:
        raise ImageError(f"damaged image: {error}") from error
