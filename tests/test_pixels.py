"""Tests for decoding, cropping and resizing single images, and for the stand-in detection and OCR models."""

import hashlib
import pickle
import sys
import types
from importlib.machinery import ModuleSpec

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from docintake.models.glyphs import GlyphReader
from docintake.models.ruled import find_region_boxes
from docintake.operators.images import iter_raster_rows
from docintake.pixels import cutouts, rasters
from docintake.pixels.cutouts import Cutout
from docintake.pixels.decoding import Decoder, read_image_size
from docintake.pixels.rasters import ImageError, Margins, UnsupportedImage
from tests.support import brute_force, pictures

hypothesis_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=150
)


def make_random_pixels(*shape, levels=256):
    return np.random.default_rng(1).integers(0, levels, shape)


def gradient(height=37, width=53):
    y, x = np.mgrid[:height, :width]
    return (
        np.stack([4 * x, 6 * y, 240 - 2 * (x + y)], axis=-1)
        + make_random_pixels(height, width, 1, levels=12)
    ).astype(np.uint8)


@pytest.mark.parametrize(
    "filters", [(0,), (1,), (2,), (3,), (4,), (2, 1, 0), (4, 0, 3, 1, 2)]
)
@pytest.mark.parametrize("channels", [1, 2, 3, 4])
def test_png_round_trip_preserves_pixels_and_drops_alpha(channels, filters):
    pixels = make_random_pixels(9, 13, channels)
    expected = pixels[..., [0, 1, 2] if channels >= 3 else [0, 0, 0]]
    assert np.array_equal(
        Decoder()(pictures.encode_test_png(pixels, filters=filters)), expected
    )


@pytest.mark.parametrize("depth", [1, 2, 4, 8])
def test_decodes_low_bit_depth_grayscale_and_palette_png(depth):
    pixels = make_random_pixels(5, 11, levels=1 << depth)
    palette = make_random_pixels(1 << depth, 3)
    gray = Decoder()(pictures.encode_test_png(pixels, depth, filters=(4, 1)))
    assert np.array_equal(gray[..., 1], pixels * 255 // ((1 << depth) - 1))
    assert np.array_equal(
        Decoder()(pictures.encode_test_png(pixels, depth, palette)), palette[pixels]
    )


def test_16_bit_png_keeps_high_byte():
    pixels = make_random_pixels(4, 6, 3, levels=1 << 16)
    assert np.array_equal(
        Decoder()(pictures.encode_test_png(pixels, 16, filters=(1, 4))), pixels >> 8
    )


def test_jpeg_decoding_matches_jvm_decoder(spark, tmp_path):
    jpegs = {
        "gray": pictures.encode_test_jpeg(make_random_pixels(21, 30)),
        "one pixel": pictures.encode_test_jpeg(gradient(1, 1)),
        "full colour": pictures.encode_test_jpeg(gradient()),
        "half across": pictures.encode_test_jpeg(gradient(), luma=(2, 1)),
        "half both ways": pictures.encode_test_jpeg(gradient(), luma=(2, 2)),
        "restarts": pictures.encode_test_jpeg(gradient(), luma=(2, 2), restart=1),
        "gray restarts": pictures.encode_test_jpeg(
            make_random_pixels(40, 40), restart=3
        ),
    }
    expected = pictures.decode_in_jvm(spark, jpegs, tmp_path)
    for name, content in jpegs.items():
        assert np.abs(Decoder()(content).astype(int) - expected[name]).max() <= 3, name


def test_read_image_size_ignores_thumbnail_and_needs_only_header():
    with_thumbnail = pictures.encode_test_jpeg(
        gradient(), thumbnail=pictures.encode_test_jpeg(make_random_pixels(8, 8))
    )
    assert read_image_size(with_thumbnail[:-200]) == (53, 37)
    assert read_image_size(pictures.encode_test_png(make_random_pixels(3, 4))[:33]) == (
        4,
        3,
    )


# These files are intentionally corrupt.
@pytest.mark.parametrize(
    "content",
    [
        None,
        b"",
        b"<html>",
        b"\xff\xd8\xff\xe0\x00\x10JF",
        pictures.encode_test_png(make_random_pixels(9, 9))[:20],
        pictures.encode_test_png(make_random_pixels(9, 9))[:-40],
        pictures.encode_test_jpeg(make_random_pixels(40, 40))[:-300],
        b"\x89PNG\r\n\x1a\n\0\0\0\x0dIHDR\x7f\xff\xff\xff\x7f\xff\xff\xff\x08\0\0\0\0",
    ],
    ids=range(8),
)
def test_invalid_files_raise_image_error(content):
    with pytest.raises(ImageError):
        Decoder()(content)


@pytest.mark.parametrize(
    "content",
    [
        pictures.encode_test_png(make_random_pixels(6, 7, 3), filters=(4,)),
        pictures.encode_test_jpeg(gradient(9, 18), (2, 2), 1),
    ],
    ids=["png", "jpeg"],
)
def test_image_with_corrupt_byte_decodes_or_raises_image_error(content):
    for offset in range(len(content)):
        for byte in (0, 1, 0x44, 0xFF):
            try:
                raster = Decoder()(
                    content[:offset] + bytes([byte]) + content[offset + 1 :]
                )
            except ImageError:
                continue
            assert raster.shape[2] == 3 and raster.dtype == np.uint8


def test_decoder_prefers_pillow_when_installed(monkeypatch):
    # Replace Pillow with a stub module.
    pillow_stub = types.ModuleType("PIL")
    pillow_stub.__spec__ = ModuleSpec("PIL", None)
    image_stub = types.SimpleNamespace(
        mode="L", convert=lambda mode: np.full((1, 1, len(mode)), 7, np.uint8)
    )
    pillow_stub.Image = types.SimpleNamespace(open=lambda file: image_stub)
    monkeypatch.setitem(sys.modules, "PIL", pillow_stub)
    decoder = Decoder()
    content = pictures.encode_test_png(make_random_pixels(2, 2))
    assert (
        decoder(content).tolist() == [[[7, 7, 7]]]
        and pillow_stub.Image.MAX_IMAGE_PIXELS is None
    )

    monkeypatch.setitem(sys.modules, "PIL", None)
    with pytest.raises(ImportError):
        pickle.loads(pickle.dumps(decoder))(content)


def test_formats_requiring_pillow_raise_unsupported_image():
    png = pictures.encode_test_png(make_random_pixels(2, 2))
    jpeg = pictures.encode_test_jpeg(make_random_pixels(8, 8))
    # Patch only the headers to mark the PNG as interlaced and the JPEG as progressive.
    for content in (
        png[:28] + b"\1" + png[29:],
        jpeg.replace(b"\xff\xc0", b"\xff\xc2"),
    ):
        with pytest.raises(UnsupportedImage, match="unsupported without Pillow"):
            Decoder()(content)


@hypothesis_settings
@given(st.tuples(*[st.integers(-8, 16)] * 4), st.sampled_from([1, 3]))
def test_crop_and_pad_match_brute_force(box, channels):
    raster = rasters.as_rgb(make_random_pixels(6, 9, channels).astype(np.uint8))
    padded = Cutout.unpack(Cutout.of(raster).crop(*box).pack()).pad(
        Margins(50, 50, 20, 50)
    )
    expected = brute_force.pad(brute_force.crop(raster, box))
    assert rasters.to_bytes(padded.raster()) == expected.tobytes()
    assert np.array_equal(
        rasters.ink_mask(padded.raster()), brute_force.compute_ink_mask(expected)
    )
    assert (padded.width, padded.height, padded.count_ink(), padded.digest()) == tuple(
        brute_force.summary(expected)
    )


@hypothesis_settings
@given(
    st.lists(st.tuples(*[st.integers(-4, 14)] * 4), max_size=5), st.sampled_from([1, 3])
)
def test_outlines_match_brute_force_including_empty_duplicate_and_out_of_bounds_boxes(
    boxes, channels
):
    raster = rasters.as_rgb(make_random_pixels(8, 11, channels).astype(np.uint8))
    image, expected, (y, x) = Cutout.of(raster), raster.copy(), np.ogrid[:8, :11]
    for idx, (xmin, ymin, xmax, ymax) in enumerate(boxes * 2):
        colour = np.uint8([[[idx, 100, 200]]])
        image = image.framed((xmin, ymin, xmax, ymax), Margins(2, 2, 2, 2), colour)
        edge_distance = np.minimum(
            np.minimum(x - xmin, xmax - 1 - x), np.minimum(y - ymin, ymax - 1 - y)
        )
        expected[(edge_distance >= 0) & (edge_distance < 2)] = colour[0, 0]
    assert list(iter_raster_rows(image, "png")) == [
        (11, 8, hashlib.sha256(expected).hexdigest(), 0, expected.tobytes())
    ]


def test_outline_on_empty_image_is_noop():
    image = Cutout().framed((0, 0, 5, 5), Margins(1, 1, 1, 1), np.uint8([[[1, 2, 3]]]))
    assert list(iter_raster_rows(image, "png")) == [
        (0, 0, hashlib.sha256().hexdigest(), 0, b"")
    ]


def test_outline_reuses_existing_patches_and_each_patch_is_painted_once(monkeypatch):
    page = Cutout.of(make_random_pixels(8, 11, 3).astype(np.uint8))
    outlined_page = page.framed(
        (1, 1, 20, 7), Margins(1, 1, 1, 1), np.uint8([[[1, 2, 3]]])
    )
    assert outlined_page.patches[0] is page.patches[0]
    paint_calls = []
    monkeypatch.setattr(rasters, "paint", lambda area, fill: paint_calls.append(fill))
    list(iter_raster_rows(outlined_page, "png"))
    assert len(paint_calls) == len(outlined_page.patches)


@pytest.mark.parametrize("pixels_per_piece", [4, 30])
def test_chunks_concatenate_to_full_raster_even_when_rows_span_chunks(
    monkeypatch, pixels_per_piece
):
    monkeypatch.setattr(cutouts, "_PIXELS_PER_PIECE", pixels_per_piece)
    raster = make_random_pixels(6, 9, 3).astype(np.uint8)
    box = (-2, -1, 11, 8)
    chunks = list(Cutout.of(raster).crop(*box).pieces())
    assert (
        max(map(len, chunks)) <= 3 * pixels_per_piece
        and b"".join(chunks) == brute_force.crop(raster, box).tobytes()
    )


@pytest.mark.parametrize(
    ("size", "fitted"),
    [
        ((400, 200), (800, 400)),
        ((3, 1600), (2, 1066)),
        ((5, 1600), (2, 640)),
        ((9000, 1), (9000, 1)),
    ],
)
def test_scaled_size_rounds_short_side_half_to_even(size, fitted):
    assert rasters.compute_scaled_size(*size, 800) == fitted


@hypothesis_settings
@given(st.integers(1, 120), st.integers(1, 120), st.sampled_from([1, 3]))
def test_tensor_matches_dense_resampling(width, height, channels):
    raster = rasters.as_rgb(make_random_pixels(23, 41, channels).astype(np.uint8))
    assert np.allclose(
        rasters.to_tensor(raster, width, height),
        brute_force.tensor(raster, width, height),
        atol=1e-5,
    )


@hypothesis_settings
@given(
    arrays(bool, array_shapes(min_dims=2, max_dims=2, max_side=16), fill=st.nothing())
)
def test_regions_match_flood_fill(mask):
    assert sorted(map(tuple, find_region_boxes(mask).tolist())) == sorted(
        brute_force.find_connected_regions(mask)
    )


@hypothesis_settings
@given(st.integers(0, 10_000))
def test_glyph_reader_matches_sliding_window_search(seed):
    rng = np.random.default_rng(seed)
    dot = np.zeros((7, 5))
    dot[6, 2] = 1
    font = [*pictures.make_random_font("ab?"), (".", dot.ravel().tolist())]
    masks = [np.zeros(rng.integers(1, (24, 50)), bool) for _ in range(4)]
    for mask in masks:
        for _ in range(3):
            top, start = rng.integers(0, mask.shape)
            for left in range(start, min(start + 18, mask.shape[1]), 6):
                window = mask[top : top + 7, left : left + 5]
                glyph = np.reshape(font[rng.integers(4)][1], (7, 5)) > 0
                window |= glyph[: window.shape[0], : window.shape[1]]
    cells = [
        rasters.as_rgb(np.where(mask, 0, 255).astype(np.uint8)[..., None])
        for mask in masks
    ]
    texts = [" ".join(words) for words in GlyphReader(font)(cells, "?")]
    assert texts == [brute_force.read_text(mask, font) for mask in masks]
