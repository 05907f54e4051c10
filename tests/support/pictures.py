"""Helpers to draw and encode test images, and to decode them in the JVM as an independent reference."""

import struct
import zlib

import numpy as np

_ZIGZAG = sorted(
    np.ndindex(8, 8), key=lambda pos: (pos[0] + pos[1], -pos[(pos[0] + pos[1]) % 2])
)


def _png_chunk(chunk_type, body):
    return (
        struct.pack(">I", len(body))
        + chunk_type
        + body
        + struct.pack(">I", zlib.crc32(chunk_type + body))
    )


def _png_predictor(filter_type, left, above, upper_left):
    paeth = min(
        (left, above, upper_left),
        key=lambda candidate: abs(left + above - upper_left - candidate),
    )
    return (0, left, above, (left + above) // 2, paeth)[filter_type]


def encode_test_png(samples, depth=8, palette=None, filters=(0,)):
    """Encode (height, width) or (height, width, channels) samples as PNG, cycling through ``filters`` by row."""
    samples = np.atleast_3d(samples)
    height, width, channels = samples.shape
    colour_type = 3 if palette is not None else {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    bits = (
        samples.reshape(height, -1, 1).astype(int) >> np.arange(depth)[::-1] & 1
    ).reshape(height, -1)
    bytes_per_pixel = max(1, channels * depth // 8)
    rows = np.pad(np.packbits(bits, axis=1), ((1, 0), (bytes_per_pixel, 0))).tolist()
    data = bytearray()
    for row_idx, (prev_row, row) in enumerate(zip(rows, rows[1:])):
        filter_type = filters[row_idx % len(filters)]
        data.append(filter_type)
        offsets = range(bytes_per_pixel, len(row))
        data += bytes(
            (
                row[x]
                - _png_predictor(
                    filter_type,
                    row[x - bytes_per_pixel],
                    prev_row[x],
                    prev_row[x - bytes_per_pixel],
                )
            )
            % 256
            for x in offsets
        )
    header = _png_chunk(
        b"IHDR", struct.pack(">IIBBBBB", width, height, depth, colour_type, 0, 0, 0)
    )
    palette_chunk = (
        b""
        if palette is None
        else _png_chunk(b"PLTE", np.asarray(palette, np.uint8).tobytes())
    )
    compressed = zlib.compress(data)
    data_chunks = _png_chunk(b"IDAT", compressed[:5]) + _png_chunk(
        b"IDAT", compressed[5:]
    )
    return (
        b"\x89PNG\r\n\x1a\n"
        + header
        + palette_chunk
        + data_chunks
        + _png_chunk(b"IEND", b"")
    )


def make_white_png(size):
    """Return a square white 1-bit PNG, which compresses well even at very large dimensions."""
    header = _png_chunk(b"IHDR", struct.pack(">IIBBBBB", size, size, 1, 0, 0, 0, 0))
    data_chunk = _png_chunk(
        b"IDAT", zlib.compress((b"\0" + b"\xff" * -(-size // 8)) * size)
    )
    return b"\x89PNG\r\n\x1a\n" + header + data_chunk + _png_chunk(b"IEND", b"")


def _jpeg_segment(marker, body):
    return bytes([0xFF, marker]) + struct.pack(">H", len(body) + 2) + bytes(body)


def encode_test_jpeg(raster, luma=(1, 1), restart=0, thumbnail=b""):
    """Encode grayscale or RGB as baseline JPEG. ``luma`` is the (horizontal, vertical) sampling relative to chroma."""
    height, width = raster.shape[:2]
    to_ycbcr = [
        [0.299, -0.168736, 0.5],
        [0.587, -0.331264, -0.418688],
        [0.114, 0.5, -0.081312],
    ]
    planes = (
        [raster - 128.0]
        if raster.ndim == 2
        else list(((raster - 128.0) @ to_ycbcr).transpose(2, 0, 1))
    )
    sampling = [luma, (1, 1), (1, 1)][: len(planes)]
    mcu_rows = -(-height // (8 * luma[1]))
    mcu_columns = -(-width // (8 * luma[0]))
    for index, (h_factor, v_factor) in enumerate(sampling):
        padded = np.pad(
            planes[index],
            (
                (0, mcu_rows * 8 * luma[1] - height),
                (0, mcu_columns * 8 * luma[0] - width),
            ),
            "edge",
        )
        planes[index] = padded.reshape(
            mcu_rows * 8 * v_factor, luma[1] // v_factor, mcu_columns * 8 * h_factor, -1
        ).mean(axis=(1, 3))

    dct_matrix = np.cos(np.outer(range(8), np.arange(8) + 0.5) * np.pi / 8) * np.array(
        [[8**-0.5]] + [[0.5]] * 7
    )
    ac_symbols = [0, 0xF0] + [
        zero_run << 4 | size for zero_run in range(16) for size in range(1, 11)
    ]

    def encode_coefficient(value):
        size = abs(value).bit_length()
        return size, (
            format(value if value > 0 else value + (1 << size) - 1, f"0{size}b")
            if size
            else ""
        )

    def encode_block(coefficients):
        size, bits = encode_coefficient(coefficients[0])
        bitstring, zero_run = f"{size:04b}{bits}", 0
        for value in coefficients[1:]:
            size, bits = encode_coefficient(value)
            if size:
                bitstring += (
                    f"{1:08b}" * (zero_run // 16)
                    + f"{ac_symbols.index(zero_run % 16 << 4 | size):08b}{bits}"
                )
            zero_run = 0 if size else zero_run + 1
        return bitstring + (f"{0:08b}" if zero_run else "")

    scan = b""
    mcus = list(np.ndindex(mcu_rows, mcu_columns))
    for interval_idx, start in enumerate(range(0, len(mcus), restart or len(mcus))):
        bitstring, prev_dc = "", [0, 0, 0]
        for row, column in mcus[start : start + (restart or len(mcus))]:
            for index, (h_factor, v_factor) in enumerate(sampling):
                for y, x in np.ndindex(v_factor, h_factor):
                    block = planes[index][
                        (row * v_factor + y) * 8 :, (column * h_factor + x) * 8 :
                    ][:8, :8]
                    dct_block = dct_matrix @ block @ dct_matrix.T
                    coefficients = [round(dct_block[pos] / 2) for pos in _ZIGZAG]
                    prev_dc[index], coefficients[0] = (
                        coefficients[0],
                        coefficients[0] - prev_dc[index],
                    )
                    bitstring += encode_block(coefficients)
        bitstring += "1" * (-len(bitstring) % 8)
        scan += bytes([0xFF, 0xD0 + (interval_idx - 1) % 8]) if interval_idx else b""
        scan += (
            int(bitstring, 2)
            .to_bytes(len(bitstring) // 8, "big")
            .replace(b"\xff", b"\xff\x00")
        )

    components = [
        byte
        for index, (x, y) in enumerate(sampling)
        for byte in (index + 1, x << 4 | y, 0)
    ]
    segments = [
        _jpeg_segment(0xE0, b"JFIF\0\1\1\0\0\1\0\1\0\0"),
        _jpeg_segment(0xE5, thumbnail),
        _jpeg_segment(0xDB, [0] + [2] * 64),
        _jpeg_segment(
            0xC0,
            struct.pack(">BHHB", 8, height, width, len(planes)) + bytes(components),
        ),
        _jpeg_segment(
            0xC4,
            [
                0x00,
                0,
                0,
                0,
                12,
                *[0] * 12,
                *range(12),
                0x10,
                *[0] * 7,
                162,
                *[0] * 8,
                *ac_symbols,
            ],
        ),
        _jpeg_segment(0xDD, struct.pack(">H", restart)),
        _jpeg_segment(
            0xDA,
            [
                len(planes),
                *(byte for index in range(len(planes)) for byte in (index + 1, 0)),
                0,
                63,
                0,
            ],
        ),
    ]
    return b"\xff\xd8" + b"".join(segments) + scan + b"\xff\xd9"


def decode_in_jvm(spark, contents, folder):
    """Decode ``contents`` with Spark's image source and return RGB rasters by key, skipping undecodable images."""
    key_by_filename = {f"{idx}.img": key for idx, key in enumerate(contents)}
    for filename, key in key_by_filename.items():
        (folder / filename).write_bytes(contents[key])
    decoded = {}
    for image in (
        spark.read.format("image")
        .load(str(folder))
        .select("image.*")
        .filter("width >= 0")
        .collect()
    ):
        pixels = np.frombuffer(image.data, np.uint8).reshape(
            image.height, image.width, image.nChannels
        )
        decoded[key_by_filename[image.origin.rpartition("/")[2]]] = pixels[
            ..., [2, 1, 0] if image.nChannels > 1 else [0, 0, 0]
        ]
    return decoded


def make_random_font(characters):
    """Return a distinct random glyph for each character, with all four corner pixels set."""
    glyphs = np.random.default_rng(5).integers(0, 2, (len(characters), 7, 5))
    glyphs[:, ::6, ::4] = 1
    return [
        (char, glyph.ravel().astype(float).tolist())
        for char, glyph in zip(characters, glyphs)
    ]


def draw_table(page, left, top, rows, font, cell_width=64):
    """Draw ``rows`` as a table with gridlines on a grayscale ``page`` and return its bounding box."""
    glyphs = {char: np.reshape(pixels, (7, 5)) for char, pixels in font}
    right = left + cell_width * len(rows[0]) + 1
    bottom = top + 14 * len(rows) + 1
    page[top:bottom:14, left:right] = page[top:bottom, left:right:cell_width] = 0
    for row_idx, cells in enumerate(rows):
        for col_idx, text in enumerate(cells):
            for char_idx, char in enumerate(text):
                x = left + col_idx * cell_width + 3 + 6 * char_idx
                y = top + row_idx * 14 + 4
                page[y : y + 7, x : x + 5] = 255 - 255 * glyphs.get(char, 0)
    return left, top, right, bottom
