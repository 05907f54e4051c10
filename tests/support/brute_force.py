"""Brute-force reference implementations of table extraction and JSON profiling."""

import hashlib
import itertools
import json
import string

import numpy as np


def compute_ink_mask(raster):
    return raster.astype(int).sum(axis=2) < 384


def crop(raster, box):
    xmin, ymin, xmax, ymax = map(round, box)
    if xmax <= xmin or ymax <= ymin:
        return np.zeros((0, 0, 3), np.uint8)
    ys, xs = np.mgrid[ymin:ymax, xmin:xmax]
    in_bounds = (ys >= 0) & (xs >= 0) & (ys < raster.shape[0]) & (xs < raster.shape[1])
    cropped = np.zeros((*ys.shape, 3), np.uint8)
    cropped[in_bounds] = raster[ys[in_bounds], xs[in_bounds]]
    return cropped


def pad(raster):
    return np.pad(raster, ((50, 50), (50, 20), (0, 0)), constant_values=255)


def summary(raster):
    return (
        raster.shape[1],
        raster.shape[0],
        int(compute_ink_mask(raster).sum()),
        hashlib.sha256(raster.tobytes()).hexdigest(),
    )


def find_connected_regions(mask):
    """Return the bounding box of each connected region, using flood fill."""
    unvisited = set(map(tuple, np.argwhere(mask).tolist()))
    boxes = []
    while unvisited:
        region = [unvisited.pop()]
        for y, x in region:
            neighbours = unvisited & {(y - 1, x), (y + 1, x), (y, x - 1), (y, x + 1)}
            unvisited -= neighbours
            region.extend(neighbours)
        ys, xs = zip(*region)
        boxes.append((min(xs), min(ys), max(xs) + 1, max(ys) + 1))
    return boxes


def find_table_boxes(raster):
    large_boxes = [
        box
        for box in find_connected_regions(compute_ink_mask(raster))
        if box[2] - box[0] >= 20 and box[3] - box[1] >= 10
    ]
    return sorted(large_boxes, key=lambda box: (box[1], box[0], box[2], box[3]))


def find_gaps(lines):
    """Return (start, end) for each run of three or more pixel lines that are under 90% ink."""
    runs = itertools.groupby(
        range(len(lines)), key=lambda idx: 10 * lines[idx].sum() >= 9 * len(lines[idx])
    )
    gaps = [list(run) for is_gridline, run in runs if not is_gridline]
    return [(run[0], run[-1] + 1) for run in gaps if len(run) >= 3]


def read_text(mask, font, blacklist="!?|"):
    if mask.shape[0] < 7 or mask.shape[1] < 5:
        return ""
    glyphs = np.pad(
        np.reshape([pixels for _, pixels in font], (-1, 7, 5)) > 0,
        ((0, 0), (1, 1), (1, 1)),
    )
    char_by_glyph = {glyph.tobytes(): char for (char, _), glyph in zip(font, glyphs)}
    padded_mask = np.pad(mask, 1)
    text = ""
    prev_position = None
    for top, left in np.ndindex(mask.shape[0] - 6, mask.shape[1] - 4):
        char = char_by_glyph.get(padded_mask[top : top + 9, left : left + 7].tobytes())
        if char and char not in blacklist:
            text += char if prev_position in (None, (top, left - 6)) else f" {char}"
            prev_position = top, left
    return text


def read_table(mask, font):
    """Return the text of each cell, row by row, from the ink mask of a table's bounding box."""
    columns, width = find_gaps(mask.T), mask.shape[1]
    spans = [
        (0 if idx == 0 else start - 10, width if idx == len(columns) - 1 else end)
        for idx, (start, end) in enumerate(columns)
    ]
    padded_mask = np.pad(mask, ((0, 0), (10, 0)), constant_values=True)
    return [
        [
            read_text(padded_mask[top:bottom, x0 + 10 : x1 + 10], font)
            for x0, x1 in spans
        ]
        for top, bottom in find_gaps(mask)
    ]


def suffix_duplicates(names):
    suffixes = [
        "".join(letters)
        for length in (1, 2, 3)
        for letters in itertools.product(string.ascii_lowercase, repeat=length)
    ]
    return [
        f"{name} {suffixes[names[:idx].count(name)]}" if names.count(name) > 1 else name
        for idx, name in enumerate(names)
    ]


def cleaned(text):
    return "".join(char for char in text if char not in "'\"[]{}|")


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def resize_bilinear(raster, width, height):
    """Resample bilinearly using two dense weight matrices, in double precision."""

    def compute_weights(old_size, new_size):
        scale = old_size / new_size
        distances = np.abs(
            (np.arange(old_size) + 0.5) - (np.arange(new_size)[:, None] + 0.5) * scale
        )
        kernel = np.clip(1 - distances / max(scale, 1), 0, None)
        return kernel / kernel.sum(axis=1, keepdims=True)

    planes = raster.transpose(2, 0, 1).astype(float)
    return (
        compute_weights(raster.shape[0], height)
        @ planes
        @ compute_weights(raster.shape[1], width).T
    )


def tensor(raster, width, height):
    means = np.reshape([0.485, 0.456, 0.406], (3, 1, 1))
    stds = np.reshape([0.229, 0.224, 0.225], (3, 1, 1))
    return (resize_bilinear(raster, width, height) / 255 - means) / stds


def profile_json_lines(lines):
    """Yield (path, type, value count, record count, min integer, max integer) over the JSON objects in ``lines``."""

    def reject_constant(constant):
        raise ValueError(constant)

    def walk(path, value):
        type_names = {
            dict: "object",
            list: "array",
            str: "string",
            bool: "boolean",
            type(None): "null",
            float: "number",
        }
        yield path, type_names.get(type(value)) or (
            "integer" if -(2**63) <= value < 2**63 else "number"
        ), value
        for name, member in value.items() if isinstance(value, dict) else ():
            yield from walk(
                path + "." + "".join("\\" * (char in "\\.[") + char for char in name),
                member,
            )
        for element in value if isinstance(value, list) else ():
            yield from walk(path + "[]", element)

    groups = {}
    for line_number, line in enumerate(lines):
        try:
            record = json.loads(line, parse_constant=reject_constant)
        except ValueError:
            continue
        for path, json_type, value in (
            walk("$", record) if isinstance(record, dict) else ()
        ):
            groups.setdefault((path, json_type), []).append(
                (line_number, value if json_type == "integer" else 0)
            )
    for (path, json_type), occurrences in groups.items():
        line_numbers, integers = zip(*occurrences)
        min_max = (
            (min(integers), max(integers)) if json_type == "integer" else (None, None)
        )
        yield path, json_type, len(occurrences), len(set(line_numbers)), *min_max
