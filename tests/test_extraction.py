"""Tests for table extraction from synthetic pages using stand-in, custom and ONNX models."""

import sys
import types

import numpy as np
import pytest
from tokenizers import Tokenizer, decoders, models

from docintake.models.generative import GenerativeReader
from docintake.models.glyphs import GlyphReader
from docintake.models.interfaces import Prediction
from docintake.models.onnx import OnnxDetector, OnnxEncoderDecoder
from docintake.models.ruled import InkRegionDetector, RuleLineStructureDetector
from docintake.models.tesseract import TesseractReader
from docintake.operators import detections, extraction, images
from docintake.pixels.decoding import Decoder
from docintake.pixels.rasters import Margins
from docintake.plans.pretrained import extract_tables_pretrained
from docintake.settings import DEFAULTS, ExtractionSettings
from tests.support import brute_force, pictures
from tests.support.comparing import assert_rows, collect_rows
from tests.support.onnx_graphs import FLOAT, INT64, make_node, write_model
from tests.support.tables import make_df, make_image_file_row, write_tables

FONT = pictures.make_random_font("abcxyz123[]?")
THIN_PADDING = ExtractionSettings(padding=Margins(9, 0, 3, 1))


def draw_page(*tables):
    page = np.full((150, 220), 255, np.uint8)
    for idx, rows in enumerate(tables):
        pictures.draw_table(page, 7, 5 + 70 * idx, rows, FONT)
    return page


def make_pages_df(spark, *contents):
    return make_df(spark, "image_id bigint, content binary", list(enumerate(contents)))


@pytest.mark.parametrize(
    "settings", [DEFAULTS, THIN_PADDING], ids=["usual padding", "other padding"]
)
def test_extracts_all_tables_and_reports_invalid_pages(spark, settings):
    page = draw_page(
        [["x", "[y]", "x"], ["[1]", "a b", ""], ["2?3", "c", "z"]], [["abc"]]
    )
    pages_df = make_pages_df(
        spark,
        pictures.encode_test_png(page),
        pictures.encode_test_jpeg(page),
        pictures.encode_test_png(draw_page()),
        b"no image",
        None,
    )
    structure_detector = RuleLineStructureDetector(settings.padding)
    tables_df = extraction.extract_tables(
        pages_df, InkRegionDetector(), structure_detector, GlyphReader(FONT), settings
    )

    expected_tables = [
        (0, 3, 2, ["x a", "[y]", "x b"], [["1", "a b", ""], ["2 3", "c", "z"]]),
        (1, 1, 0, ["abc"], []),
    ]
    rows = collect_rows(
        tables_df,
        "image_id",
        "table_idx",
        "n_cols",
        "n_rows",
        "headers",
        "body_rows",
        "error",
    )
    assert [row for row in rows if not row[-1]] == [
        (image_id, *table, None) for image_id in (0, 1) for table in expected_tables
    ]
    assert [(row[0], row[-1]) for row in rows if row[-1]] == [
        (3, "neither JPEG nor PNG"),
        (4, "empty file"),
    ]


def test_custom_models_receive_expected_crops_and_options(spark):
    def detect_tables(rasters):
        return [
            Prediction.from_pixel_boxes(
                *rasters, [(0, 0, 9, 9), (10, 20, 110, 60)], 2, [0.69, 0.71]
            )
        ]

    def detect_structure(rasters):
        [raster] = rasters
        assert raster.shape == (40 + 4 + 100, 100 + 2 + 70, 3)
        boxes = [
            (90, 50, 150, 90),
            (50, 70, 150, 95),
            (50, 50, 150, 70),
            (50, 50, 90, 90),
            (50, 95, 150, 99),
        ]
        return [
            Prediction.from_pixel_boxes(
                raster, boxes, [2, 0, 0, 2, 0], [0.9, 0.9, 0.9, 0.9, 0.59]
            )
        ]

    def read_cells(cells, blacklist):
        return [
            ["", f"{cell.shape[1]}x{cell.shape[0]}", "", blacklist] for cell in cells
        ]

    custom_labels = {
        "table_labels": {2: "form"},
        "structure_labels": {0: "table row", 2: "table column"},
    }
    settings = ExtractionSettings(
        table_growth=Margins(1, 2, 1, 2), blacklist="#", **custom_labels
    )
    pages_df = make_pages_df(spark, pictures.encode_test_png(draw_page()))
    tables_df = extraction.extract_tables(
        pages_df, detect_tables, detect_structure, read_cells, settings
    )
    assert collect_rows(
        tables_df, "table_idx", "table_label", "table_score", "headers", "body_rows"
    ) == [
        (
            0,
            "form",
            pytest.approx(0.71),
            ["40x20  #", "70x20  #"],
            [["40x25  #", "70x25  #"]],
        )
    ]


def test_decodes_each_page_once_and_batches_inference(spark, monkeypatch):
    n_decoded = spark.sparkContext.accumulator(0)

    class CountingDecoder(Decoder):
        def __call__(self, content):
            n_decoded.add(1)
            return super().__call__(content)

    def require_batches_of_three(model):
        return lambda rasters: model(rasters) if len(rasters) == 3 else None

    monkeypatch.setattr(extraction, "Decoder", CountingDecoder)
    pages_df = make_pages_df(
        spark, *[pictures.encode_test_png(draw_page([["a"], ["b"]], [["c"]]))] * 6
    ).coalesce(1)
    detectors = map(
        require_batches_of_three,
        (InkRegionDetector(), RuleLineStructureDetector(DEFAULTS.padding)),
    )
    tables_df = extraction.extract_tables(
        pages_df, *detectors, GlyphReader(FONT), ExtractionSettings(batch_size=3)
    )
    assert collect_rows(tables_df, "headers") == [(["a"],)] * 6 + [(["c"],)] * 6
    assert n_decoded.value == 6


def test_spark_detection_decoding_matches_in_memory_decoding(spark):
    rng = np.random.default_rng(3)
    logits = (rng.normal(size=(40, 3)) * 3).astype(np.float32)
    boxes = rng.random((40, 4), np.float32)
    decoded_df = detections.decode_detections(
        make_df(
            spark, "page_predictions", [(0, 640, 479, logits.tolist(), boxes.tolist())]
        )
    )
    local_detections = Prediction.of(logits, boxes).above(
        DEFAULTS.table_threshold, 640, 479
    )
    expected = [
        (idx, DEFAULTS.table_labels[label_id], *rest)
        for idx, (label_id, *rest) in enumerate(local_detections)
    ]
    assert_rows(decoded_df.drop("image_id", "det_idx"), expected, 1e-12)


def test_invalid_boxes_yield_black_empty_or_null_crops_without_dropping_rows(spark):
    page = np.full((4, 6, 3), 200, np.uint8)
    boxes = [
        (0.5, 1.5, 2.5, 3.5),
        (-2.0, -1.0, 9.0, 2.0),
        (5.0, 0.0, 1.0, 3.0),
        (0.0, 0.0, 1e300, 1e300),
    ]
    schema = "image_id bigint, table_idx int, xmin double, ymin double, xmax double, ymax double"
    tables_df = make_df(
        spark, schema, [(0, idx, *box) for idx, box in enumerate(boxes)]
    )
    crops_df = extraction.crop_tables(
        extraction.add_table_crops(
            tables_df, make_pages_df(spark, pictures.encode_test_png(page))
        )
    )
    expected = [
        brute_force.pad(brute_force.crop(page, box)).tobytes() for box in boxes[:3]
    ]
    assert collect_rows(crops_df, "table_idx", "rgb") == list(
        enumerate([*expected, None])
    )


def test_prepared_tensors_are_channel_first_at_requested_size(spark):
    raster = np.random.default_rng(0).integers(0, 256, (30, 50, 3))
    prepared = images.prepare_images(
        make_pages_df(spark, pictures.encode_test_png(raster)), images.STRUCTURE_SIZE
    ).collect()[0]
    tensor = np.frombuffer(prepared.tensor, "<f4").reshape(
        3, prepared.out_height, prepared.out_width
    )
    assert np.allclose(tensor, brute_force.tensor(raster, 1000, 600), atol=1e-5)


def write_colour_detector(path, n_classes, **extra_inputs):
    """Write an ONNX model that predicts one centred box whose class 0 logit is the mean red value."""
    weights = np.zeros((3, n_classes + 1))
    weights[0, 0] = 1
    nodes = [
        make_node("GlobalAveragePool", ["pixel_values"], "means"),
        make_node("Reshape", ["means", "one_slot"], "slot"),
        make_node("MatMul", ["slot", "weights"], "logits"),
        make_node("MatMul", ["slot", "zeros"], "origin"),
        make_node("Add", ["origin", "middle"], "pred_boxes"),
    ]
    constants = {
        "one_slot": [0, 1, 3],
        "weights": weights,
        "zeros": np.zeros((3, 4)),
        "middle": [[[0.5, 0.5, 0.5, 0.25]]],
    }
    return write_model(
        path,
        nodes,
        {"pixel_values": FLOAT, **extra_inputs},
        ["logits", "pred_boxes"],
        **constants,
    )


def test_onnx_detector_normalises_pixels_and_scales_boxes_to_page(spark, tmp_path):
    white_png, black_png = (
        pictures.encode_test_png(np.full((20, 40), level)) for level in (255, 0)
    )
    detector = OnnxDetector(
        write_colour_detector(tmp_path / "detection.onnx", 2), images.DETECTION_SIZE
    )
    detections_df = extraction.detect_tables(
        make_pages_df(spark, white_png, black_png), detector
    ).drop("table_score", "format", "crop")
    assert_rows(detections_df, [(0, 0, "table", 10.0, 7.5, 30.0, 12.5, None)])

    write_colour_detector(tmp_path / "structure.onnx", 6)
    data_dir = write_tables(
        tmp_path,
        image_files=[
            make_image_file_row(1, "scans/a", white_png),
            make_image_file_row(2, "scans/b", black_png),
        ],
    )
    assert collect_rows(
        extract_tables_pretrained(spark, data_dir, str(tmp_path)), "image_id", "n_cols"
    ) == [(1, 0)]


def test_onnx_detector_mixed_size_batch_matches_single_image_inference(tmp_path):
    detector = OnnxDetector(
        write_colour_detector(tmp_path / "masked.onnx", 2, pixel_mask=INT64), 40
    )
    batch = [
        np.full((height, 40, 3), 6 * height, np.uint8) for height in (9, 33, 12, 40)
    ]
    for raster, batched_prediction in zip(batch, detector(batch), strict=True):
        assert np.allclose(batched_prediction.logits, detector([raster])[0].logits)


def test_onnx_encoder_decoder_stops_at_eos_token_and_respects_blacklist(tmp_path):
    vocabulary = {"a": 0, "b": 1, "</s>": 2, "?": 3, "c": 4}
    tokenizer = Tokenizer(models.WordLevel(vocabulary))
    tokenizer.decoder = decoders.Fuse()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    # White cells start with "a" and black ones with "b"; "a" is followed by "?", or "c" if "?" is blacklisted.
    transition_logits = np.zeros((5, 5))
    (
        transition_logits[2, :2],
        transition_logits[0, 3:],
        transition_logits[[1, 3, 4], 2],
    ) = (5, (9, 8), 9)
    pooling = make_node("GlobalAveragePool", ["pixel_values"], "means")
    encoder = [pooling, make_node("Reshape", ["means", "row"], "last_hidden_state")]
    write_model(
        tmp_path / "encoder_model.onnx",
        encoder,
        {"pixel_values": FLOAT},
        ["last_hidden_state"],
        row=[0, 1, 3],
    )
    decoder = [
        make_node("Gather", ["follows", "input_ids"], "by_text"),
        make_node("MatMul", ["encoder_hidden_states", "shade"], "by_pixels"),
        make_node("Add", ["by_text", "by_pixels"], "logits"),
    ]
    inputs = {"input_ids": INT64, "encoder_hidden_states": FLOAT}
    brightness_weights = [[0.5, 0, 0, 0, 0]] * 3
    write_model(
        tmp_path / "decoder_model.onnx",
        decoder,
        inputs,
        ["logits"],
        follows=transition_logits,
        shade=brightness_weights,
    )

    cells = [np.full((5, 9, 3), level, np.uint8) for level in (255, 0, 255)]
    reader = GenerativeReader(OnnxEncoderDecoder(str(tmp_path), size=8), batch_size=2)
    assert reader(cells, "") == [["a?"], ["b"], ["a?"]]
    assert reader(cells, "?") == [["ac"], ["b"], ["ac"]]


def test_tesseract_receives_blacklist_and_page_segmentation_mode(monkeypatch):
    # Replace pytesseract with a fake module that echoes its options.
    def image_to_data(cell, lang, config, output_type):
        return {"text": ["", lang, config]}

    fake_pytesseract = types.SimpleNamespace(
        image_to_data=image_to_data, Output=types.SimpleNamespace(DICT="dict")
    )
    monkeypatch.setitem(sys.modules, "pytesseract", fake_pytesseract)
    words = TesseractReader()([np.zeros((1, 1, 3), np.uint8)], "!|")
    assert words == [["", "eng", "--psm 6 -c 'tessedit_char_blacklist=!|'"]]
