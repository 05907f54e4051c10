"""Protocols for the models used by the jobs.

A model is any picklable object that implements the relevant protocol. Models are broadcast, so each Python
worker reuses one copy across tasks. Store only the path to large weights and load them lazily.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple, Protocol

import numpy as np

_SATURATED_LOGIT = 30.0


class Prediction(NamedTuple):
    """Raw detector output for one image, in the layout of DETR-style networks."""

    logits: np.ndarray
    """Shape (queries, classes + 1); the last class means "no object"."""
    boxes: np.ndarray
    """Shape (queries, 4): centre x, centre y, width and height, normalized by the image size."""

    @classmethod
    def of(cls, logits: Sequence, boxes: Sequence) -> Prediction:
        """Build a double-precision prediction from model output, dropping queries with non-finite boxes."""
        boxes = np.asarray(boxes, float).reshape(-1, 4)
        is_finite = np.isfinite(boxes).all(axis=1)
        return cls(np.asarray(logits, float)[is_finite], boxes[is_finite])

    def above(self, threshold: float, width: int, height: int) -> list[tuple]:
        """Return (label id, score, xmin, ymin, xmax, ymax) for each query whose top class scores above ``threshold``.

        Equivalent to :func:`docintake.functions.boxes.extract_detections`, for stages that still need the page image.
        """
        if not len(self.boxes):
            return []
        class_logits = self.logits[:, :-1]
        centres = self.boxes[:, :2]
        sizes = self.boxes[:, 2:]
        with np.errstate(over="ignore", invalid="ignore"):
            scores = 1 / np.exp(
                self.logits - class_logits.max(axis=1, keepdims=True)
            ).sum(axis=1)
        corners = np.hstack([centres - sizes / 2, centres + sizes / 2]) * (
            width,
            height,
            width,
            height,
        )
        detections = zip(
            class_logits.argmax(axis=1).tolist(), scores.tolist(), *corners.T.tolist()
        )
        return [detection for detection in detections if detection[1] > threshold]

    @classmethod
    def from_pixel_boxes(
        cls,
        raster: np.ndarray,
        boxes: Sequence[Sequence[float]],
        label_ids: Sequence[int] | int = 0,
        scores: Sequence[float] | None = None,
    ) -> Prediction:
        """Build a prediction from (xmin, ymin, xmax, ymax) pixel boxes; ``scores`` defaults to full confidence."""
        corners = np.asarray(boxes, float).reshape(-1, 2, 2) / raster.shape[1::-1]
        logits = np.full(
            (len(corners), np.max(label_ids, initial=0).astype(int) + 2),
            -2 * _SATURATED_LOGIT,
        )
        logits[:, -1] = 0
        with np.errstate(divide="ignore"):
            log_odds = (
                _SATURATED_LOGIT
                if scores is None
                else np.log(scores) - np.log1p(-np.asarray(scores))
            )
        logits[np.arange(len(corners)), np.asarray(label_ids, int)] = np.clip(
            log_odds, -_SATURATED_LOGIT, _SATURATED_LOGIT
        )
        return cls(
            logits, np.hstack([corners.mean(axis=1), corners[:, 1] - corners[:, 0]])
        )


class Detector(Protocol):
    """A model that detects tables on a page, or rows and columns in a padded table."""

    def __call__(self, rasters: Sequence[np.ndarray]) -> Sequence[Prediction]:
        """Return one prediction per RGB raster of shape (height, width, 3). Raster sizes may differ."""


class CellReader(Protocol):
    """An OCR engine."""

    def __call__(
        self, cells: Sequence[np.ndarray], blacklist: str
    ) -> Sequence[Sequence[str]]:
        """Recognize the tokens in each of a table's non-empty cell rasters, excluding characters in ``blacklist``."""


class EncoderDecoder(Protocol):
    """An image-to-text model, which :class:`docintake.models.generative.GenerativeReader` wraps as a cell reader."""

    start_id: int
    end_id: int
    max_tokens: int | None
    """The decoder's maximum sequence length, or None if unlimited."""

    def encode(self, cells: Sequence[np.ndarray]) -> np.ndarray:
        """Return the encoder states, one entry per cell along the first axis."""

    def next_logits(
        self, encoder_states: np.ndarray, decoder_ids: np.ndarray
    ) -> np.ndarray:
        """Return each cell's next-token logits, given the ``decoder_ids`` generated so far."""

    def text(self, token_ids: Sequence[int]) -> str:
        """Decode ``token_ids`` to text, skipping special tokens."""


class Tokenizer(Protocol):
    """A tokenizer that encodes texts as input ids for a classifier."""

    pad_id: int

    def __call__(
        self, texts: Sequence[str], max_tokens: int
    ) -> tuple[Sequence[Sequence[int]], Sequence[bool]]:
        """Return each text's leading ids, up to ``max_tokens`` including special tokens, and a truncation flag."""


class Classifier(Protocol):
    """A binary text classifier."""

    def __call__(self, input_ids: np.ndarray, attention_mask: np.ndarray) -> np.ndarray:
        """Return the (negative, positive) logits for each row of a padded batch."""
