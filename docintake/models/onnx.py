"""Adapters for pretrained models exported to ONNX.

An adapter holds only paths on shared storage. Each worker loads the weights on first use, onto the
GPU that Spark assigned to its task (``spark.task.resource.gpu.amount``) or the CPU if there is none.
Input and output names follow the standard Hugging Face exports.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
from pyspark import TaskContext
from tokenizers import Tokenizer

from docintake.models.interfaces import Prediction
from docintake.pixels import rasters
from docintake.sources.loose_files import read_bytes


class OnnxGraph:
    """Runs inference on one ONNX file, ignoring any inputs the graph does not declare."""

    def __init__(self, path: str) -> None:
        self._path = path
        self._sessions = {}

    def __call__(
        self, output_names: Sequence[str], **inputs: np.ndarray
    ) -> list[np.ndarray]:
        session = self._session()
        return session.run(
            list(output_names),
            {spec.name: inputs[spec.name] for spec in session.get_inputs()},
        )

    def takes(self, name: str) -> bool:
        """Return whether the graph declares an input with this name."""
        return any(spec.name == name for spec in self._session().get_inputs())

    def _session(self):
        import onnxruntime

        task = TaskContext.get()
        gpus = task.resources().get("gpu") if task else None
        device = int(gpus.addresses[0]) if gpus else None
        if device not in self._sessions:
            options = onnxruntime.SessionOptions()
            options.intra_op_num_threads = task.cpus() if task else 1
            gpu_providers = (
                []
                if device is None
                else [("CUDAExecutionProvider", {"device_id": device})]
            )
            providers = [*gpu_providers, "CPUExecutionProvider"]
            self._sessions[device] = onnxruntime.InferenceSession(
                read_bytes(self._path), options, providers
            )
        return self._sessions[device]


class OnnxClassifier:
    """A binary sequence classifier where class 0 is negative and class 1 is positive."""

    def __init__(self, path: str) -> None:
        self._graph = OnnxGraph(path)

    def __call__(self, input_ids: np.ndarray, attention_mask: np.ndarray) -> np.ndarray:
        type_ids = np.zeros_like(input_ids)
        return self._graph(
            ["logits"],
            input_ids=input_ids,
            attention_mask=attention_mask,
            token_type_ids=type_ids,
        )[0]


class OnnxDetector:
    """A DETR-style detector that resizes images so their longer side is ``size`` pixels.

    Images are batched by shape. If the model accepts a ``pixel_mask``, each image is first padded to one of
    a few bucket shapes. The bucket depends only on the image's size, so other images never affect its result.
    """

    def __init__(self, path: str, size: int) -> None:
        self._graph, self._size = OnnxGraph(path), size

    def __call__(self, images: Sequence[np.ndarray]) -> list[Prediction]:
        pad_multiple = -(-self._size // 2) if self._graph.takes("pixel_mask") else 1
        sizes = [
            rasters.compute_scaled_size(image.shape[1], image.shape[0], self._size)
            for image in images
        ]
        shapes = [
            (height + -height % pad_multiple, width + -width % pad_multiple)
            for width, height in sizes
        ]
        predictions = {}
        for shape in set(shapes):
            indices = [
                image_idx
                for image_idx, image_shape in enumerate(shapes)
                if image_shape == shape
            ]
            pixels = np.zeros((len(indices), 3, *shape), np.float32)
            mask = np.zeros((len(indices), *shape), np.int64)
            for batch_idx, image_idx in enumerate(indices):
                width, height = sizes[image_idx]
                pixels[batch_idx, :, :height, :width] = rasters.to_tensor(
                    images[image_idx], width, height
                )
                mask[batch_idx, :height, :width] = 1
            outputs = self._graph(
                ["logits", "pred_boxes"], pixel_values=pixels, pixel_mask=mask
            )
            predictions.update(zip(indices, map(Prediction, *outputs)))
        return [predictions[image_idx] for image_idx in range(len(images))]


class OnnxEncoderDecoder:
    """An image-to-text model in a ``folder`` with ``encoder_model.onnx``, ``decoder_model.onnx`` and its tokenizer.

    Cells are stretched to a square of ``size`` pixels and scaled to the range -1 to 1.
    """

    def __init__(
        self,
        folder: str,
        start_id: int = 2,
        end_id: int = 2,
        size: int = 384,
        max_tokens: int = 512,
    ) -> None:
        self._folder, self._size = folder, size
        self._encoder = OnnxGraph(f"{folder}/encoder_model.onnx")
        self._decoder = OnnxGraph(f"{folder}/decoder_model.onnx")
        self.start_id = start_id
        self.end_id = end_id
        self.max_tokens = max_tokens

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_buffer(read_bytes(f"{self._folder}/tokenizer.json"))

    def encode(self, cells: Sequence[np.ndarray]) -> np.ndarray:
        mean_std = (0.5, 0.5, 0.5)
        pixels = np.stack(
            [
                rasters.to_tensor(cell, self._size, self._size, mean_std, mean_std)
                for cell in cells
            ]
        )
        return self._encoder(["last_hidden_state"], pixel_values=pixels)[0]

    def next_logits(
        self, encoder_states: np.ndarray, decoder_ids: np.ndarray
    ) -> np.ndarray:
        return self._decoder(
            ["logits"], input_ids=decoder_ids, encoder_hidden_states=encoder_states
        )[0][:, -1]

    def text(self, ids: Sequence[int]) -> str:
        return self._tokenizer.decode(ids, skip_special_tokens=True)
