"""Cell OCR using an encoder-decoder model that generates one string per cell."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from docintake.models.interfaces import EncoderDecoder


class GenerativeReader:
    """Greedily decode ``batch_size`` cells at a time, dropping each sequence from its batch as soon as it finishes."""

    def __init__(self, model: EncoderDecoder, batch_size: int = 32) -> None:
        self._model, self._batch_size = model, batch_size
        self._banned_ids: dict[str, np.ndarray] = {}

    def __call__(self, cells: Sequence[np.ndarray], blacklist: str) -> list[list[str]]:
        batches = (
            cells[start : start + self._batch_size]
            for start in range(0, len(cells), self._batch_size)
        )
        return [
            [text] for batch in batches for text in self._generate(batch, blacklist)
        ]

    def _generate(self, cells: Sequence[np.ndarray], blacklist: str) -> list[str]:
        model, texts = self._model, [""] * len(cells)
        encoder_states = model.encode(cells)
        active_indices = np.arange(len(cells))
        decoder_ids = np.full((len(cells), 1), model.start_id, np.int64)
        while len(active_indices):
            logits = model.next_logits(encoder_states, decoder_ids)
            next_ids = np.where(
                self._banned(blacklist, logits.shape[1]), -np.inf, logits
            ).argmax(axis=1)
            is_finished = (next_ids == model.end_id) | (
                decoder_ids.shape[1] == model.max_tokens
            )
            if is_finished.any():
                for cell_index, token_ids in zip(
                    active_indices[is_finished].tolist(),
                    decoder_ids[is_finished, 1:].tolist(),
                ):
                    texts[cell_index] = model.text(token_ids)
                encoder_states = encoder_states[~is_finished]
                active_indices = active_indices[~is_finished]
            decoder_ids = np.column_stack([decoder_ids, next_ids])[~is_finished]
        return texts

    def _banned(self, blacklist: str, vocab_size: int) -> np.ndarray:
        if blacklist not in self._banned_ids:
            tokens = (self._model.text([token_id]) for token_id in range(vocab_size))
            self._banned_ids[blacklist] = np.array(
                [not set(token).isdisjoint(blacklist) for token in tokens]
            )
        return self._banned_ids[blacklist]
