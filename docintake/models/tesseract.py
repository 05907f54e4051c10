"""An adapter for the Tesseract OCR engine. Workers need the ``tesseract`` binary and the ``pytesseract`` package."""

from __future__ import annotations

import shlex
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Spurious characters that Tesseract produces from table lines and scan noise.
TESSERACT_BLACKLIST = "œ˜â€œï¬â™Ã©œ¢!|”?«“¥"
_PSM_SINGLE_BLOCK = 6


@dataclass(frozen=True)
class TesseractReader:
    """Runs OCR on each cell as a single block of text in ``language``."""

    language: str = "eng"
    page_mode: int = _PSM_SINGLE_BLOCK

    def __call__(self, cells: Sequence[np.ndarray], blacklist: str) -> list[list[str]]:
        try:
            import pytesseract
        except ImportError as error:
            raise ImportError(
                "TesseractReader needs pytesseract and the tesseract program on every worker."
            ) from error

        options = shlex.join(
            ["--psm", str(self.page_mode), "-c", f"tessedit_char_blacklist={blacklist}"]
        )
        ocr_kwargs = {
            "lang": self.language,
            "config": options,
            "output_type": pytesseract.Output.DICT,
        }
        return [
            [
                str(word)
                for word in pytesseract.image_to_data(cell, **ocr_kwargs)["text"]
            ]
            for cell in cells
        ]
