"""Table extraction settings, shared by the steps that process images and those that process stored bounding boxes."""

from __future__ import annotations

from dataclasses import dataclass, field

from docintake.pixels.rasters import Margins

# Class names of the standard table detection and structure recognition models, keyed by label ID.
TABLE_LABELS = {0: "table", 1: "table rotated"}
STRUCTURE_LABELS = {
    0: "table",
    1: "table column",
    2: "table row",
    3: "table column header",
    4: "table projected row header",
    5: "table spanning cell",
}


@dataclass(frozen=True)
class ExtractionSettings:
    """Table extraction parameters. Thresholds are exclusive: a box must score strictly above them."""

    table_threshold: float = 0.7
    structure_threshold: float = 0.6
    table_growth: Margins = Margins()
    """Margins added to each detected table, for detectors whose bounding boxes clip the outer lines."""
    band_growth: Margins = Margins()
    """Margins added to each row and column, usually only at the top and bottom."""
    padding: Margins = Margins(left=50, top=50, right=20, bottom=50)
    """White padding around a table. Without it, structure models miss the table's edges."""
    blacklist: str = "!?|"
    """Characters excluded from OCR recognition."""
    black_margin: int | None = None
    """If set, the maximum black fill kept where a cell extends past its table. This bounds memory use for
    stored boxes of any size, but changes the image seen by an OCR engine that resizes its input."""
    drop_doubled_bands: bool = False
    promote_short_headers: bool = False
    table_labels: dict[int, str] = field(default_factory=TABLE_LABELS.copy)
    structure_labels: dict[int, str] = field(default_factory=STRUCTURE_LABELS.copy)
    """Each model's mapping of label ID to class name. Rows and columns are identified by class name."""
    batch_size: int = 8
    """Number of pages or tables passed to a detection model per call."""


DEFAULTS = ExtractionSettings()
