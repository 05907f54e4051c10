"""Models that the jobs call inside their tasks.

``interfaces`` says what a job expects of a model. ``onnx`` and ``tesseract`` adapt pretrained models.
``ruled``, ``glyphs`` and ``wordpiece`` hold small deterministic models that need no downloads.
"""
