"""Operations on bounding boxes: structs with the fields ``xmin``, ``ymin``, ``xmax`` and ``ymax``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docintake.functions.arrays import apply
from docintake.pixels.rasters import Margins

EDGES = ("xmin", "ymin", "xmax", "ymax")


def edges_sql(
    box: str, margins: Margins = Margins(), *, whole_pixels: bool = False
) -> str:
    """Build SQL for the four aliased edges of ``box``, each shifted outwards by the corresponding margin.

    With ``whole_pixels``, edges are rounded half to even but remain doubles, so later sums cannot overflow.
    """
    offsets = (-margins.left, -margins.top, margins.right, margins.bottom)
    shifted_edges = (
        f"{box}.{edge} + {float(offset)}d" for edge, offset in zip(EDGES, offsets)
    )
    round_func = "rint" if whole_pixels else ""
    return ", ".join(
        f"{round_func}({value}) AS {edge}" for value, edge in zip(shifted_edges, EDGES)
    )


def cast_to_ints(*column_names: str) -> list[Column]:
    """Cast rounded pixel columns to int for final output. Values outside the int range become null."""
    return [
        F.col(name).try_cast("int").alias(name.rpartition(".")[2])
        for name in column_names
    ]


def edge_list(box: Column) -> Column:
    """Return the four edges as an array, replacing nulls with NaN."""
    return F.array(*(F.coalesce(box[edge], F.lit(float("nan"))) for edge in EDGES))


def pixel_box(box: Column, margins: Margins = Margins()) -> Column:
    """Expand ``box`` by ``margins``, then round its edges to the nearest pixel."""
    return apply(
        f"box -> if(box.xmin IS NULL, NULL, struct({edges_sql('box', margins, whole_pixels=True)}))",
        box,
    )


def intersection_over_union(box_a: Column, box_b: Column) -> Column:
    """Return the IoU of two boxes, or 0 if they are disjoint, empty or inverted."""
    overlap_width = F.least(box_a.xmax, box_b.xmax) - F.greatest(box_a.xmin, box_b.xmin)
    overlap_height = F.least(box_a.ymax, box_b.ymax) - F.greatest(
        box_a.ymin, box_b.ymin
    )
    intersection = overlap_width.cast("double") * overlap_height
    return F.when(
        (overlap_width > 0) & (overlap_height > 0),
        intersection / (_area(box_a) + _area(box_b) - intersection),
    ).otherwise(0.0)


def _area(box: Column) -> Column:
    return (box.xmax - box.xmin).cast("double") * (box.ymax - box.ymin)


def extract_detections(prediction: Column, threshold: float) -> Column:
    """Extract the detections that score strictly above ``threshold`` from raw detector output, in slot order.

    ``prediction`` has the image's ``width`` and ``height`` and, per slot, ``logits`` whose last class
    means "no object" and ``boxes`` as (centre x, centre y, width, height), normalized to the image size.
    Each detection has ``det_idx``, ``label_id``, ``score`` and an unclipped box in pixel coordinates.
    """
    max_logit_sql = """logits -> transform(cast(logits AS array<array<double>>), slot ->
        struct(slot AS logits, array_max(slice(slot, 1, greatest(size(slot) - 1, 0))) AS best)
    )"""
    # Compute the softmax for the top class only. If the sum overflows, the score is correctly 0.
    score_sql = """slots -> transform(slots, (slot, at) -> struct(
        at AS det_idx,
        int(array_position(slot.logits, slot.best)) - 1 AS label_id,
        try_divide(1, aggregate(slot.logits, 0d, (sum, logit) -> sum + exp(logit - slot.best))) AS score
    ))"""
    filter_and_scale_sql = f"""(slots, image) -> transform(
        filter(slots, slot -> nanvl(slot.score, 0) > {float(threshold)}d AND size(get(image.boxes, slot.det_idx)) = 4),
        slot -> transform(array(cast(image.boxes[slot.det_idx] AS array<double>)), box -> struct(
            slot.det_idx AS det_idx, slot.label_id AS label_id, slot.score AS score,
            (box[0] - box[2] / 2) * image.width AS xmin, (box[1] - box[3] / 2) * image.height AS ymin,
            (box[0] + box[2] / 2) * image.width AS xmax, (box[1] + box[3] / 2) * image.height AS ymax
        ))[0]
    )"""
    return apply(
        filter_and_scale_sql,
        apply(score_sql, apply(max_logit_sql, prediction.logits)),
        prediction,
    )


def label_name(label_id: Column, labels: dict[int, str]) -> Column:
    """Return the class name for ``label_id``, or null if it is not in ``labels``."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values()))), label_id
    )


def has_label_sql(label_id: str, class_name: str, labels: dict[int, str]) -> str:
    """Build a SQL predicate that checks whether the expression ``label_id`` maps to ``class_name``."""
    class_ids = [
        str(class_id) for class_id, label in labels.items() if label == class_name
    ]
    return f"{label_id} IN ({', '.join(class_ids)})" if class_ids else "false"
