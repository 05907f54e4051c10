"""Build training sequences from raw documents: quality filtering, deduplication, decontamination and packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the Parquet tables
``documents``, ``labels`` and ``benchmark``. All stages except the last preserve the columns of ``docs``,
regardless of their names. Every stage processes texts without truncation and returns no rows for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.llm.decontamination import remove_contaminated_passages
from docintake.llm.jaccard_join import drop_near_duplicates
from docintake.llm.jobs import (
    CLEAN,
    default_encoder,
    labels_to_grades,
    read_corpus_table,
)
from docintake.llm.packing import assemble_sequences, pack_documents
from docintake.llm.quality import grade_documents, train_quality_model
from docintake.session import get_session, new_temp_path, write_and_read


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on ``labels`` classifies as junk or toxic.

    Null text is treated as empty, and duplicate rows get the same grade. If the labels for these
    documents contain fewer than two distinct grades, all documents are kept.
    """
    model = train_quality_model(
        docs, labels_to_grades(read_corpus_table(spark, sf_dir, "labels"))
    )
    # Wrap the row in a struct to avoid name collisions with the columns that grading adds.
    graded_df = grade_documents(
        docs.select("text", F.struct("*").alias("row")), model, CLEAN
    )
    return graded_df.filter("kept").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Texts without words are never treated as duplicates. Rows with a null id are dropped, and among
    rows that share an id, the one whose text sorts last is kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, and remove overlapping passages from the rest.

    Shortened texts are rescanned until no overlap remains, and their ``n_chars`` is updated if that
    column exists. All other rows are unchanged, including null texts and duplicates.
    """
    return remove_contaminated_passages(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, treating null text as empty, and return each chunk with its ids and sequence position."""
    return pack_documents(docs, default_encoder())


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result in the shared directory for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), new_temp_path(spark, name))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(get_session(), args.data_dir)).write.parquet(args.output)


if __name__ == "__main__":
    main()
