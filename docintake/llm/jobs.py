"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and reads full Parquet tables from that directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.llm.bpe import ByteLevelBpe, encode_and_decode
from docintake.llm.chat import ChatTemplate
from docintake.llm.decontamination import decontaminate
from docintake.llm.embedding_dedup import group_similar_embeddings
from docintake.llm.fill_in_middle import fill_in_middle, restore_texts
from docintake.llm.importance import resample
from docintake.llm.jaccard_join import group_by_jaccard
from docintake.llm.licenses import scan_licenses
from docintake.llm.packing import pack_documents
from docintake.llm.quality import grade_documents, train_quality_model
from docintake.llm.sharding import shuffle_into_shards
from docintake.llm.token_store import TokenStore
from docintake.llm.tokenizing import DocumentEncoder, default_tokenizer_path
from docintake.session import new_temp_path
from docintake.sources.tables import table_path

END_ID = 1
N_SHARDS = 16
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
# Ordered from worst to best: toxic text is worse to train on than low-quality text.
TOXIC, JUNK, CLEAN = range(3)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` with all its stored columns."""
    return spark.read.parquet(table_path(data_dir, name))


def default_encoder() -> DocumentEncoder:
    """Return an encoder that uses the default tokenizer and appends ``END_ID`` to each document."""
    return DocumentEncoder(default_tokenizer_path(), END_ID)


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map the ``quality`` and ``toxic`` flags to an ordinal ``grade``, or null if they are inconclusive."""
    is_non_toxic = F.col("toxic") == 0
    grade = F.when(F.col("toxic") == 1, TOXIC).when(
        is_non_toxic & (F.col("quality") == 0), JUNK
    )
    return labels.select(
        "doc_id",
        grade.when(is_non_toxic & (F.col("quality") == 1), CLEAN).alias("grade"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping ``benchmark`` passages and a digest of the matched item ids."""
    return decontaminate(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license sentences, detected licenses and restrictiveness category."""
    return scan_licenses(_read_documents(spark, data_dir)).drop("text")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's near-duplicates with the same label and flag the one to keep."""
    return group_similar_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``labels`` and predict each document's expected grade and probability of being clean."""
    docs = _read_documents(spark, data_dir)
    model = train_quality_model(
        docs, labels_to_grades(read_corpus_table(spark, data_dir, "labels"))
    )
    return grade_documents(docs, model, CLEAN).drop("text")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.8."""
    return group_by_jaccard(_read_documents(spark, data_dir))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a new token store, then read back each document's offset and checksum."""
    store = TokenStore(spark, new_temp_path(spark, "tokens")).write(
        _read_documents(spark, data_dir), default_encoder()
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shuffled shards with equal row counts, then read back each document's shard and slot.

    Assignments depend only on the set of ids, not on the table's physical layout. ``size`` includes one
    end-of-document byte. Adding a shard moves most rows under this strategy, so ``grown_shard`` is null.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    content = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(
        docs, new_temp_path(spark, "shards"), N_SHARDS, order=["doc_id"]
    ).select(
        "doc_id",
        (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return the position of each document chunk."""
    return pack_documents(_read_documents(spark, data_dir), default_encoder()).drop(
        "ids"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    tokenizer = ByteLevelBpe(default_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    return encode_and_decode(_read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the transformed and restored text."""
    return restore_texts(fill_in_middle(_read_documents(spark, data_dir))).select(
        "doc_id",
        F.col("n_tokens").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against ``benchmark``, and its rank if it is in the 10% sample."""
    return resample(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def chat_digests(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted ``chats`` into per-conversation counts and digests for validation against the source.

    Single-part conversations are hashed before the shuffle. SHA-256 digests cannot be merged, so
    multi-part conversations are parsed part by part and reassembled only for hashing.
    """
    formatted = F.col("formatted")
    newline = F.lit("\n")
    is_single_part = F.col("n_parts") == 1
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    parsed = chats.withColumn("turns", template.parse(formatted)).withColumns(
        {
            "spelled": F.array_join(serialized_turns, ""),
            "loss": template.masked_text(formatted, F.col("loss_spans")),
        }
    )

    def aggregate_digest(text_col: str) -> Column:
        hash_or_text = (
            F.when(is_single_part, F.sha2(text_col, 256))
            .otherwise(F.col(text_col))
            .alias("share")
        )
        sorted_parts = F.sort_array(
            F.collect_list(F.struct(F.isnull("part"), "part", "piece", hash_or_text))
        )
        joined = F.array_join(sorted_parts.share, "")
        return F.when(is_single_part, joined).otherwise(F.sha2(joined, 256))

    totals = parsed.groupBy("conv_id", "n_parts").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        aggregate_digest("spelled").alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        aggregate_digest("loss").alias("loss_sha256"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
        F.bool_and("round_trip").alias("round_trip"),
    )
    return totals.drop("n_parts")
