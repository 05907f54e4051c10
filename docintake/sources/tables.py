"""Input tables for document intake, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "image_files": """image_id bigint, path string, modification_time timestamp, length bigint, content binary,
        arrived_at timestamp, engagement_id bigint""",
    "page_predictions": """image_id bigint, width int, height int, logits array<array<float>>,
        boxes array<array<float>>, predicted_at timestamp""",
    "structure_boxes": """image_id bigint, table_idx int, det_idx int, label_id int, score double,
        xmin double, ymin double, xmax double, ymax double""",
    "ocr_tokens": """image_id bigint, table_idx int, row_idx int, col_idx int, token_idx int, text string,
        conf int, engagement_id bigint, read_at timestamp""",
    "post_lines": "line_id bigint, feed string, file_name string, received_at timestamp, line string, label int",
    "model_tokens": "token_id bigint, model string, token string, weights array<double>",
    "mail_fetches": """fetch_id bigint, mailbox string, message_uid bigint, folder string, seen boolean,
        fetched_at timestamp, raw binary""",
    "mail_api_responses": "response_id bigint, mailbox string, endpoint string, fetched_at timestamp, body string",
    "ref_country": """id bigint, two_digit_country_code string, three_digit_country_code string, name string,
        first_updated timestamp, last_updated timestamp""",
    "client_address": """row_id bigint, id bigint, address string, state string, city string, country_id bigint,
        first_updated timestamp, last_updated timestamp""",
    "client_entity": """row_id bigint, id bigint, parent_id bigint, entity_name string, legal_name string,
        short_name string, address_id bigint, setup_complete boolean, is_system_client boolean,
        first_updated timestamp, last_updated timestamp""",
    "client_engagement": """row_id bigint, id bigint, name string, client_id bigint, description string,
        doc_class string, first_updated timestamp, last_updated timestamp""",
    "documents": "doc_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, text string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which avoids inferring it from the Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
