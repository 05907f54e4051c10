"""Synthetic texts and reference implementations shared by the corpus tests."""

import random
import string
from functools import cache

import numpy as np
from hypothesis import settings
from tokenizers import Tokenizer

from docintake.llm.tokenizing import default_tokenizer_path
from tests.support.tables import make_df

quick_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    'É İ ß e\u0301 漢字 🙂\u00a0x\0y "quoted" it\'s 12,5.',
    "a <|endoftext|> b",
    "z" * 9000,
]


def ascii_lower(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def generate_text(seed, n_words):
    """Return a list of random words that is deterministic for a given ``seed``."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 7)))
        for _ in range(n_words)
    ]


def make_docs_df(spark, texts):
    return make_df(spark, "doc_id bigint, text string", list(enumerate(texts)))


def with_clashing_columns(docs, *col_names):
    """Return ``docs`` with a dummy column for each of ``col_names``, plus one whose name needs quoting."""
    return docs.selectExpr(
        "*", *(f"'other' AS `{col_name}`" for col_name in (*col_names, "a.b c"))
    )


@cache
def _tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


def token_ids(text):
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, 1]


def unpack_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def components(node_ids, edges):
    """Map each node ID to the smallest ID in its connected component."""
    labels = {node_id: node_id for node_id in node_ids}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
