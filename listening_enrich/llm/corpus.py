"""Corpus table loading and the curation settings shared by the queries and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from listening_enrich.llm.bpe_vocabulary import Vocabulary
from listening_enrich.llm.url_filter import ALLOW, BLOCK
from listening_enrich.session import tune_session

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

# Data mixing settings: weights assigned to sources round-robin, the size of the mix relative to the
# corpus, and the maximum number of times a document is sampled.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

# Minimum length, in words, for a passage to count as a duplicate.
MIN_REPEATED_WORDS = 13

TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` (documents, labels, pages or embeddings) from `data_dir`."""
    return tune_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the tokenizer vocabulary from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise FileNotFoundError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return Vocabulary(os.path.join(tokenizer_dir, TOKENIZER_FILE))
