"""Corpus pipeline from raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus
tables. Every stage except the last preserves its input columns, whatever their names.

Every stage processes full texts of any length, accepts nulls in any column, and returns an empty
result for empty input. Ties between duplicate documents are broken by the smallest doc_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listening_enrich.llm import corpus
from listening_enrich.llm.bpe import BpeTokenizer
from listening_enrich.llm.importance import resample_by_quality
from listening_enrich.llm.mixing import mix_sources, assign_cyclic_weights
from listening_enrich.llm.near_dedup import drop_near_duplicates
from listening_enrich.llm.substring_dedup import remove_repeated_spans
from listening_enrich.llm.words import word_count
from listening_enrich.operators.joins import broadcast_if_small, join_on
from listening_enrich.session import tune_session
from listening_enrich.storage.paths import StoragePath, literal_path
from listening_enrich.storage.scratch import folder_or_scratch, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents selected by importance resampling.

    Documents with no words are dropped. Duplicate rows are kept or dropped together, and a null
    doc_id is treated like any other.
    """
    selection = resample_by_quality(docs, corpus.read_table(spark, sf_dir, "labels"))
    join_keys = ["doc_id", "text_hash"]
    rejected = broadcast_if_small(
        selection.filter("NOT selected").select(*join_keys), join_keys
    )
    rows = docs.selectExpr("doc_id", "xxhash64(text) AS text_hash", "struct(*) AS doc")
    return join_on(rows, rejected, join_keys, "anti").select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster and one row per doc_id.

    Documents with no words or a null doc_id are not clustered and are kept.
    """
    tune_session(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that appear in an earlier document, dropping documents that lose every word.

    Duplicate rows have the same spans removed. Rows with a null doc_id or text are unchanged.
    """
    tune_session(spark)
    rows = docs.selectExpr("doc_id", "text", "struct(*) AS doc")
    cleaned = remove_repeated_spans(rows, corpus.MIN_REPEATED_WORDS)
    doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars", F.expr("IF(n_removed > 0, length(text), doc.n_chars)")
        )
    retained = cleaned.filter("n_removed = 0 OR n_removed < n_words")
    return retained.select(doc.alias("doc")).select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, returning one row per sampled copy.

    Documents with no words are excluded. A null source is treated as its own source, and duplicate
    rows are counted separately.
    """
    tune_session(spark)
    rows = docs.selectExpr(
        "doc_id", "source", "xxhash64(text) AS text_hash", "struct(*) AS doc"
    )
    mixed = mix_sources(
        rows.withColumn("size", word_count("doc.text")),
        assign_cyclic_weights(docs, corpus.SOURCE_WEIGHTS),
        budget=corpus.MIX_BUDGET,
        max_epochs=corpus.MAX_EPOCHS,
        identity=["doc_id", "text_hash"],
    )
    sampled = mixed.selectExpr("doc", "explode(array_repeat(true, int(copies)))")
    return sampled.select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode every row, including duplicates, into doc_id, source, n_tokens and ids.

    A null text yields no tokens.
    """
    tune_session(spark)
    tokenizer = BpeTokenizer.compile(docs, corpus.load_vocabulary())
    encoded = docs.select("doc_id", "source", tokenizer.encode("text").alias("ids"))
    return encoded.selectExpr(
        "doc_id", "source", "bigint(size(ids)) AS n_tokens", "ids"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", drop_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, save_to: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output as Parquet.

    If `save_to` is set, outputs are persisted there under their stage names. Each is staged and
    renamed only once complete. Stages with existing output are skipped, so a run can be resumed.
    """
    docs = corpus.read_table(spark, sf_dir, "documents")
    output_dir = StoragePath(spark, folder_or_scratch(spark, save_to, "pipeline"))
    for name, stage in STAGES:
        if not (output_dir / name).exists():
            with scratch_scope(spark), output_dir.new_subfolder(
                "writing"
            ) as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(str(staging_dir / name))
                (staging_dir / name).rename(output_dir / name)
        docs = spark.read.parquet(literal_path(output_dir / name))
    return docs
