"""Queries that run each operator on a full corpus, given a SparkSession and a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listening_enrich.llm import corpus
from listening_enrich.llm.bpe import BpeTokenizer
from listening_enrich.llm.collision_search import approximate_neighbours
from listening_enrich.llm.corpus import read_table
from listening_enrich.llm.html_text import extract_text
from listening_enrich.llm.importance import resample_by_quality
from listening_enrich.llm.language_id import fit_language_model
from listening_enrich.llm.mixing import mix_sources, assign_cyclic_weights
from listening_enrich.llm.near_dedup import find_near_duplicates
from listening_enrich.llm.substring_dedup import remove_repeated_spans
from listening_enrich.llm.url_filter import filter_urls
from listening_enrich.llm.voronoi_join import quantize, top_inner_products
from listening_enrich.llm.words import word_count, word_list
from listening_enrich.storage.scratch import materialize


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample documents, weighted by their similarity to those labelled as high quality."""
    return resample_by_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to its host's propagated trust and distrust."""
    return filter_urls(read_table(spark, data_dir, "pages"), corpus.URL_RULES)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to the source mix, including repeated copies."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    weights = assign_cyclic_weights(doc_sizes, corpus.SOURCE_WEIGHTS)
    mix = mix_sources(
        doc_sizes, weights, budget=corpus.MIX_BUDGET, max_epochs=corpus.MAX_EPOCHS
    )
    return mix.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 other vectors by quantized inner product for every 50th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    quantized = vectors.select("vec_id", quantize("embedding", 256).alias("embedding"))
    return top_inner_products(quantized.filter("vec_id % 50 = 0"), quantized, 5)


def hashed_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10 approximate nearest neighbours for every 100th vector by collision counting."""
    vectors = read_table(spark, data_dir, "embeddings")
    return approximate_neighbours(vectors.filter("vec_id % 100 = 0"), vectors, 10)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans; return each document's word counts and a digest of the words left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_repeated_spans(docs, corpus.MIN_REPEATED_WORDS)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256_digest(word_list("text"), "kept")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out 20% of them from training."""
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "crc32(string(doc_id)) % 5 = 0 AS held_out", "text", "lang"
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return docs.select("doc_id", "held_out", F.inline(F.array(model.predict("text"))))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document; return the token count and digests of the ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = BpeTokenizer.compile(docs, corpus.load_vocabulary())
    return docs.select("doc_id", tokenizer.encode("text").alias("ids")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256_digest(F.col("ids").cast("array<string>"), "ids"),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"), 0.85)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page, preserving block, list and table layout."""
    return extract_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def _sha256_digest(strings: Column, name: str) -> Column:
    return F.sha2(F.array_join(strings, " "), 256).alias(f"{name}_sha256")
