"""BPE encoding and decoding with a memory-mapped lexicon of the corpus's frequent words.

A few frequent words make up most of a corpus. Their token ids are precomputed and compiled into a
finite-state transducer, which every executor memory-maps. Other words are encoded on the fly. The
lexicon is only an optimization and never changes the token ids.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listening_enrich.llm.arrays import (
    from_list_array,
    concat_lists,
    merge_by_mask,
    to_list_array,
)
from listening_enrich.llm.bpe_vocabulary import Vocabulary
from listening_enrich.llm.frames import kth_largest, uniform
from listening_enrich.llm.transducer import Transducer
from listening_enrich.llm.words import text_slices
from listening_enrich.storage.paths import StoragePath
from listening_enrich.storage.scratch import materialize, get_checkpoint_folder

# Longer whitespace-delimited tokens are excluded from the lexicon to bound its size.
MAX_LEXICON_WORD_BYTES = 64

# Text is processed in slices of this size. Duplicate words in a slice are counted, split and
# looked up together.
_SLICE_BYTES = 4 * 1024 * 1024
_LISTS_PER_BATCH = 256


@dataclass(frozen=True)
class BpeTokenizer:
    """Column functions for BPE encoding and decoding that match the ``tokenizers`` library."""

    vocabulary: Vocabulary
    lexicon_name: str

    @classmethod
    def compile(
        cls,
        docs: DataFrame,
        vocabulary: Vocabulary,
        *,
        lexicon_path: str | None = None,
        frequent_words: int = 200_000,
    ) -> BpeTokenizer:
        """Build a tokenizer whose lexicon holds the most frequent words in the `text` column.

        Args:
            docs: the corpus, which may be empty. Null texts and other columns are ignored.
            vocabulary: the tokens and merge rules.
            lexicon_path: a new file on shared storage to save the lexicon to, for reuse with
                `open`. Defaults to a file in ``spark.checkpoint.dir``.
            frequent_words: number of whitespace-delimited tokens to keep. Ties are broken by hash.
        """
        spark = docs.sparkSession
        token_counts = materialize(
            docs.select(F.make_valid_utf8("text").alias("text"))
            .mapInArrow(_count_whitespace_tokens, "run string, count long")
            .groupBy("run")
            .agg((F.sum("count") + uniform(0, "run")).alias("priority"))
        )
        top_tokens = token_counts.filter(
            F.col("priority") >= kth_largest(token_counts, "priority", frequent_words)
        )
        single_bytes = pa.array([bytes([byte]) for byte in range(256)])
        words = vocabulary.words(top_tokens.toArrow()["run"].combine_chunks()).flatten()
        words = pa.concat_arrays([single_bytes, words]).unique()
        ids = map(tuple, vocabulary.merge(words).to_pylist())
        lexicon = Transducer.compile(dict(zip(words.to_pylist(), ids)))
        path = lexicon_path or str(
            get_checkpoint_folder(spark) / f"lexicon-{uuid.uuid4().hex}.fst"
        )
        StoragePath(spark, path).write_new_file(lexicon.to_bytes())
        return cls.open(spark, vocabulary, path)

    @classmethod
    def open(
        cls, spark: SparkSession, vocabulary: Vocabulary, lexicon_path: str
    ) -> BpeTokenizer:
        """Create a tokenizer from an existing lexicon compiled for `vocabulary`.

        The file must outlive the session, because new executors fetch it.
        """
        spark.sparkContext.addFile(lexicon_path)
        return cls(vocabulary, lexicon_path.rpartition("/")[2])

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, without adding special tokens.

        Null text yields an empty array. Invalid UTF-8 bytes are replaced with U+FFFD.
        """
        vocabulary = self.vocabulary
        lexicon_name = self.lexicon_name

        @F.arrow_udf("array<int>")
        def encode_texts(texts: pa.Array) -> pa.Array:
            lexicon = Transducer.memory_map(SparkFiles.get(lexicon_name))
            parts = text_slices(texts, _SLICE_BYTES)
            return pa.concat_arrays(
                [_encode(texts[part], vocabulary, lexicon) for part in parts]
            )

        return encode_texts(F.make_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids into space-separated tokens, including special tokens.

        Null and out-of-vocabulary ids are skipped. A null array yields an empty string.
        """
        tokens = pa.array(self.vocabulary.tokens)

        @F.arrow_udf("string")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            starts = range(0, max(len(id_lists), 1), _LISTS_PER_BATCH)
            batches = (id_lists.slice(start, _LISTS_PER_BATCH) for start in starts)
            return pa.concat_arrays([_decode(batch, tokens) for batch in batches])

        return decode_ids(ids)


def _count_whitespace_tokens(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch["text"], _SLICE_BYTES):
            value_counts = (
                pc.ascii_split_whitespace(batch["text"][part]).flatten().value_counts()
            )
            token_counts = pa.record_batch(value_counts.flatten(), ["run", "count"])
            yield token_counts.filter(
                pc.less_equal(
                    pc.binary_length(token_counts["run"]), MAX_LEXICON_WORD_BYTES
                )
            )


def _encode(
    texts: pa.Array, vocabulary: Vocabulary, lexicon: Transducer
) -> pa.ListArray:
    """Encode texts, processing each distinct whitespace-delimited segment only once.

    This is safe because words never span whitespace.
    """
    segments, segment_offsets = from_list_array(pc.ascii_split_whitespace(texts))
    segments = segments.dictionary_encode()
    words, word_offsets = from_list_array(vocabulary.words(segments.dictionary))
    words = words.dictionary_encode()
    in_lexicon, cached_ids = lexicon.look_up(words.dictionary)
    ids = merge_by_mask(
        in_lexicon, cached_ids, vocabulary.merge(words.dictionary.filter(~in_lexicon))
    )
    ids_per_segment = concat_lists(ids.take(words.indices), word_offsets)
    return concat_lists(ids_per_segment.take(segments.indices), segment_offsets)


def _decode(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids, offsets = from_list_array(id_lists)
    ids = ids.fill_null(-1).to_numpy()
    invalid_indices = np.flatnonzero((ids < 0) | (ids >= len(tokens)))
    decoded = tokens.take(np.delete(ids, invalid_indices))
    return pc.binary_join(
        to_list_array(decoded, offsets - invalid_indices.searchsorted(offsets)), " "
    )
