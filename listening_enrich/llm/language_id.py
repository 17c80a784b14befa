"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword, and one binary logistic regression per bit is trained on
hashed byte n-grams. Prediction uses loss-weighted decoding (Escalera et al., 2010): it picks the
codeword with the lowest loss, weighting each bit by how reliably it is predicted for that language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listening_enrich.llm.frames import all_partition_ids, hash_partition_id, uniform
from listening_enrich.llm.words import sliding_byte_windows, text_bytes, text_slices
from listening_enrich.storage.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Each task fits all classifiers on about this many documents; weights are averaged across tasks.
DOCS_PER_FIT = 500

_BUCKET_BITS = 14
_LONGEST_NGRAM = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)

# To handle short texts, each training text is augmented with an excerpt of up to this many words.
_EXCERPT_WORDS = 12
_TRAINING_STEPS = 150
_L2_PENALTY = 1e-5


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model with one binary classifier per codeword bit.

    Attributes:
        languages: the sorted `lang` values seen in training.
        codewords: one row of 1 and -1 values per language.
        weights: one column per bit, holding the n-gram bucket weights followed by the bias.
        reliability: the decoding weight of each bit, one row per language. Each row sums to 1.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def predict(self, text: Column | str, min_score_gap: float = 0.5) -> Column:
        """Predict the language as a struct of `lang_pred`, `score` (0 to 1) and `ambiguous`.

        The full text is the only input. A prediction is ambiguous if the top two scores differ by
        less than `min_score_gap`. Ties resolve to the first language. If the text is null or has no
        letters, or the model has no languages, the result is `UNDETERMINED` and ambiguous, with
        score 0.
        """
        labels = pa.array([*self.languages, UNDETERMINED])

        @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
        def predict_udf(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
            is_scorable = has_letter.fill_null(False).to_numpy(False) & bool(
                self.languages
            )
            scores = np.zeros((len(texts), len(labels) + 1))
            if is_scorable.any():
                scores[is_scorable, :-2] = self.decode(
                    self.margins(texts.filter(is_scorable))
                )
            second_score, top_score = np.sort(scores, axis=1)[:, -2:].T
            label_indices = np.where(
                is_scorable, scores.argmax(axis=1), len(self.languages)
            )
            return pa.StructArray.from_arrays(
                [
                    labels.take(label_indices),
                    top_score,
                    ~is_scorable | (top_score - second_score < min_score_gap),
                ],
                ["lang_pred", "score", "ambiguous"],
            )

        return predict_udf(F.make_valid_utf8(text), _has_letter(text))

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the log odds that each bit is 1, one row per text."""
        return (
            np.array(
                [row @ self.weights[:-1] for row in _extract_ngram_features(texts)]
            )
            + self.weights[-1]
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return language scores that sum to 1 and decrease with the weighted logistic loss."""
        losses = np.logaddexp(0, -margins) @ (self.reliability * (self.codewords > 0)).T
        losses += np.logaddexp(0, margins) @ (self.reliability * (self.codewords < 0)).T
        # Two codewords differ in about half their bits, so twice the loss difference gives log odds.
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_language_model(
    labelled_docs: DataFrame, max_docs: int = 8_000, seed: int = 0
) -> LanguageModel:
    """Train a language identification model on the `text` and `lang` columns.

    Uses a seeded sample of about `max_docs` distinct texts, balanced by language. Rows with a null
    language or no letters are ignored, as are other columns. Rows are deduplicated and texts are
    never truncated. Empty input produces a model with no languages.
    """
    valid_docs = (
        labelled_docs.select("lang", "text").dropna().filter(_has_letter("text"))
    )
    counts = dict(valid_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(counts)
    codewords = generate_codewords(len(counts), seed)
    weights = np.zeros(((1 << _BUCKET_BITS) + 1, codewords.shape[1]), np.float32)
    untrained_model = LanguageModel(
        languages, codewords, weights, np.ones(codewords.shape)
    )
    if len(languages) < 2:
        return untrained_model

    training_sets = _sample_training_sets(valid_docs, counts, max_docs, seed).groupBy(
        "fit"
    )
    fit_results = training_sets.applyInArrow(
        lambda docs: _fit_bit_classifiers(docs, codewords, seed),
        "fit long, weights binary",
    )
    weights_per_fit = [
        np.frombuffer(weight_bytes, np.float32)
        for _, weight_bytes in sorted(fit_results.collect())
    ]
    mean_weights = np.mean(weights_per_fit or [weights], axis=0).reshape(weights.shape)
    model = replace(untrained_model, weights=mean_weights)

    eval_results = training_sets.applyInArrow(
        lambda docs: _count_correct_bits(docs, model), "right binary"
    )
    correct_counts = np.ones(codewords.shape)
    for (count_bytes,) in eval_results.collect():
        correct_counts += np.frombuffer(count_bytes).reshape(correct_counts.shape)
    return replace(
        model, reliability=correct_counts / correct_counts.sum(axis=1, keepdims=True)
    )


def generate_codewords(num_languages: int, seed: int = 0) -> np.ndarray:
    """Generate well-separated codewords: exhaustive for a few languages, else by random search."""
    if num_languages <= 6:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return np.where(splits >> np.arange(num_languages)[:, None] & 1, 1, -1)
    rng = np.random.default_rng(seed)
    balanced_code = np.tile(
        np.resize([1, -1], (num_languages, 1)), math.ceil(10 * math.log2(num_languages))
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(candidates, key=lambda code: np.triu(code @ code.T, 1).max())


def _has_letter(text: Column | str) -> Column:
    return F.regexp_like(text, F.lit(r"\p{L}"))


def _sample_training_sets(
    docs: DataFrame, counts: dict[str, int], max_docs: int, seed: int
) -> DataFrame:
    """Sample (fit, language, text) rows, replicating rare languages so every fit includes them."""
    quota = max_docs / len(counts)
    docs_per_shard = max(DOCS_PER_FIT / len(counts), 4)
    shard_counts = {
        lang: math.ceil(min(count, quota) / docs_per_shard)
        for lang, count in counts.items()
    }
    sampling_plan = docs.sparkSession.createDataFrame(
        [
            (lang, index, quota / counts[lang], shard_counts[lang])
            for index, lang in enumerate(sorted(counts))
        ],
        "lang string, language long, rate double, hands long",
    )
    all_fit_ids = all_partition_ids(F.lit(max(shard_counts.values())))
    fit_ids = F.filter(
        all_fit_ids,
        lambda fit_id: fit_id % F.col("hands") == hash_partition_id("hands", "text"),
    )
    sample = docs.join(F.broadcast(sampling_plan), "lang").filter(
        uniform(seed, "text") <= F.col("rate")
    )
    return materialize(
        sample.distinct().select(
            F.explode(fit_ids).alias("fit"),
            "language",
            F.make_valid_utf8("text").alias("text"),
        )
    )


def _extract_ngram_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield one vector per text: the square root of each n-gram bucket's relative frequency."""
    prefix, suffix, separator = (
        pa.scalar(" " * n, texts.type) for n in (1, _LONGEST_NGRAM, 0)
    )
    for batch_slice in text_slices(texts):
        padded = pc.binary_join_element_wise(
            prefix, pc.utf8_lower(texts[batch_slice]), suffix, separator
        )
        raw_bytes, offsets = text_bytes(padded)
        windows = np.ascontiguousarray(
            sliding_byte_windows(
                raw_bytes.translate(_LETTERS_ONLY_TABLE), _LONGEST_NGRAM
            )
        )
        buckets = np.empty((len(windows), _LONGEST_NGRAM), np.uint16)
        for n in range(1, _LONGEST_NGRAM + 1):
            ngrams = windows & np.uint32((1 << 8 * n) - 1)
            buckets[:, n - 1] = ngrams * _HASH_MULTIPLIER >> 32 - _BUCKET_BITS
        for start, end in pairwise(offsets):
            text_buckets = buckets[start : end - _LONGEST_NGRAM + 1].ravel()
            counts = np.bincount(text_buckets, minlength=1 << _BUCKET_BITS).astype(
                np.float32
            )
            yield np.sqrt(counts / len(text_buckets))


def _fit_bit_classifiers(docs: pa.Table, codewords: np.ndarray, seed: int) -> pa.Table:
    """Fit one logistic regression per bit by Nesterov gradient descent on the dual coefficients."""
    docs = docs.sort_by([("language", "ascending"), ("text", "ascending")])
    rng, texts = np.random.default_rng(seed), docs["text"].to_pylist()
    texts += [_sample_excerpt(text, rng) for text in texts]
    language_ids = np.tile(docs["language"].to_numpy(), 2)
    features = np.fromiter(
        _extract_ngram_features(pa.array(texts)),
        (np.float32, 1 << _BUCKET_BITS),
        len(texts),
    )
    sample_weights = 1 / np.bincount(language_ids)[language_ids]
    sample_weights /= sample_weights.sum()
    feature_means = sample_weights.astype(np.float32) @ features
    features -= feature_means

    # Equivalent to adding a constant feature to every text; that feature's weight is the bias.
    bias_scale = 0.1
    kernel = (features @ features.T).astype(np.float64) + bias_scale
    labels = codewords[language_ids]
    step_size = 4 / np.linalg.norm(
        kernel * np.sqrt(np.outer(sample_weights, sample_weights))
    )
    dual_coefs = lookahead = np.zeros(labels.shape)
    for step in range(_TRAINING_STEPS):
        error_probs = np.exp(-np.logaddexp(0, labels * (kernel @ lookahead)))
        direction = (
            sample_weights[:, None] * labels * error_probs - _L2_PENALTY * lookahead
        )
        previous_coefs = dual_coefs
        dual_coefs = lookahead + step_size * direction
        lookahead = dual_coefs + step / (step + 3) * (dual_coefs - previous_coefs)

    weights = features.T @ dual_coefs.astype(np.float32)
    weights_with_bias = np.vstack(
        [weights, bias_scale * dual_coefs.sum(axis=0) - feature_means @ weights]
    )
    return pa.table(
        {
            "fit": docs["fit"][:1],
            "weights": [weights_with_bias.astype(np.float32).tobytes()],
        }
    )


def _sample_excerpt(text: str, rng: np.random.Generator) -> str:
    words = text.split()
    start = rng.integers(len(words))
    return " ".join(words[start : start + rng.integers(_EXCERPT_WORDS) + 1])


def _count_correct_bits(docs: pa.Table, model: LanguageModel) -> pa.Table:
    """Count the correct predictions for each language and codeword bit."""
    language_ids = docs["language"].to_numpy()
    correct_counts = np.zeros(model.codewords.shape)
    margins = model.margins(docs["text"].combine_chunks())
    np.add.at(correct_counts, language_ids, margins * model.codewords[language_ids] > 0)
    return pa.table({"right": [correct_counts.tobytes()]})
