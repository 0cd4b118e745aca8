"""A toxicity classifier with counterfactual logit pairing (Garg et al., AIES 2019).

The model is a sparse logistic regression with non-negative weights on binary word and stem features, so adding
benign text cannot lower a toxicity score.

Each labelled sentence that mentions an identity group is paired with a counterfactual about another group, and the
logit difference within the pair is penalised. This prevents identity terms from predicting toxicity just because
they mostly appear in abusive training examples.
"""

import math
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    least,
    lit,
    log,
    pmod,
    size,
    try_divide,
    when,
    xxhash64,
)

from meterline.llm.arrays import (
    list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_length_encode,
)
from meterline.llm.labelled import (
    DECISION_THRESHOLD,
    MAX_EXAMPLES,
    sample_labelled_texts,
    deduplicate_labels,
    with_prediction,
)
from meterline.llm.tasks import map_texts, apply_text_udf
from meterline.llm.words import Words
from meterline.sources.scratch import materialize

# Lowercase identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man"),
    ("women", "men"),
    ("girl", "boy"),
    ("girls", "boys"),
    ("female", "male", "nonbinary", "transgender", "trans"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("gays", "lesbians", "bisexuals", "homosexuals", "heterosexuals"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "african", "european", "arab", "hispanic", "latino"),
    (
        "blacks",
        "whites",
        "asians",
        "africans",
        "europeans",
        "arabs",
        "hispanics",
        "latinos",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "german",
        "french",
        "turkish",
        "nigerian",
    ),
    ("immigrant", "refugee", "foreigner", "citizen"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)
# Lengths of the suffixes stripped from a word to form its stems.
ENDING_LENGTHS = (1, 2, 3, 4, 5)
MIN_STEM_LENGTH = 3

# G-test threshold for feature selection, corresponding to a p-value of about 0.001.
_MIN_G_STATISTIC = 10.83
_PAIR_TARGET = 0.5
_EXAMPLE_SCHEMA = "indices array<int>, values array<tinyint>, target double"
_PASSES = 40
_NEW_FEATURES_PER_PASS = 100
_SWEEPS_PER_PASS = 8


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model whose logit is ``bias`` plus the ``weights`` of the ``features`` present. Stems end in ``*``."""

    features: pa.Array
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        text_ids, feature_ids = _find_feature_occurrences(
            _normalize_texts(texts), self.features
        )
        return _sigmoid(
            self.bias + np.bincount(text_ids, self.weights[feature_ids], len(texts))
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing_weight: float = 10.0,
    shrinkage: float = 1.5,
    max_features: int = 20_000,
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = 4_000_000,
) -> ToxicityModel:
    """Train on the documents of up to ``max_examples`` labelled ids, as selected by ``sample_labelled_texts``.

    The objective is the document log loss plus ``pairing_weight`` times log(2 cosh(d / 2)), where d is the logit
    difference of each counterfactual pair. This term is a smooth absolute value and equals the log loss of the pair's
    difference vector against a target of 0.5, so a single logistic regression minimises both. Each weight w has an
    elastic net penalty of w + w * w / 2, scaled by ``shrinkage`` divided by its feature's G statistic, which favours
    features with strong statistical support.

    Near-duplicates are counted once. Feature counting, feature selection and aggregation of identical examples run
    in Spark. The weights are then fitted on the driver using at most about ``max_entries`` non-zero feature values;
    larger training sets are downsampled and reweighted.

    If no feature is associated with toxicity, the model predicts the fraction of toxic labels, or 0 if there are none.
    """
    deduplicated_labels = deduplicate_labels(
        sample_labelled_texts(docs, labels, label, max_examples)
    )
    texts = sample_labelled_texts(
        docs, deduplicated_labels, "label", max_examples
    ).drop("doc_id")
    num_docs, num_toxic = texts.agg(count("*"), count_if("label")).first()
    empty_features = pa.array([], pa.string())
    if not 0 < num_toxic < num_docs:
        return ToxicityModel(
            empty_features, np.zeros(0), math.inf if num_toxic else -math.inf
        )
    features, g_statistics = _select_features(texts, num_toxic, num_docs, max_features)
    if not len(features):
        return ToxicityModel(
            empty_features, np.zeros(0), math.log(num_toxic / (num_docs - num_toxic))
        )

    def build_examples(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield _build_document_examples(batch, features)
        if pairing_weight and identity_terms:
            yield _build_pair_examples(
                *build_counterfactual_pairs(batch["text"], identity_terms), features
            )

    sample_weight = count("*") * when(
        col("target") == _PAIR_TARGET, float(pairing_weight)
    ).otherwise(1.0)
    grouped_examples = map_texts(texts, build_examples, _EXAMPLE_SCHEMA).groupBy(
        "indices", "values", "target"
    )
    weighted_examples = materialize(grouped_examples.agg(sample_weight.alias("weight")))
    *weights, bias = _fit_logistic_regression(
        _downsample_examples(weighted_examples, max_entries), shrinkage / g_statistics
    )
    # Arrow would otherwise retain the training examples' memory for the rest of the application.
    pa.default_memory_pool().release_unused()
    nonzero_indices = np.flatnonzero(weights)
    return ToxicityModel(
        features.take(nonzero_indices), np.array(weights)[nonzero_indices], bias
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Add ``score``, the toxicity probability, and ``predicted``, which is 1 if the score is at least ``threshold``.

    The score depends only on the text, so duplicates get the same score. Null or empty text is scored like any text
    with no matching features.
    """
    score = apply_text_udf(lambda texts: pa.array(model.probabilities(texts)), "double")
    return with_prediction(docs, score, threshold)


def build_counterfactual_pairs(
    texts: pa.Array, identity_terms: Sequence[Sequence[str]]
) -> tuple[pa.Array, pa.Array]:
    """Return the normalized sentences that contain identity terms, and their counterfactuals with each term swapped."""
    substitutes = {
        term: [other for other in group if other != term] or [term]
        for group in identity_terms
        for term in group
    }
    sentences = _normalize_texts(pc.split_pattern_regex(texts, r"[.!?\n]+").flatten())
    identity_pattern = f"(^| )({'|'.join(map(re.escape, substitutes))})( |$)"
    sentences = sentences.filter(pc.match_substring_regex(sentences, identity_pattern))

    def swap_identity_terms(sentence: str) -> str:
        seed = zlib.crc32(sentence.encode())
        return " ".join(
            (
                substitutes[word][seed % len(substitutes[word])]
                if word in substitutes
                else word
            )
            for word in sentence.split()
        )

    return sentences, pa.array(
        map(swap_identity_terms, sentences.to_pylist()), pa.string()
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(
        pc.utf8_lower(texts.cast(pa.string())), r"[^\pL\pM\pN ]+", " "
    )


def _iter_word_features(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then one array of stems per suffix length, with nulls where the word is too short."""
    yield words
    lengths = pc.utf8_length(words).to_numpy()
    for suffix_length in ENDING_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, -suffix_length), "*", ""
        )
        yield pc.if_else(lengths - suffix_length >= MIN_STEM_LENGTH, stems, None)


def _distinct_text_feature_pairs(
    words: Words, feature_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text, feature) index pairs, given a feature index or null per ``_iter_word_features`` value."""
    text_ids = lengths_to_parent_indices(words.counts)
    packed_pairs = []
    for word_to_feature in (
        feature_ids.fill_null(-1)
        .to_numpy()
        .reshape(len(ENDING_LENGTHS) + 1, len(words.distinct))
    ):
        positions = np.flatnonzero((word_to_feature >= 0)[words.codes])
        packed_pairs.append(
            text_ids[positions] << 32 | word_to_feature[words.codes[positions]]
        )
    distinct_pairs = run_length_encode(np.sort(np.concatenate(packed_pairs)))[0]
    return distinct_pairs >> 32, distinct_pairs & (2**32 - 1)


def _find_feature_occurrences(
    normalized_texts: pa.Array, features: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text and feature indices of every feature present in each text, in ascending order."""
    words = Words.of(normalized_texts)
    return _distinct_text_feature_pairs(
        words,
        pc.index_in(pa.concat_arrays(_iter_word_features(words.distinct)), features),
    )


def _count_features(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words = Words.of(_normalize_texts(batch["text"]))
    encoded = pa.concat_arrays(_iter_word_features(words.distinct)).dictionary_encode()
    text_ids, feature_ids = _distinct_text_feature_pairs(words, encoded.indices)
    is_toxic = batch["label"].to_numpy(zero_copy_only=False)[text_ids]
    num_features = len(encoded.dictionary)
    doc_freq = np.bincount(feature_ids, minlength=num_features)
    toxic_freq = np.bincount(feature_ids[is_toxic], minlength=num_features)
    yield pa.record_batch(
        {"feature": encoded.dictionary, "texts": doc_freq, "toxic": toxic_freq}
    )


def _select_features(
    texts: DataFrame, num_toxic: int, num_docs: int, max_features: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the features most significantly overrepresented in toxic texts, and their G statistics."""
    partial_counts = map_texts(
        texts, _count_features, "feature string, texts long, toxic long"
    )
    counts = partial_counts.groupBy("feature").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    toxic_rate = num_toxic / num_docs
    doc_freq = col("texts")
    toxic_freq = col("toxic")
    contingency_cells = [
        (toxic_freq, doc_freq * toxic_rate),
        (doc_freq - toxic_freq, doc_freq * (1 - toxic_rate)),
        (num_toxic - toxic_freq, (num_docs - doc_freq) * toxic_rate),
        (
            num_docs - doc_freq - num_toxic + toxic_freq,
            (num_docs - doc_freq) * (1 - toxic_rate),
        ),
    ]
    g_statistic = 2 * sum(
        when(observed > 0, observed * log(try_divide(observed, expected))).otherwise(
            0.0
        )
        for observed, expected in contingency_cells
    )
    significant = counts.filter(
        (toxic_freq > doc_freq * toxic_rate) & (g_statistic >= _MIN_G_STATISTIC)
    )
    rows = (
        significant.withColumn("evidence", g_statistic)
        .orderBy(desc("evidence"), "feature")
        .limit(max_features)
        .collect()
    )
    return pa.array([row.feature for row in rows], pa.string()), np.array(
        [row.evidence for row in rows]
    )


def _build_example_batch(
    example_ids: np.ndarray,
    feature_ids: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
) -> pa.RecordBatch:
    order = np.lexsort((feature_ids, example_ids))
    offsets = lengths_to_offsets(np.bincount(example_ids, minlength=len(targets)))
    flat_columns = {
        "indices": feature_ids[order].astype(np.int32),
        "values": values[order].astype(np.int8),
    }
    return pa.record_batch(
        {name: list_array(offsets, items) for name, items in flat_columns.items()}
        | {"target": targets}
    )


def _build_document_examples(
    batch: pa.RecordBatch, features: pa.Array
) -> pa.RecordBatch:
    """Build a sparse example per text, including a constant bias feature (which cancels out in pair examples)."""
    text_ids, feature_ids = _find_feature_occurrences(
        _normalize_texts(batch["text"]), features
    )
    text_ids = np.append(text_ids, np.arange(len(batch)))
    feature_ids = np.append(feature_ids, np.full(len(batch), len(features)))
    return _build_example_batch(
        text_ids,
        feature_ids,
        np.ones(len(feature_ids)),
        batch["label"].cast(pa.float64()).to_numpy(),
    )


def _build_pair_examples(
    sentences: pa.Array, counterfactuals: pa.Array, features: pa.Array
) -> pa.RecordBatch:
    """Build a difference vector per pair: 1 for features the swap removes and -1 for features it adds."""
    occurrences = (
        _find_feature_occurrences(texts, features)
        for texts in (sentences, counterfactuals)
    )
    original_keys, counterfactual_keys = (
        text_ids << 32 | feature_ids for text_ids, feature_ids in occurrences
    )
    changed_keys = np.setxor1d(original_keys, counterfactual_keys, assume_unique=True)
    values = np.where(np.isin(changed_keys, original_keys), 1.0, -1.0)
    return _build_example_batch(
        changed_keys >> 32,
        changed_keys & (2**32 - 1),
        values,
        np.full(len(sentences), _PAIR_TARGET),
    )


def _downsample_examples(examples: DataFrame, max_entries: int) -> pa.Table:
    """Collect the examples in a deterministic order, downsampling and reweighting if they exceed ``max_entries``.

    Sampling probability is inversely proportional to size, so each example has the same expected entry budget.
    """
    example_size = size("indices") + 1
    row_hash = xxhash64("indices", "values", "target")
    num_examples, num_entries = examples.agg(count("*"), F.sum(example_size)).first()
    sample_prob = (
        least(lit(1.0), max_entries / num_examples / example_size)
        if num_entries > max_entries
        else lit(1.0)
    )
    sample = examples.filter(pmod(row_hash, lit(2**32)) < sample_prob * 2**32)
    return (
        sample.withColumn("weight", col("weight") / sample_prob)
        .orderBy(row_hash)
        .toArrow()
    )


def _fit_logistic_regression(examples: pa.Table, penalties: np.ndarray) -> np.ndarray:
    """Fit a logistic regression by coordinate descent. The last weight is the bias; the others are non-negative.

    Each pass adds the features with the most negative gradients to the active set, so most are never updated.
    """
    num_weights, penalties = len(penalties) + 1, np.append(penalties, 0.0)
    targets = examples["target"].to_numpy()
    sample_weights = examples["weight"].to_numpy()
    columns = _group_by_feature(examples, num_weights)
    weights = np.zeros(num_weights)
    logits = np.zeros(len(targets))
    bias_index = num_weights - 1

    def update_weight(feature: int) -> None:
        rows, signs = columns[feature]
        probs = _sigmoid(logits[rows])
        penalty = penalties[feature]
        gradient = (
            sample_weights[rows] * signs * (probs - targets[rows])
        ).sum() + penalty * (1 + weights[feature])
        hessian = (sample_weights[rows] * probs * (1 - probs)).sum() + penalty
        step = min(1.0, max(-1.0, -gradient / max(hessian, 1e-12)))
        step = step if feature == bias_index else max(step, -weights[feature])
        weights[feature] += step
        logits[rows] += step * signs

    for _ in range(_PASSES):
        errors = sample_weights * (_sigmoid(logits) - targets)
        gradients = np.where(
            weights == 0,
            penalties + [(errors[rows] * signs).sum() for rows, signs in columns],
            0,
        )
        candidates = np.argsort(gradients, kind="stable")[:_NEW_FEATURES_PER_PASS]
        active_set = {
            *np.flatnonzero(weights),
            *candidates[gradients[candidates] < 0],
            bias_index,
        }
        for feature in sorted(active_set) * _SWEEPS_PER_PASS:
            update_weight(feature)
    return weights


def _group_by_feature(
    examples: pa.Table, num_features: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Convert the examples to sparse columns: one (example indices, values) pair per feature."""
    feature_ids, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("indices", "values")
    )
    example_ids = np.repeat(
        np.arange(len(examples), dtype=np.int32),
        pc.list_value_length(examples["indices"]),
    )
    order = np.argsort(feature_ids, kind="stable")
    split_points = np.cumsum(np.bincount(feature_ids, minlength=num_features))[:-1]
    return list(
        zip(
            np.split(example_ids[order], split_points),
            np.split(values[order], split_points),
        )
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
