"""Quality classifier: kernel ridge regression over document statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, NIPS 2007) approximate a Gaussian kernel, which reduces training to
normal equations that can be summed across partitions. Isotonic regression then maps ridge scores to probabilities.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, lit, stddev_pop

from meterline.llm.arrays import (
    flatten_to_bytes,
    extend_hashes,
    lengths_to_parent_indices,
    run_length_encode,
)
from meterline.llm.labelled import (
    DECISION_THRESHOLD,
    MAX_EXAMPLES,
    sample_labelled_texts,
    with_prediction,
)
from meterline.llm.linking import apply_to_groups
from meterline.llm.tasks import apply_text_udf
from meterline.llm.words import Words
from meterline.sources.scratch import materialize

# Character classes whose fraction of each text is used as a statistic.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "blanks": string.whitespace,
    "punctuation": ".,;:'\"()-",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}
STATISTICS = (
    "words",
    "word_length",
    "line_length",
    *CHARACTER_CLASSES,
    "short_words",
    "repeated_words",
    "top_word",
    "stutter",
    "repeated_trigrams",
    "repeated_lines",
)

# Each partition produces one partial matrix. Executors sum them in bands of rows, so only the total is collected.
_AGGREGATION_PARTITIONS = 16
_BAND_ROWS = 32
# Resolution of the calibration bins. The driver collects one pair of counts per bin.
_CALIBRATION_STEPS = 1_000


@dataclass(frozen=True)
class RandomFourierFeatures:
    """Maps statistics to features whose inner products approximate a Gaussian kernel.

    Statistics are first clipped to the training range, so an unusually long text is scored like the longest
    training texts.
    """

    low: np.ndarray
    high: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (
            np.clip(statistics, self.low, self.high) @ self.frequencies + self.phases
        )
        return np.sqrt(2 / len(self.phases)) * np.cos(angles)


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` for labels centred on the positive rate ``prior``, and the calibration curve's knots."""

    features: RandomFourierFeatures
    prior: float
    weights: np.ndarray
    knot_scores: np.ndarray
    knot_probabilities: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        scores = (
            self.prior
            + self.features(compute_document_statistics(texts)) @ self.weights
        )
        return np.interp(scores, self.knot_scores, self.knot_probabilities)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    features: int = 512,
    bandwidth: float = 4.0,
    ridge: float = 0.05,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> QualityModel:
    """Train on the documents of at most ``max_examples`` labelled ids, as selected by ``sample_labelled_texts``.

    ``bandwidth`` is the kernel width in standard deviations of the statistics. With no labelled documents the
    model scores every text 0.5, and with only one class it always predicts that class.
    """
    statistics = apply_text_udf(_statistics_as_lists, "array<double>").alias(
        "statistics"
    )
    examples_df = materialize(
        sample_labelled_texts(docs, labels, label, max_examples).select(
            statistics, "label"
        )
    )
    feature_map, prior = _sample_fourier_features(
        examples_df, features, bandwidth, seed
    )
    gram, moments = _compute_normal_equations(examples_df, feature_map, prior)
    # Invert by eigendecomposition: OpenBLAS can deadlock in an LU factorisation once the process has forked the JVM.
    inverse = np.linalg.pinv(gram + ridge * np.eye(features), hermitian=True)
    weights = inverse @ moments
    score_bins = _leave_one_out_scores(
        examples_df, feature_map, prior, weights, inverse
    )
    knots = (
        fit_isotonic_curve(*score_bins.T)
        if len(score_bins)
        else (np.array([prior]), np.array([prior]))
    )
    return QualityModel(feature_map, prior, weights, *knots)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability that the text is high quality, and ``predicted``: 1 if ``score >= threshold``.

    The score depends only on the text, so duplicates get the same score. A null or empty text is scored with all
    statistics set to 0.
    """
    score = apply_text_udf(lambda texts: pa.array(model.probabilities(texts)), "double")
    return with_prediction(docs, score, threshold)


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text: log-scaled lengths, and ratios square-rooted to stabilise variance."""
    num_texts = len(texts)
    data, byte_lengths = flatten_to_bytes(texts)
    byte_to_class = np.full(256, len(CHARACTER_CLASSES), np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES.values()):
        byte_to_class[list(characters.encode())] = class_id
    num_classes = len(CHARACTER_CLASSES) + 1
    class_counts = np.bincount(
        np.repeat(np.arange(num_texts) * num_classes, byte_lengths)
        + byte_to_class[data],
        minlength=num_texts * num_classes,
    )
    characters = dict(
        zip(CHARACTER_CLASSES, class_counts.reshape(num_texts, num_classes).T)
    )

    words = Words.of(texts)
    lines = Words.of_lists(pc.split_pattern(texts, "\n"))
    text_indices = lengths_to_parent_indices(words.counts)
    codes = words.codes.astype(np.int64)
    is_short = (pc.utf8_length(words.distinct).to_numpy() <= 3)[codes]
    is_adjacent_repeat = (codes[1:] == codes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    hashes = words.hashes()
    in_same_text = text_indices[2:] == text_indices[:-2]
    trigrams = extend_hashes(extend_hashes(hashes[:-2], hashes[1:-1]), hashes[2:])
    repeated_words, top_word_repeats = _count_repeats(text_indices, codes, num_texts)

    word_count = np.maximum(words.counts, 1)
    line_count = np.maximum(lines.counts, 1)
    lengths = {
        "words": words.counts,
        "word_length": (byte_lengths - characters["blanks"]) / word_count,
        "line_length": words.counts / line_count,
    }
    ratios = {
        name: counts / np.maximum(byte_lengths, 1)
        for name, counts in characters.items()
    } | {
        "short_words": np.bincount(text_indices[is_short], minlength=num_texts)
        / word_count,
        "repeated_words": repeated_words / word_count,
        "top_word": top_word_repeats / word_count,
        "stutter": np.bincount(
            text_indices[1:][is_adjacent_repeat], minlength=num_texts
        )
        / word_count,
        "repeated_trigrams": _count_repeats(
            text_indices[2:][in_same_text], trigrams[in_same_text], num_texts
        )[0]
        / word_count,
        "repeated_lines": _count_repeats(
            lengths_to_parent_indices(lines.counts), lines.codes, num_texts
        )[0]
        / line_count,
    }
    return np.column_stack(
        [
            np.log1p(lengths[name]) if name in lengths else ratios[name] ** 0.5
            for name in STATISTICS
        ]
    )


def fit_isotonic_curve(
    scores: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the knots of an isotonic fit to the positive rates at ascending scores, by pooling adjacent violators."""
    pools: list[tuple[float, float, int]] = []
    for positive, total in zip(positives, totals):
        width = 1
        while pools and pools[-1][0] * total >= positive * pools[-1][1]:
            positive, total, width = (
                a + b for a, b in zip(pools.pop(), (positive, total, width))
            )
        pools.append((positive, total, width))
    return scores, np.concatenate(
        [np.full(width, positive / total) for positive, total, width in pools]
    )


def _count_repeats(
    text_indices: np.ndarray, items: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicates per text, in total and for the most frequent item. First occurrences are not counted."""
    keys, occurrences = run_length_encode(
        np.sort(text_indices << 40 | items.astype(np.int64) & (2**40 - 1))
    )
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, keys >> 40, occurrences - 1)
    return np.bincount(keys >> 40, occurrences - 1, num_texts), max_repeats


def _statistics_as_lists(texts: pa.Array) -> pa.Array:
    lists = pa.FixedSizeListArray.from_arrays(
        compute_document_statistics(texts).ravel(), len(STATISTICS)
    )
    return lists.cast(pa.list_(pa.float64()))


def _unpack_examples(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    statistics = batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
    return statistics, batch["label"].cast(pa.float64()).to_numpy()


def _sample_fourier_features(
    examples_df: DataFrame, num_features: int, bandwidth: float, seed: int
) -> tuple[RandomFourierFeatures, float]:
    """Return random features scaled by each statistic's standard deviation, and the fraction of positive examples."""
    columns = [col("statistics")[i] for i in range(len(STATISTICS))]
    *summaries, prior = examples_df.agg(
        *[
            array(*[coalesce(agg_fn(column), lit(0.0)) for column in columns])
            for agg_fn in (F.min, F.max, stddev_pop)
        ],
        coalesce(avg(col("label").cast("int")), lit(0.5)),
    ).first()
    low, high, stddev = np.array(summaries)
    rng = np.random.default_rng(seed)
    frequencies = (
        rng.normal(size=(len(STATISTICS), num_features))
        / (bandwidth * np.maximum(stddev, 1e-3))[:, None]
    )
    return (
        RandomFourierFeatures(
            low, high, frequencies, rng.uniform(0, 2 * np.pi, num_features)
        ),
        prior,
    )


def _compute_normal_equations(
    examples_df: DataFrame, feature_map: RandomFourierFeatures, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'(y - prior) for the features Z and labels y of all examples."""
    num_features = len(feature_map.phases)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_features, num_features + 1))
        for statistics, labels in map(_unpack_examples, batches):
            features = feature_map(statistics)
            sums[:, :-1] += features.T @ features
            sums[:, -1] += features.T @ (labels - prior)
        bands = [
            sums[start : start + _BAND_ROWS].tobytes()
            for start in range(0, num_features, _BAND_ROWS)
        ]
        partition_ids = np.full(len(bands), TaskContext.get().partitionId())
        yield pa.record_batch(
            {"band": np.arange(len(bands)), "part": partition_ids, "sums": bands}
        )

    def sum_band(partials: pa.Table) -> pa.Table:
        sums = sum(map(np.frombuffer, partials.sort_by("part")["sums"].to_pylist()))
        return pa.table({"band": partials["band"][:1], "sums": [sums.tobytes()]})

    partials_df = examples_df.coalesce(_AGGREGATION_PARTITIONS).mapInArrow(
        sum_partition, "band long, part long, sums binary"
    )
    total = np.zeros((num_features, num_features + 1))
    for band, sums in apply_to_groups(
        partials_df, ["band"], sum_band, "band long, sums binary"
    ).collect():
        total[band * _BAND_ROWS : (band + 1) * _BAND_ROWS] = np.frombuffer(
            sums
        ).reshape(-1, num_features + 1)
    return total[:, :-1], total[:, -1]


def _leave_one_out_scores(
    examples_df: DataFrame,
    feature_map: RandomFourierFeatures,
    prior: float,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> np.ndarray:
    """Return rows of (binned score, positive count, total count), sorted by ascending score.

    Each example gets its leave-one-out score, which has a closed form for ridge regression. Calibration therefore
    uses out-of-sample errors without needing a holdout set.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for statistics, labels in map(_unpack_examples, batches):
            features = feature_map(statistics)
            leverage = np.einsum("ij,ij->i", features @ inverse, features)
            scores = prior + (features @ weights - leverage * (labels - prior)) / (
                1 - leverage
            )
            bins = np.round(np.clip(scores, 0, 1) * _CALIBRATION_STEPS)
            yield pa.record_batch({"score": bins / _CALIBRATION_STEPS, "label": labels})

    scored_df = examples_df.mapInArrow(score_partition, "score double, label double")
    return np.array(
        sorted(scored_df.groupBy("score").agg(F.sum("label"), count("*")).collect()),
        float,
    )
