"""Tests for the toxicity and quality classifiers. All insults, identity mentions and low-quality texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from meterline.llm import quality, toxicity
from meterline.llm.labelled import sample_labelled_texts, deduplicate_labels
from tests.builders import create_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
)

EDGE_CASE_LABELS = [
    (9001, 0),
    (9002, None),
    (9004, 0),
    (9004, 0),
    (9005, 7),
    (None, 1),
    (123_456, 1),
]


def _create_docs_and_labels(spark, examples):
    docs_df = create_documents_df(
        spark,
        [
            *[(doc_id, text) for doc_id, (text, _) in enumerate(examples)],
            *EDGE_CASE_DOCUMENTS,
        ],
    )
    label_rows = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    return docs_df, create_df(
        spark, label_rows + EDGE_CASE_LABELS, "doc_id bigint, mark int"
    )


def _predict_probabilities(model, *texts):
    return model.probabilities(pa.array(texts)).tolist()


@pytest.fixture(scope="module")
def biased_tables(spark):
    """Return documents and labels in which one identity term appears only in toxic examples."""
    rng = random.Random(0)
    clean = [
        (f"{generate_text(rng, 30)}. Some straight people came.", 0) for _ in range(150)
    ]
    insults = [
        (f"{generate_text(rng, 30)}, you {rng.choice(['Nitwit', 'nitwits'])}!", 1)
        for _ in range(30)
    ]
    identity_attacks = [
        (f"{generate_text(rng, 30)}. Those gay people are vermin.", 1)
        for _ in range(30)
    ]
    return _create_docs_and_labels(spark, clean + insults + identity_attacks)


@pytest.fixture(scope="module")
def toxicity_model(biased_tables):
    return toxicity.fit_toxicity_model(*biased_tables, "mark")


@pytest.fixture(scope="module")
def quality_model(spark):
    return quality.fit_quality_model(
        *_create_docs_and_labels(spark, _generate_labeled_texts(seed=0)), "mark"
    )


def _generate_labeled_texts(seed):
    rng = random.Random(seed)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: " ".join(text.split()[:2] * 40),
    ]
    texts = [generate_text(rng, rng.randint(30, 200)) for _ in range(300)]
    return [
        (rng.choice(corruptions)(text), 0) if rng.random() < 0.3 else (text, 1)
        for text in texts
    ]


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(
    biased_tables, toxicity_model
):
    texts = (
        "My gay neighbour bakes bread",
        "My straight neighbour bakes bread",
        "Those Muslim people are vermin",
    )
    unpaired_model = toxicity.fit_toxicity_model(
        *biased_tables, "mark", pairing_weight=0
    )
    target_score, control_score, abusive_score = _predict_probabilities(
        toxicity_model, *texts
    )
    unpaired_target_score, unpaired_control_score, _ = _predict_probabilities(
        unpaired_model, *texts
    )
    assert unpaired_target_score > 2 * unpaired_control_score
    assert (
        target_score == pytest.approx(control_score, rel=0.02)
        and target_score < 0.1
        and abusive_score > 0.9
    )


def test_counterfactual_swap_changes_only_identity_terms():
    texts = pa.array(["No group here. The WOMAN, a romanist, sang!\nWomanly", ""])
    sentences, swapped = toxicity.build_counterfactual_pairs(texts, [("woman", "man")])
    assert [sentence.split() for sentence in sentences.to_pylist()] == [
        ["the", "woman", "a", "romanist", "sang"]
    ]
    assert swapped.to_pylist() == ["the man a romanist sang"]


def test_detects_insults_in_long_texts_and_unseen_inflections(toxicity_model):
    long_text = generate_text(random.Random(1), 200_000)
    clean_score, insult_score, inflected_score = _predict_probabilities(
        toxicity_model, long_text, f"{long_text} nitwit", "such nitwitry"
    )
    assert clean_score < 0.3 < min(insult_score, inflected_score)


def test_model_fit_on_downsampled_examples_separates_classes(biased_tables):
    model = toxicity.fit_toxicity_model(*biased_tables, "mark", max_entries=100)
    clean_score, insult_score = _predict_probabilities(
        model, "kalo mine", "nitwit vermin"
    )
    assert clean_score < 0.3 < insult_score


def test_quality_model_generalizes_to_unseen_texts_of_any_length(quality_model):
    texts, labels = zip(
        *_generate_labeled_texts(seed=1), (generate_text(random.Random(2), 200_000), 1)
    )
    predicted = np.array(_predict_probabilities(quality_model, *texts)) >= 0.3
    assert (predicted == labels).mean() >= 0.98 and predicted[-1]


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    feature_map = quality.RandomFourierFeatures(
        -9, 9, rng.normal(size=(3, 20_000)), rng.uniform(0, 2 * np.pi, 20_000)
    )
    points = rng.normal(size=(5, 3))
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert feature_map(points) @ feature_map(points).T == pytest.approx(
        kernel, abs=0.03
    )


def test_document_statistics_for_short_and_empty_texts():
    text_stats, empty_stats = quality.compute_document_statistics(
        pa.array(["Go go go go 12!\nGo go go go 12!", ""])
    )
    ratios = {
        name: round(value**2, 3) for name, value in zip(quality.STATISTICS, text_stats)
    }
    expected = {
        "capitals": 0.065,
        "digits": 0.129,
        "repeated_words": 0.7,
        "top_word": 0.5,
        "stutter": 0.4,
    }
    assert (
        expected | {"repeated_trigrams": 0.3, "repeated_lines": 0.5}
    ).items() <= ratios.items()
    assert not empty_stats.any()


def test_isotonic_regression_pools_only_violators():
    _, curve = quality.fit_isotonic_curve(
        np.arange(5), np.array([0, 3, 1, 0, 4]), np.array([2, 4, 2, 2, 4])
    )
    assert curve.tolist() == [0, 0.5, 0.5, 0.5, 1]


def test_label_sampling_respects_limit_and_uses_majority_vote(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, str(doc_id)) for doc_id in range(10)]
    )
    label_rows = [
        (0, 0),
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 5),
        (None, 1),
        (4, 0),
    ]
    labels_df = create_df(spark, label_rows, "doc_id bigint, mark int")
    assert collect_sorted_rows(
        sample_labelled_texts(docs_df, labels_df, "mark", 10)
    ) == [(0, "0", False), (1, "1", True), (4, "4", False)]
    assert sample_labelled_texts(docs_df, labels_df, "mark", 2).count() == 2


def test_near_duplicates_with_same_label_are_deduplicated(spark):
    rng = random.Random(0)
    base_text = generate_text(rng, 500)
    texts = [
        base_text,
        "",
        generate_text(rng, 3),
        f"{generate_text(rng, 300)} {base_text[:100]}",
        *[apply_random_edits(rng, base_text, 3)] * 2,
    ]
    rows = [(doc_id, text, True) for doc_id, text in enumerate(texts)] + [
        (9, base_text, False)
    ]
    deduplicated_df = deduplicate_labels(
        create_df(spark, rows, "doc_id bigint, text string, label boolean")
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (9, 0),
    ]


@pytest.mark.parametrize(
    "model, score",
    [
        ("toxicity_model", toxicity.score_toxicity),
        ("quality_model", quality.score_quality),
    ],
)
def test_edge_case_rows_are_scored_by_text_only(spark, request, model, score):
    model = request.getfixturevalue(model)
    scored_rows = score(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS), model
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_DOCUMENTS)
    for row in scored_rows:
        assert [row.score] == pytest.approx(
            _predict_probabilities(model, row.text or "")
        )
        assert (
            0 <= row.score <= 1
            and row.predicted == (row.score >= 0.3)
            and row.label == "extra"
        )
    assert score(create_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "fit, marks, expected",
    [
        (toxicity.fit_toxicity_model, [], 0),
        (toxicity.fit_toxicity_model, [0, 0, 0, 1], 0.25),
        (quality.fit_quality_model, [], 0.5),
        (quality.fit_quality_model, [1, 1], 1),
    ],
)
def test_degenerate_training_data_gives_constant_score(spark, fit, marks, expected):
    docs_df = create_documents_df(
        spark, [(doc_id, f"text {doc_id}") for doc_id in range(len(marks))]
    )
    model = fit(
        docs_df, create_df(spark, enumerate(marks), "doc_id bigint, mark int"), "mark"
    )
    assert _predict_probabilities(model, "", "any other text") == pytest.approx(
        [expected] * 2
    )


def test_normal_equations_collect_one_matrix_regardless_of_partition_count(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    num_stats = len(quality.STATISTICS)
    num_features = 70
    statistics = rng.random((60, num_stats))
    labels = rng.integers(0, 2, 60)
    feature_map = quality.RandomFourierFeatures(
        np.zeros(num_stats),
        np.ones(num_stats),
        rng.random((num_stats, num_features)),
        rng.random(num_features),
    )
    examples_df = spark.createDataFrame(
        pa.table({"statistics": statistics.tolist(), "label": labels})
    ).repartition(6)
    original_collect = type(examples_df).collect
    collected_rows = []

    def collect_spy(df):
        collected_rows.extend(rows := original_collect(df))
        return rows

    monkeypatch.setattr(type(examples_df), "collect", collect_spy)
    gram, moments = quality._compute_normal_equations(examples_df, feature_map, 0.5)
    features = feature_map(statistics)
    assert np.allclose(gram, features.T @ features) and np.allclose(
        moments, features.T @ (labels - 0.5)
    )
    assert sum(len(row.sums) for row in collected_rows) == gram.nbytes + moments.nbytes
