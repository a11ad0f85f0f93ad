import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from lateline.llm import mcd, queries, scatter
from lateline.llm.quality import (
    _feature_vector,
    drop_low_quality,
    judge_quality,
    with_statistics,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    get_ngrams,
    generate_varied_text,
    words_of,
)
from tests.support.builders import make_df, read_rows
from tests.support.compare import assert_same_rows, collect_dicts, collect_tuples

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_statistics(texts):
    for doc_id, text in enumerate(texts):
        words = words_of(text)
        word_chars = "".join(words)
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        trigrams = get_ngrams(words, 3)
        counts = Counter(trigrams)
        repeated_positions = {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
        sizes = len(words), len(word_chars), sum(map(word_chars.count, "#*$%&|<>"))
        failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
        yield doc_id, *sizes, len(lines) - len(set(lines)), len(
            repeated_positions
        ), failed


def test_statistics_for_edge_case_texts_and_threshold_boundaries(spark):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 49),
        generate_text(0, 50),
        half_repeated,
        half_repeated + " a" * 4,
    ]
    actual_df = with_statistics(make_corpus(spark, texts)).select(
        *BASE_COLUMNS, "base_failed"
    )
    assert_same_rows(actual_df, reference_statistics(texts))


def test_quality_verdicts_match_sample_labels(spark, sample_dir, sample_texts):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    assert_same_rows(
        verdicts_df.select(*BASE_COLUMNS, "base_failed"),
        reference_statistics(sample_texts),
    )
    assert verdicts_df.filter("base_failed and kept").isEmpty()
    verdict_by_doc = dict(
        collect_tuples(verdicts_df.filter("not base_failed").select("doc_id", "kept"))
    )
    labels = [
        row
        for row in read_rows(sample_dir, "labels")
        if row["doc_id"] in verdict_by_doc
    ]
    for quality in (0, 1):
        verdicts = [
            verdict_by_doc[row["doc_id"]] for row in labels if row["quality"] == quality
        ]
        assert np.mean(verdicts) == pytest.approx(quality, abs=0.03)


def test_outliers_are_detected_per_source(spark):
    def generate_tabular_text(seed):
        rng = random.Random(seed)
        words = generate_varied_text(seed).split()
        return " ".join(f"{word} {rng.randrange(10**5)}" for word in words)

    inliers = [("web", generate_varied_text(n)) for n in range(200)] + [
        (None, generate_tabular_text(n)) for n in range(80)
    ]
    inliers += [("too small for an estimate", generate_varied_text(0))]
    outliers = [("web", generate_tabular_text(n)) for n in range(25)] + [
        ("web", generate_tabular_text(0))
    ] * 999
    outliers += [
        (None, generate_varied_text(0)),
        ("too small for an estimate", generate_tabular_text(0)),
    ]
    rows = [
        (n, text, "en", source, 0)
        for n, (source, text) in enumerate(inliers + outliers)
    ]
    assert_same_rows(
        drop_low_quality(make_df(spark, DOCUMENTS_SCHEMA, rows)), rows[: len(inliers)]
    )


def reference_covariance(subset, support_fraction):
    return np.cov(subset.T, bias=True) / scatter.truncated_variance_ratio(
        support_fraction, subset.shape[1]
    )


def reference_distances(vectors, subset):
    centered = vectors - subset.mean(axis=0)
    return (centered @ np.linalg.inv(reference_covariance(subset, 0.6)) * centered).sum(
        axis=1
    )


def reference_reweighted_estimates(vectors, subset):
    cutoff = scatter.chi_square_quantile(0.975, subset.shape[1])
    inliers = vectors[reference_distances(vectors, subset) <= cutoff]
    return inliers.mean(axis=0), reference_covariance(inliers, 0.975)


@pytest.mark.usefixtures("as_if_large")
def test_mcd_recovers_distribution_with_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 300, 0], [300, 400, 0], [0, 0, 100]])
    inliers = rng.multivariate_normal([10, -20, 0], covariance, 8000)
    vectors = np.vstack([inliers, rng.normal([90, -100, 0], 15, (2000, 3))])
    vectors_df = make_df(
        spark,
        "group string, vector array<double>",
        [("g", v) for v in vectors.tolist()],
    )
    model_df = mcd.fit_mcd(vectors_df, dimensions=3)
    (estimate,) = collect_dicts(model_df)
    whitening = np.reshape(estimate["whitening"], (3, 3))
    assert estimate["center"] == pytest.approx([10, -20, 0], abs=1)
    # Outliers widen the reweighting cutoff, so it keeps more inliers than the consistency factor assumes.
    actual = np.linalg.inv(whitening.T @ whitening)
    assert actual == pytest.approx(1.05 * np.cov(inliers.T), abs=8)
    subset = inliers[:6000]
    for _ in range(50):
        subset = vectors[np.argsort(reference_distances(vectors, subset))[:6000]]
    assert actual == pytest.approx(
        reference_reweighted_estimates(vectors, subset)[1], abs=4
    )

    joined_df = vectors_df.limit(5).join(model_df, "group")
    squared_distance = mcd.squared_distance(
        joined_df.vector, joined_df.center, joined_df.whitening
    )
    for vector, actual in collect_tuples(joined_df.select("vector", squared_distance)):
        whitened = whitening @ np.subtract(vector, estimate["center"])
        assert actual == pytest.approx(whitened @ whitened)


def test_mcd_resists_masking_by_tight_outlier_cluster(spark):
    rng = np.random.default_rng(0)
    inliers = rng.normal(0, 3, (1000, 7))
    outliers = rng.normal(20, 0.01, (500, 7))
    rows = [("only", vector) for vector in np.concatenate([inliers, outliers]).tolist()]
    model = mcd.fit_mcd(
        make_df(spark, "group string, vector array<double>", rows), 7
    ).first()
    whitening = np.reshape(model.whitening, (7, 7))
    assert np.abs(model.center).max() < 0.5
    assert np.linalg.norm((outliers - model.center) @ whitening.T, axis=1).min() > 10


def fit_groups(spark, **groups: np.ndarray) -> dict[str, dict]:
    rows = [
        (name, vector)
        for name, vectors in groups.items()
        for vector in vectors.tolist()
    ]
    dimensions = len(rows[0][1])
    model_df = mcd.fit_mcd(
        make_df(spark, "group string, vector array<double>", rows), dimensions
    )
    estimates = {row["group"]: row for row in collect_dicts(model_df)}
    for row in estimates.values():
        whitening = np.reshape(row["whitening"], (dimensions, dimensions))
        row["covariance"] = np.linalg.inv(whitening.T @ whitening)
    return estimates


def test_small_groups_match_exhaustive_search_at_any_scale(spark):
    rng = np.random.default_rng(0)
    groups = {
        f"g{n}": rng.standard_t(5, (15, 2)) @ [[10.0**n, 1], [0, 1]]
        for n in range(-4, 5)
    }
    for name, estimate in fit_groups(spark, **groups).items():
        vectors = groups[name]
        subsets = (vectors[list(indices)] for indices in combinations(range(15), 9))
        best_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
        min_log_determinant = np.linalg.slogdet(
            reference_covariance(best_subset, 0.6)
        ).logabsdet
        center, covariance = reference_reweighted_estimates(vectors, best_subset)
        assert estimate["log_determinant"] == pytest.approx(min_log_determinant)
        assert estimate["center"] == pytest.approx(center)
        assert estimate["covariance"] == pytest.approx(covariance)


def test_singular_covariance_is_regularized_to_max_condition_number(spark):
    x = np.arange(50.0)
    groups = {"line": np.column_stack([x, x]), "single": np.ones((1, 2))}
    estimates = fit_groups(spark, constant=np.column_stack([x, 0 * x]), **groups)
    assert np.linalg.cond(estimates["line"]["covariance"]) == pytest.approx(
        scatter.MAX_CONDITION_NUMBER
    )
    assert len(estimates) == 3 and all(
        np.isfinite(row["whitening"]).all() for row in estimates.values()
    )


def test_rejects_multivariate_outlier_with_typical_individual_features(spark):
    def make_text(seed, capital_interval, period_interval):
        words = enumerate(
            generate_varied_text(seed, 600).lower().replace(".", "").split(" ")
        )
        punctuated = ((n, word + "." * (n % period_interval == 0)) for n, word in words)
        return " ".join(
            word if n % capital_interval else word.capitalize()
            for n, word in punctuated
        )

    inliers = [make_text(seed, 6 + seed % 20, 6 + seed % 20) for seed in range(200)]
    verdicts_df = judge_quality(
        make_corpus(spark, [*inliers, make_text(0, 10, 20)])
    ).orderBy("doc_id")
    verdicts, vectors = zip(
        *collect_tuples(verdicts_df.select("kept", _feature_vector()))
    )
    assert verdicts == (True,) * 200 + (False,)
    assert (
        np.abs(vectors[-1] - np.mean(vectors, axis=0)) < 2.5 * np.std(vectors, axis=0)
    ).all()
