"""Test cross-panel models against optimality conditions and brute-force references."""

import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from macroloom.models import clusters, outlook, peers
from macroloom.models.experiments import load_experiment
from macroloom.queries import cycles
from macroloom.queries.features import macro_features
from macroloom.queries.features_sql import MACRO_FEATURES
from macroloom.queries.series_sql import SERIES_CHANGES
from macroloom.schemas import NUMERIC_FEATURES
from tests.helpers import assert_same_rows, month, collect_rows, run_sql


def load_training_examples(data_dir, feature_cols, label_col):
    """Return keys, features (intercept first) and 12-month-ahead labels for rows with complete features."""
    sql = f"""
        WITH f AS MATERIALIZED ({MACRO_FEATURES})
        SELECT (a.panel_id, a.month_start), [1, {", ".join(f"a.{name}" for name in feature_cols)}] AS x,
               b.{label_col}
        FROM f a LEFT JOIN f b
            ON a.panel_id = b.panel_id AND b.month_start = a.month_start + INTERVAL 12 MONTH
        WHERE list_count(x) = len(x)"""
    keys, x, y = zip(*run_sql(data_dir, sql).fetchall())
    return keys, np.array(x), np.array(y, dtype=float)


def make_features_df(spark, points, regimes=None):
    """Build a single-panel DataFrame with all numeric features set to each month's given value."""
    rows = [
        (
            1,
            month(t, 2010),
            *[float(x)] * 7,
            int(regimes[t]) if regimes is not None else 0,
        )
        for t, x in enumerate(points)
    ]
    numeric_fields = ", ".join(f"{name} double" for name in NUMERIC_FEATURES)
    schema = (
        f"panel_id bigint, month_start date, {numeric_fields}, recession_regime int"
    )
    return spark.createDataFrame(rows, schema)


def test_recession_probability_minimizes_penalized_loss(spark, data_dir):
    keys, x, labels = load_training_examples(
        data_dir, outlook.RECESSION_INPUTS, "recession_regime"
    )
    train_mask = ~np.isnan(labels) & [
        month_start.year < 2019 for _, month_start in keys
    ]
    predictions = {
        row[:2]: row[2:]
        for row in collect_rows(cycles.recession_probability(spark, data_dir))
    }
    assert len(predictions) == len(keys)
    actual_labels, actual_train_mask, probs = np.array(
        [predictions[key] for key in keys], dtype=float
    ).T
    np.testing.assert_array_equal(actual_labels, labels)
    np.testing.assert_array_equal(actual_train_mask, train_mask)

    weights = np.linalg.lstsq(x, np.log(probs / (1 - probs)))[0]
    np.testing.assert_allclose(1 / (1 + np.exp(-x @ weights)), probs, atol=1e-10)
    gradient = (probs - labels)[train_mask] @ x[train_mask] + weights * [0, 1, 1, 1]
    np.testing.assert_allclose(gradient, 0, atol=1e-6)


def test_saved_recession_model_reproduces_scores(spark, awkward_dir, folder):
    features = macro_features(spark, awkward_dir)
    fitted = outlook.recession_probability(features)
    fitted.experiment.save(folder)
    experiment = load_experiment(folder)
    logit_expr = outlook.linear_score(
        experiment["model"]["weights"], experiment["inputs"]
    )
    rescored_df = features.selectExpr(
        "panel_id", "month_start", f"1 / (1 + exp(-({logit_expr}))) AS chance"
    )
    assert_same_rows(
        collect_rows(rescored_df.dropna()),
        collect_rows(fitted.rows.drop("label", "is_training")),
    )

    held_out = collect_rows(
        fitted.rows.filter("NOT is_training").dropna(), "label", "probability"
    )
    loss = -np.mean([np.log(prob if label else 1 - prob) for label, prob in held_out])
    assert experiment["metrics"]["held_out_log_loss"] == pytest.approx(loss)


def test_recession_probability_is_null_with_single_class(spark):
    fitted = outlook.recession_probability(make_features_df(spark, range(40)))
    assert collect_rows(fitted.rows, "probability") == [(None,)] * 40


def test_recession_probability_converges_on_separable_data_with_outlier(spark):
    points = np.random.default_rng(0).normal(0, 5, 100)
    points[3] = 1e5
    fitted = outlook.recession_probability(
        make_features_df(spark, points, np.roll(points > 0, 12))
    )
    labels, probs = np.array(
        collect_rows(fitted.rows.filter("is_training"), "label", "probability")
    ).T
    assert probs.sum() == pytest.approx(labels.sum())
    assert np.mean(probs.round() == labels) > 0.95


def test_inflation_forecast_matches_least_squares_fit_on_earlier_years(spark, data_dir):
    keys, x, labels = load_training_examples(
        data_dir, outlook.INFLATION_INPUTS, "inflation_yoy"
    )
    train_mask = ~np.isnan(labels) & [
        month_start.year < 2019 for _, month_start in keys
    ]
    predictions = x @ np.linalg.lstsq(x[train_mask], labels[train_mask])[0]
    expected = [
        (*key, label, prediction)
        for key, label, prediction in zip(keys, labels, predictions)
        if key[1].year >= 2020 and not np.isnan(label)
    ]
    assert expected
    assert_same_rows(
        collect_rows(cycles.inflation_forecast_model(spark, data_dir)), expected, 1e-8
    )


def test_inflation_forecast_with_collinear_inputs_or_no_training_rows(spark):
    features = make_features_df(spark, range(140))
    rows = collect_rows(
        outlook.inflation_forecast(features).rows, "actual", "predicted"
    )
    assert_same_rows(rows, [(float(x), float(x)) for x in range(132, 140)])
    untrained = outlook.inflation_forecast(
        features.filter("month_start >= '2019-01-01'")
    )
    assert collect_rows(untrained.rows, "predicted") == [(None,)] * 8


def test_regime_clusters_converge_and_beat_quartile_baselines(spark, data_dir):
    keys, x, _ = load_training_examples(
        data_dir, clusters.CLUSTER_INPUTS, "inflation_yoy"
    )
    points = np.clip((x[:, 1:] - x[:, 1:].mean(axis=0)) / x[:, 1:].std(axis=0), -3, 3)
    assignments = {
        row[:2]: row[2] for row in collect_rows(cycles.regime_clusters(spark, data_dir))
    }
    cluster_ids = np.array([assignments[key] for key in keys])
    assert len(assignments) == len(keys) and set(cluster_ids) == {0, 1, 2, 3}

    groups = [points[cluster_ids == cluster] for cluster in range(4)]
    distances = [
        np.linalg.norm(points - group.mean(axis=0), axis=1) for group in groups
    ]
    assert np.mean(np.argmin(distances, axis=0) == cluster_ids) >= 0.95

    def compute_inertia(point_groups):
        return sum(
            np.square(group - group.mean(axis=0)).sum() for group in point_groups
        )

    for coordinate in points.T:
        assert compute_inertia(groups) <= compute_inertia(
            np.array_split(points[coordinate.argsort()], 4)
        )


@pytest.mark.parametrize(
    ("points", "n_used"),
    [([], 0), ([5] * 9, 1), ([1, 2] * 9, 2), ([0] * 300 + [0.1, 0.2, 0.3], 2)],
)
def test_regime_cluster_count_is_limited_by_distinct_points(spark, points, n_used):
    assignments = collect_rows(
        clusters.fit_regime_clusters(make_features_df(spark, points)).rows, "cluster_id"
    )
    assert (len(assignments), len(set(assignments))) == (len(points), n_used)


def test_regime_clusters_separate_rare_points_and_saved_model_reproduces_assignments(
    spark, folder
):
    features = make_features_df(spark, [0] * 30 + [-1, 1, 2])
    fitted = clusters.fit_regime_clusters(features)
    fitted.experiment.save(folder)
    model = load_experiment(folder)["model"]
    points = clusters.standardize_features(
        features, model["means"], model["deviations"]
    )
    reassigned_df = points.selectExpr(
        "panel_id", "month_start", clusters.nearest(model["centres"])
    )
    assert collect_rows(reassigned_df) == collect_rows(fitted.rows)
    assert len(set(collect_rows(fitted.rows, "cluster_id"))) == 4


def load_stored_changes(data_dir, series_id, column):
    sql = f"""SELECT panel_id, month_start, {column} FROM ({SERIES_CHANGES})
              WHERE series_id = '{series_id}' AND {column} IS NOT NULL"""
    return run_sql(data_dir, sql).fetchall()


def filter_by_min_length(changes):
    panels = defaultdict(dict)
    for panel, month_start, change in sorted(changes):
        panels[panel][month_start] = change
    return {panel: values for panel, values in panels.items() if len(values) >= 60}


def groups_by_brute_force(changes):
    panels = filter_by_min_length(changes)
    groups = {panel: {panel} for panel in panels}
    degrees = Counter()
    for a, b in combinations(panels, 2):
        overlap = np.array(
            [(x, panels[b][date]) for date, x in panels[a].items() if date in panels[b]]
        )
        comparable = len(overlap) >= 60 and np.ptp(overlap, axis=0).all()
        if comparable and np.corrcoef(overlap.T)[0, 1] >= 0.7:
            degrees.update([a, b])
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (panel, min(group), len(group), degrees[panel])
        for panel, group in groups.items()
    ]


def pairs_by_brute_force(changes):
    panels = {
        panel: x
        for panel, x in filter_by_min_length(changes).items()
        if any(x.values())
    }
    norms = {panel: np.linalg.norm(list(x.values())) for panel, x in panels.items()}
    cosines = {
        (a, b): sum(x * panels[b].get(date, 0) for date, x in panels[a].items())
        / norms[a]
        / norms[b]
        for a, b in combinations(panels, 2)
    }
    return {pair: cosine for pair, cosine in cosines.items() if cosine >= 0.7}


@pytest.fixture(scope="module")
def many_panels():
    """Monthly changes with correlated clusters (one has a third of the panels), a long chain, and constant or late-starting panels."""
    rng = np.random.default_rng(0)
    cluster_signals = rng.standard_normal((12, 120))
    vectors = [
        cluster_signals[max(0, n % 20 - 8)] + rng.normal(0, 0.6, 120)
        for n in range(160)
    ]
    for _ in range(40):
        vectors.append(0.8 * vectors[-1] + rng.normal(0, 0.6, 120))
    vectors += [
        np.zeros(120),
        np.full(120, 0.1),
        np.r_[rng.standard_normal(40), np.full(80, 0.1)],
    ]
    vectors.append(np.r_[np.full(50, np.nan), np.full(70, 0.3)])
    vectors.append(np.r_[np.full(61, np.nan), vectors[0][61:]])
    return [
        (int(panel), month(t, 1965), float(x))
        for panel, vector in zip(rng.permutation(len(vectors)) - 50, vectors)
        for t, x in enumerate(vector)
        if not np.isnan(x) and rng.random() < 0.98
    ]


def test_comoving_groups(spark, data_dir):
    expected = groups_by_brute_force(
        load_stored_changes(data_dir, "INDPRO", "log_difference")
    )
    assert any(size > 1 for _, _, size, _ in expected)
    assert_same_rows(
        collect_rows(cycles.comoving_panel_groups(spark, data_dir)), expected
    )


def test_comoving_groups_merge_across_tiles(spark, many_panels):
    changes = spark.createDataFrame(many_panels, ["panel_id", "month_start", "change"])
    groups = peers.find_comoving_groups(changes, block_panels=25)
    assert_same_rows(collect_rows(groups), groups_by_brute_force(many_panels))


def test_comoving_groups_merge_across_slices(spark, many_panels, monkeypatch):
    monkeypatch.setattr(peers, "SLICE_PANELS", 30)
    shifted_panels = [
        (panel + 1000, date.replace(date.year + 6), x) for panel, date, x in many_panels
    ]
    changes = spark.createDataFrame(
        many_panels + shifted_panels, ["panel_id", "month_start", "change"]
    )
    expected = groups_by_brute_force(many_panels) + groups_by_brute_force(
        shifted_panels
    )
    assert_same_rows(
        collect_rows(peers.find_comoving_groups(changes, block_panels=80)), expected
    )


def test_similar_panels(spark, data_dir):
    expected = pairs_by_brute_force(
        load_stored_changes(data_dir, "DGS10", "first_difference")
    )
    actual = collect_rows(cycles.approx_similar_panels(spark, data_dir))
    assert len({row[:2] for row in actual}) == len(actual) >= 0.97 * len(expected) > 0
    assert_same_rows(actual, [(a, b, expected[a, b]) for a, b, _ in actual])


def test_lsh_has_high_recall_without_duplicate_pairs(spark, many_panels):
    changes = spark.createDataFrame(many_panels, ["panel_id", "month_start", "change"])
    actual = collect_rows(peers.find_similar_pairs(changes, block_panels=16))
    expected = pairs_by_brute_force(many_panels)
    assert len({row[:2] for row in actual}) == len(actual) >= 0.97 * len(expected)
    assert all(
        similarity == pytest.approx(expected[a, b]) for a, b, similarity in actual
    )


def test_blocks_are_packed_and_compared_without_copies(monkeypatch):
    monkeypatch.setattr(peers, "SLICE_PANELS", 32)
    values = np.random.default_rng(0).standard_normal((1024, 600))
    values[-1] = values[0]
    columns = {"month": [np.arange(600, dtype=np.int32)] * 1024, "value": list(values)}
    panels = pa.table({"block": [0] * 1024, "panel_id": range(1024), **columns})

    def measure_peak_memory(func):
        tracemalloc.start()
        try:
            return func(), tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    block, pack_peak_bytes = measure_peak_memory(lambda: peers._pack_block(panels))
    edges, compare_peak_bytes = measure_peak_memory(
        lambda: peers._compute_tile_edges(block, 0.7, 60)
    )
    assert collect_rows(edges) == [(0, 0, 1), (1023, 0, 1)]
    assert (
        pack_peak_bytes < 1.5 * values.nbytes
        and compare_peak_bytes < 0.75 * values.nbytes
    )
