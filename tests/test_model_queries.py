"""End-to-end tests of the modelling jobs: invariants hold and models beat a random baseline on held-out data."""

from math import ceil

import numpy as np
import pyarrow.compute as pc
import pytest

from axlecast.domain import FEATURES, HORIZONS, MONTH_HORIZON
from axlecast.jobs import training
from axlecast.models.boosting import BoostingParams
from axlecast.models.early_stopping import find_best_round, find_stopping_round
from axlecast.queries import modelling, streams
from axlecast.queries.definitions import load_sql_definition
from axlecast.queries.features import store_training_table
from axlecast.session import run_concurrently
from axlecast.sources.schemas import FLEET_SOURCES, LABELS
from tests.by_hand import reference_average_precision, reference_best_threshold
from tests.comparison import assert_same_rows, run_sql
from tests.running import run_ahead

QUERIES = [
    modelling.stratified_folds,
    modelling.train_and_evaluate,
    modelling.cross_validate,
    modelling.tune_and_select_model,
    modelling.roll_forecast_forward,
    modelling.evaluate_saved_model,
    modelling.early_stopping_curve,
    modelling.prune_trials,
    modelling.explain_predictions,
    modelling.top_features,
    modelling.monthly_backtest,
    modelling.score_requests,
    modelling.explain_requests,
    modelling.forecast_end_to_end,
    streams.stream_score_requests,
]


@pytest.fixture(scope="module")
def rows_of(spark, medium_tables):
    with run_ahead(spark, medium_tables, QUERIES) as get_result:
        yield get_result


@pytest.fixture(params=[horizon.name for horizon in HORIZONS])
def horizon_rows(request, rows_of):
    return (
        lambda query: rows_of(query).to_pandas().query(f"horizon == '{request.param}'")
    )


@pytest.fixture(scope="module")
def requests(medium_tables):
    return (
        run_sql(load_sql_definition("scoring_table"), medium_tables)
        .to_pandas()
        .set_index("seq")
    )


def assert_beats_random_baseline(predictions):
    assert (
        reference_average_precision(predictions.probability, predictions.label)
        >= 3 * predictions.label.mean()
        > 0
    )


def test_training(horizon_rows):
    rows = horizon_rows(modelling.train_and_evaluate)
    folds = horizon_rows(modelling.stratified_folds)
    assert len(rows.merge(folds)) == len(rows) == len(folds)
    valid = rows[rows.subset == "valid"]
    assert set(rows.threshold) == {
        reference_best_threshold(valid.probability, valid.label)
    }
    assert (rows.decision == (rows.probability > rows.threshold)).all()
    assert rows.probability.between(0, 1).all()
    assert_beats_random_baseline(rows[rows.subset != "train"])


def test_saved_model_evaluation(horizon_rows):
    predictions = horizon_rows(modelling.train_and_evaluate)
    report = horizon_rows(modelling.evaluate_saved_model)
    assert sorted(report.subset) == ["test", "valid"]
    for row in report.itertuples():
        rows = predictions[predictions.subset == row.subset]
        confusion = [
            ((rows.decision == pred) & (rows.label == actual)).sum()
            for pred in (1, 0)
            for actual in (1, 0)
        ]
        assert [row.tp, row.fp, row.fn, row.tn] == confusion
        assert (row.row_count, row.positives, row.reload_difference) == (
            len(rows),
            rows.label.sum(),
            0,
        )
        assert row.average_precision == pytest.approx(
            reference_average_precision(rows.probability, rows.label)
        )


def test_early_stopping_curve(horizon_rows):
    rows = horizon_rows(modelling.early_stopping_curve).sort_values("round_no")
    curve = list(rows.valid_ap)
    assert list(rows.round_no) == list(range(1, find_stopping_round(curve) + 1))
    assert list(rows.round_no[rows.is_best]) == [find_best_round(curve)]
    first_fold = horizon_rows(modelling.stratified_folds).query("fold == 0")
    held_out = horizon_rows(modelling.train_and_evaluate).merge(first_fold)
    assert reference_average_precision(
        held_out.probability, held_out.label
    ) == pytest.approx(max(curve))


def test_cross_validation(horizon_rows):
    rows = horizon_rows(modelling.cross_validate)
    folds = horizon_rows(modelling.stratified_folds).dropna()
    assert len(rows.merge(folds)) == len(rows) == len(folds)
    scores = {
        fold: reference_average_precision(group.probability, group.label)
        for fold, group in rows.groupby("fold")
    }
    np.testing.assert_allclose(rows.fold_ap, rows.fold.map(scores))
    np.testing.assert_allclose(
        rows.objective, np.mean([*scores.values()]) - np.std([*scores.values()])
    )
    assert_beats_random_baseline(rows)


def test_tuning(horizon_rows):
    rows = horizon_rows(modelling.tune_and_select_model).sort_values("trial")
    assert list(rows.trial) == [0, 1, 2]
    assert rows.learning_rate.is_unique and rows.learning_rate.between(0.001, 0.1).all()
    assert rows.depth.isin([6, 7]).all()
    assert list(rows.valid_scores.map(len)) == [
        1 if pruned else 5 for pruned in rows.pruned
    ]
    assert (rows.objective.isna() == rows.pruned).all()
    assert rows.objective.count() >= 2
    (selected,) = rows[rows.selected].itertuples()
    assert selected.objective == rows.objective.max()
    assert selected.objective == pytest.approx(
        selected.valid_scores.mean() - selected.valid_scores.std()
    )


def test_pruning(horizon_rows):
    remaining = list(range(9))
    rows = horizon_rows(modelling.prune_trials)
    for stage, trials in rows.groupby("stage"):
        assert sorted(trials.trial) == remaining
        assert set(trials.rounds) == {3**stage}
        ranked = trials.sort_values(["valid_ap", "trial"], ascending=[False, True])
        remaining = sorted(ranked.trial.head(ceil(len(trials) / 3)))
        assert sorted(trials.trial[trials.kept]) == remaining
    assert len(rows) == 9 + 3 + 1
    assert len(rows[["trial", "depth", "learning_rate"]].drop_duplicates()) == 9


def test_attributions_sum_to_model_score(horizon_rows):
    rows = horizon_rows(modelling.explain_predictions)
    predictions = horizon_rows(modelling.train_and_evaluate)
    assert (
        len(rows.merge(predictions, on=["seq", "probability"]))
        == len(rows)
        == len(predictions)
    )
    np.testing.assert_allclose(
        rows.base_value + np.stack(rows.attributions).sum(axis=1),
        rows.log_odds,
        atol=1e-9,
    )
    np.testing.assert_allclose(rows.probability, 1 / (1 + np.exp(-rows.log_odds)))


def test_top_features(horizon_rows):
    explanations = horizon_rows(modelling.explain_predictions).merge(
        horizon_rows(modelling.stratified_folds)
    )
    importances = np.abs(
        np.stack(explanations.attributions[explanations.subset == "test"])
    ).mean(axis=0)
    top_indices = np.argsort(-importances, kind="stable")[:15]
    rows = horizon_rows(modelling.top_features).sort_values("place")
    assert list(rows.place) == list(range(1, 16))
    assert list(rows.feature) == [FEATURES[index] for index in top_indices]
    np.testing.assert_allclose(rows.importance, importances[top_indices])
    assert {"max_ost_prob", "ost_percent"} & set(rows.feature.head(3))


def test_backtest(rows_of, medium_tables):
    rows = rows_of(modelling.monthly_backtest).to_pandas()
    labels = (
        run_sql(load_sql_definition("training_table"), medium_tables)
        .to_pandas()
        .query("target_month in (0, 1)")
    )
    assert sorted(rows.seq) == sorted(
        labels.seq[labels.label_month > labels.label_month.min()]
    )
    for month, scored in rows.groupby("label_month"):
        assert set(scored.train_rows) == {(labels.label_month < month).sum()}
        assert_beats_random_baseline(scored)


def test_scoring(rows_of, requests):
    rows = rows_of(modelling.score_requests).to_pandas().set_index("seq")
    assert sorted(rows.index) == sorted(requests.index)
    nearly_due = requests.ost_percent < 0.05
    missing_features = requests.feature_month.isna()
    for horizon in HORIZONS:
        probability = rows[horizon.score]
        assert (rows[horizon.target] == (probability > horizon.threshold)).all()
        assert probability[nearly_due].mean() > 2 * probability[~nearly_due].mean()
        assert (
            probability[missing_features].nunique() == 1
            and not rows[horizon.target][missing_features].any()
        )


def test_streaming_scores_match_batch_scores(rows_of):
    assert_same_rows(
        rows_of(streams.stream_score_requests), rows_of(modelling.score_requests)
    )


def test_request_explanations(rows_of, requests):
    rows = rows_of(modelling.explain_requests).to_pandas().sort_values(["seq", "place"])
    scored = rows_of(modelling.score_requests).to_pandas()
    assert (
        len(rows.merge(scored, on=["seq", "p_month"])) == len(rows) == 3 * len(requests)
    )
    for seq, explanation in rows.groupby("seq"):
        assert list(explanation.place) == [1, 2, 3] and explanation.feature.is_unique
        assert explanation.attribution.is_monotonic_decreasing
        np.testing.assert_allclose(
            explanation.feature_value,
            requests.loc[seq, explanation.feature].astype(float),
        )


def test_end_to_end_forecast_uses_per_model_thresholds(rows_of):
    expected = rows_of(modelling.score_requests).to_pandas()
    thresholds = (
        rows_of(modelling.train_and_evaluate)
        .to_pandas()
        .groupby("horizon")
        .threshold.first()
    )
    for horizon in HORIZONS:
        expected[horizon.target] = (
            expected[horizon.score] > thresholds[horizon.name]
        ).astype(int)
    actual = rows_of(modelling.forecast_end_to_end).to_pandas()
    assert sorted(map(str, actual.values)) == sorted(
        map(str, expected[actual.columns].values)
    )


def test_monthly_runs_log_point_in_time_features(rows_of, medium_tables):
    def union_with_exports(source):
        overrides = {"seq": f"seq + (SELECT max(seq) FROM {source.name})"}
        overrides["month"] = "month_date" if source.is_csv else "month"
        columns = ", ".join(overrides.get(name, name) for name in source.columns)
        export_sql = f"SELECT {columns} FROM ({load_sql_definition('admitted_exports')}) WHERE source = '{source.name}'"
        return run_sql(
            f"SELECT {', '.join(source.columns)} FROM {source.name} UNION ALL {export_sql}",
            medium_tables,
        )

    log = rows_of(modelling.roll_forecast_forward)
    feature_cols = ["wagnum", *FEATURES]
    extended_sources = {
        source.name: union_with_exports(source) for source in FLEET_SOURCES
    }
    for month, last_day, sources in [
        (3, "2023-02-28", {}),
        (4, "2023-03-31", extended_sources),
    ]:
        features_sql = load_sql_definition("monthly_features").replace(
            "2023-02-28", last_day
        )
        expected = run_sql(
            f"FROM ({features_sql}) WHERE last_day(month) = '{last_day}'",
            medium_tables,
            **sources,
        )
        assert_same_rows(
            log.filter(pc.equal(pc.month(log["month"]), month)).select(feature_cols),
            expected.select(feature_cols),
        )

    log = log.to_pandas()
    scored_requests = rows_of(modelling.score_requests).to_pandas()
    first_run = log[log.month == log.month.min()]
    assert (
        len(first_run.merge(scored_requests))
        == len(first_run.merge(scored_requests, on=["wagnum", "month"]))
        > 0
    )
    labels = (
        union_with_exports(LABELS)
        .to_pandas()
        .query("target_month in (0, 1) and target_day in (0, 1)")
    )
    joined = log.merge(
        labels.sort_values("seq").groupby(["wagnum", "month"]).last(),
        "left",
        ["wagnum", "month"],
    )
    np.testing.assert_array_equal(
        joined[["actual_month", "actual_day"]],
        joined[["target_month_y", "target_day_y"]],
    )
    assert_beats_random_baseline(
        log.assign(probability=log.p_month, label=log.actual_month).dropna(
            subset="label"
        )
    )


def test_stored_reports_match_returned_scores(spark, medium_tables, tmp_path):
    table_path = store_training_table(spark, medium_tables)
    output_dir = str(tmp_path)
    shallow_params = BoostingParams(depth=2, max_rounds=4)
    jobs = [
        lambda: training.train_and_evaluate(
            spark, table_path, MONTH_HORIZON, output_dir, output_dir, shallow_params
        ),
        lambda: training.cross_validate(
            spark, table_path, MONTH_HORIZON, output_dir, shallow_params
        ),
    ]
    rows, out_of_fold = run_concurrently(
        spark, lambda job: job().toArrow().to_pandas(), jobs
    )
    valid, test = (rows[rows.subset == subset] for subset in ("valid", "test"))

    def read_report(name):
        return (
            training.get_report_table(spark, output_dir, MONTH_HORIZON, name)
            .read()
            .toArrow()
            .to_pandas()
        )

    def expected_ap(predictions):
        return pytest.approx(
            reference_average_precision(predictions.probability, predictions.label)
        )

    curve = read_report("threshold_curve")
    assert len(curve) == 1_000
    assert list(curve.tp) == [
        valid.label[valid.probability > threshold].sum()
        for threshold in curve.threshold
    ]
    ap_by_subset = read_report("quality").set_index("subset").average_precision
    assert ap_by_subset.to_dict() == {
        "valid": expected_ap(valid),
        "test": expected_ap(test),
    }
    metrics = read_report("classification_report").set_index("entry")
    assert (metrics.support["1"], metrics.recall["1"]) == (
        test.label.sum(),
        test.decision[test.label == 1].mean(),
    )
    assert metrics.f1_score["accuracy"] == pytest.approx(
        (test.decision == test.label).mean()
    )

    explanations = read_report("attributions").merge(test)
    attributions = np.stack(explanations.attributions)
    assert len(explanations) == len(test)
    np.testing.assert_allclose(
        1 / (1 + np.exp(-explanations.base_value - attributions.sum(axis=1))),
        explanations.probability,
    )
    top_importances = read_report("top_features").sort_values("place").importance
    np.testing.assert_allclose(
        top_importances, np.sort(np.abs(attributions).mean(axis=0))[::-1][:15]
    )

    train_metrics = (
        read_report("cross_validation")
        .query("not held_out")
        .set_index("held_out_fold")
        .sort_index()
    )
    assert list(train_metrics.examples) == [
        (out_of_fold.fold != fold).sum() for fold in range(5)
    ]
    assert train_metrics.average_precision[0] == expected_ap(
        rows[rows.seq.isin(out_of_fold.seq[out_of_fold.fold != 0])]
    )
    np.testing.assert_allclose(
        train_metrics.mean_ap, train_metrics.average_precision.mean()
    )
