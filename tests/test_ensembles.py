"""Check batch scoring of tree ensembles against MLlib predictions."""

import pytest
from pyspark.errors import PythonException

from fleetlife.models.fleets import assemble_features
from fleetlife.models.learners import GBTLearner, RandomForestLearner, fit
from tests.helpers import get_query_plan, rows

FEATURES = ("x", "y")


@pytest.mark.parametrize(
    "learner",
    [
        GBTLearner(depth=3, trees=3),
        RandomForestLearner(depth=10, trees=2),
        GBTLearner(depth=0, trees=1),
    ],
)
def test_scores_all_fleets_in_one_pass_and_matches_mllib(spark, learner):
    key_exprs = ["string(id % 2) AS dataset", "1L AS unit_id", "id AS cycle"]
    train_df = spark.range(1_800).selectExpr(
        *key_exprs,
        "id % 31 - 9 AS x",
        "id % 29 * 1e-9 AS y",
        "id % 31 + id % 29 AS rul",
    )
    fleet_models = fit(learner, train_df, FEATURES)
    # Half-integer values fall exactly on the split thresholds. Fleet 2 has no model.
    feature_exprs = [
        "if(id % 11 = 0, NULL, id % 67 / 2 - 10) AS x",
        "id % 29 * 1e-9 AS y",
    ]
    test_df = spark.range(900).selectExpr(
        "id", "nullif(string(id % 4), '3') AS dataset", *feature_exprs
    )

    expected = dict.fromkeys(range(900))
    for dataset, model in fleet_models.models.items():
        fleet_df = assemble_features(
            test_df.filter(f"dataset = '{dataset}' AND x IS NOT NULL"), FEATURES
        )
        expected.update(rows(model.transform(fleet_df), "id", "prediction"))
    scored_df = fleet_models.score(test_df)
    assert dict(rows(scored_df, "id", "prediction")) == pytest.approx(
        expected, abs=1e-12
    )
    assert scored_df.columns == [
        *test_df.columns,
        "prediction",
    ] and "Union" not in get_query_plan(scored_df)
    with pytest.raises(PythonException, match="NaN"):
        fleet_models.score(
            train_df.limit(1).selectExpr("dataset", "x", "double('NaN') AS y")
        ).collect()
