"""Feature importances for the numeric risk score, from a shallow random forest regressor."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.models.classifier import rank_feature_importances
from cohortrisk.models.examples import feature_vector, build_weighted_examples
from cohortrisk.models.learners import Forest
from cohortrisk.plans.training import filter_complete_rows

SHALLOW_FOREST = Forest(max_depth=5)


def compute_feature_importances(
    df: DataFrame, features: Sequence[str], target: str, forest: Forest = SHALLOW_FOREST
) -> DataFrame:
    """Return each feature's normalised variance reduction, with ``n_rows`` and ``r_squared``.

    Rows with a missing feature or target are excluded. If the target is constant, all
    importances are 0 and ``r_squared`` is null.
    """
    complete_df = filter_complete_rows(df, [*features, target])
    has_variance = F.min(target) < F.max(target)
    [(n_rows, variance)] = complete_df.agg(
        F.count("*"), F.when(has_variance, F.var_pop(target))
    ).collect()
    importances = [0.0] * len(features)
    r_squared = None
    if variance:
        examples = build_weighted_examples(
            complete_df, [*features, target], forest.layout
        )
        train_df = examples.select(
            "*", feature_vector(F.array(*features), len(features))
        )
        model = forest.regressor(target).fit(train_df)
        squared_error = F.pow(F.col("prediction") - F.col(target), 2)
        [(sum_squared_error,)] = (
            model.transform(train_df).agg(F.sum(squared_error)).collect()
        )
        importances = model.featureImportances.toArray()
        r_squared = 1 - sum_squared_error / (variance * n_rows)
    fit_stats = {
        "n_rows": F.lit(n_rows).cast("long"),
        "r_squared": F.lit(r_squared).cast("double"),
    }
    ranked = rank_feature_importances(df.sparkSession, features, importances)
    return ranked.withColumns(fit_stats).where("n_rows > 0")
