"""Hyperparameter tuning for binary classifiers using cross-validation."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitgauge.errors import RequestError
from fitgauge.models.sweeps import Candidate, fit_candidates
from fitgauge.operators import curves
from fitgauge.operators.profile import union_tables
from fitgauge.plans.comparison import score_with_models


def cross_validated_areas(
    df: DataFrame, candidates: Sequence[Candidate], key_col: str, n_folds: int = 3
) -> list[float | None]:
    """Return each candidate's mean ROC AUC from k-fold cross-validation.

    Rows are assigned to folds by the integer column ``key_col`` modulo ``n_folds``. The AUC is None
    if any fold is missing a class.
    """
    if n_folds < 2:
        raise RequestError("cross-validation needs at least two folds")
    folds_df = df.withColumn("_fold", F.pmod(key_col, F.lit(n_folds)))
    if (
        folds_df.where("label IN (0, 1)").select("_fold", "label").distinct().count()
        < 2 * n_folds
    ):
        return [None] * len(candidates)
    candidate_ids = range(len(candidates))
    folds = range(n_folds)
    trials = {
        (i, fold): candidates[i]._replace(
            where=f"({candidates[i].where}) AND _fold != {fold}"
        )
        for i, fold in product(candidate_ids, folds)
    }
    models = fit_candidates(folds_df, trials, keep=["_fold"])

    def score_fold(fold: int) -> DataFrame:
        fold_models = {i: models[i, fold] for i in candidate_ids}
        return score_with_models(
            fold_models, folds_df.where(F.col("_fold") == fold), "candidate"
        )

    group_cols = ["candidate", "fold"]
    scored_df = union_tables({fold: score_fold(fold) for fold in folds}, "fold")
    ranking_df = curves.prepare_ranking_input(scored_df, "score", group_cols)
    auc_rows = curves.curve_areas(
        curves.curve_points(ranking_df, group_cols), group_cols
    ).collect()
    auc_by_trial = {(row.candidate, row.fold): row.area_under_roc for row in auc_rows}
    aucs_by_candidate = (
        [auc_by_trial.get((i, fold)) for fold in folds] for i in candidate_ids
    )
    return [None if None in aucs else sum(aucs) / n_folds for aucs in aucs_by_candidate]
