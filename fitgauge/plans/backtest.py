"""Backtest weekly retraining on point-in-time data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitgauge.functions import algebra
from fitgauge.functions.numeric import softplus
from fitgauge.models.learners import learner
from fitgauge.models.sweeps import Candidate, fit_candidates
from fitgauge.operators import curves
from fitgauge.operators.features import BINARY_LABELS, FeatureChoice, Inputs
from fitgauge.operators.revisions import latest_per_key
from fitgauge.sources.scratch import materialize
from fitgauge.sources.small import small_frame

FROZEN, RETRAINED = "frozen", "retrained"
FITS_SCHEMA = "week_start date, strategy string, n_train long, slopes array<double>, intercept double"


def weekly_backtest(
    train_df: DataFrame, revisions: DataFrame, features: FeatureChoice
) -> DataFrame:
    """Return weekly ``log_loss`` and ``area_under_roc`` for frozen and retrained logistic models.

    ``revisions`` must have ``row_id``, ``revision`` and ``sent_at``. Each observation is tested in
    the week it was first sent, using its final revision. The frozen model is fit on ``train_df``.
    The retrained model also uses each observation's latest revision as of the start of the week.
    """
    inputs = Inputs.of(train_df, features, "label", BINARY_LABELS)
    history = materialize(
        inputs.usable_rows(_build_revision_history(revisions, inputs.columns))
    )
    test_df = history.where("replaced IS NULL").withColumnRenamed(
        "first_week", "week_start"
    )
    weeks = sorted(
        row.week_start for row in test_df.select("week_start").distinct().collect()
    )

    as_of_filter = (
        "week IS NULL OR week < '{0}' AND (replaced IS NULL OR replaced >= '{0}')"
    )
    conditions = {None: "week IS NULL"} | {
        week: as_of_filter.format(week) for week in weeks
    }
    logistic = learner("logistic")
    candidates = {
        key: Candidate(logistic, features, where) for key, where in conditions.items()
    }
    combined_df = train_df.select(inputs.columns).unionByName(
        history, allowMissingColumns=True
    )
    models = fit_candidates(combined_df, candidates, keep=["week", "replaced"])

    fits = [
        (
            week,
            strategy,
            model.n_rows,
            model.stage.coefficients.tolist(),
            model.stage.intercept,
        )
        for week in weeks
        for strategy, model in ((FROZEN, models[None]), (RETRAINED, models[week]))
    ]
    joined = test_df.join(
        F.broadcast(small_frame(train_df.sparkSession, FITS_SCHEMA, fits)), "week_start"
    )
    products = (f"x[{i}] * slopes[{i}]" for i in range(len(inputs.terms)))
    scored = joined.withColumn("x", inputs.vector(joined))
    scored = scored.withColumn("score", F.expr(algebra.total(["intercept", *products])))

    by = ["week_start", "strategy"]
    loss = F.avg(softplus(F.expr("(1 - 2 * label) * score"))).alias("log_loss")
    losses = scored.groupBy(*by, "n_train").agg(F.count("*").alias("n_test"), loss)
    areas = curves.curve_areas(
        curves.curve_points(curves.prepare_ranking_input(scored, "score", by), by), by
    )
    return losses.join(areas.select(*by, "area_under_roc"), by, "left")


def _build_revision_history(revisions: DataFrame, columns: list[str]) -> DataFrame:
    """Return each observation's highest revision per ``week`` and the week it was ``replaced``.

    Revisions are deduplicated to one per week before the window, which bounds its partition size.
    """
    week = F.trunc(F.col("sent_at").cast("date"), "week").alias("week")
    dated = revisions.where("sent_at IS NOT NULL").select(
        "row_id", "revision", week, *columns
    )
    window = Window.partitionBy("row_id").orderBy(F.desc("revision"), "week")
    higher_revisions = window.rowsBetween(Window.unboundedPreceding, -1)
    all_revisions = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return latest_per_key(dated, ["row_id", "week"], "revision").select(
        *columns,
        "week",
        F.min("week").over(higher_revisions).alias("replaced"),
        F.min("week").over(all_revisions).alias("first_week"),
    )
