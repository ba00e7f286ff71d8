"""Train, score, evaluate and compare models on large tables with Apache Spark."""

from fitgauge.errors import MissingColumnError, NoUsableRowsError, RequestError
from fitgauge.models.fitted import FittedModel
from fitgauge.models.learners import learner
from fitgauge.models.training import fit, fit_all
from fitgauge.plans.archive import Archive
from fitgauge.plans.evaluation import Evaluation, assess, evaluate
from fitgauge.plans.experiments import STANDARD_EXPERIMENTS, Experiment
from fitgauge.plans.reports import Report
from fitgauge.plans.requests import check_plan, run_plan
from fitgauge.plans.resume import ResultStore
from fitgauge.plans.suite import run_suite

__all__ = [
    "STANDARD_EXPERIMENTS",
    "Archive",
    "Evaluation",
    "Experiment",
    "FittedModel",
    "MissingColumnError",
    "NoUsableRowsError",
    "Report",
    "RequestError",
    "ResultStore",
    "assess",
    "check_plan",
    "evaluate",
    "fit",
    "fit_all",
    "learner",
    "run_plan",
    "run_suite",
]
