"""The algorithms that can be asked for by name, and how their settings are overridden."""

from dataclasses import dataclass

from pyspark.errors import IllegalArgumentException
from pyspark.ml import Estimator, classification, clustering, regression

from fitgauge.errors import RequestError
from fitgauge.models.isotonic import PooledIsotonicRegression
from fitgauge.models.kmeans import MultiStartBisectingKMeans, MultiStartKMeans
from fitgauge.models.linear import LeastSquares
from fitgauge.models.mixture import KMeansInitGaussianMixture
from fitgauge.models.stages import matches_required_params, get_stage_params

CLASSIFICATION = "classification"
REGRESSION = "regression"
CLUSTERING = "clustering"
TASK_KINDS = (CLASSIFICATION, REGRESSION, CLUSTERING)

# Each algorithm has the settings and the defaults of its MLlib estimator.
ALGORITHMS: dict[str, dict[str, type[Estimator]]] = {
    CLASSIFICATION: {
        "logistic": classification.LogisticRegression,
        "linear_svc": classification.LinearSVC,
        "naive_bayes": classification.NaiveBayes,
        "tree": classification.DecisionTreeClassifier,
        "forest": classification.RandomForestClassifier,
        "gbt": classification.GBTClassifier,
    },
    REGRESSION: {
        "linear": regression.LinearRegression,
        "glm": regression.GeneralizedLinearRegression,
        "isotonic": regression.IsotonicRegression,
        "tree": regression.DecisionTreeRegressor,
        "forest": regression.RandomForestRegressor,
        "gbt": regression.GBTRegressor,
    },
    CLUSTERING: {
        "kmeans": clustering.KMeans,
        "bisecting_kmeans": clustering.BisectingKMeans,
        "gaussian_mixture": clustering.GaussianMixture,
    },
}

# These stand in for MLlib's estimator wherever they cover the settings asked for.
CUSTOM_ESTIMATORS = {
    "linear": LeastSquares,
    "glm": LeastSquares,
    "isotonic": PooledIsotonicRegression,
    "kmeans": MultiStartKMeans,
    "bisecting_kmeans": MultiStartBisectingKMeans,
    "gaussian_mixture": KMeansInitGaussianMixture,
}

BINARY_ONLY_ALGORITHMS = ("linear_svc", "gbt")

# Plain names for common settings. MLlib's own parameter names are accepted as well.
MLLIB_PARAM_NAMES = {
    "l2": "regParam",
    "max_iterations": "maxIter",
    "tolerance": "tol",
    "max_depth": "maxDepth",
    "trees": "numTrees",
    "distribution": "family",
}

# MLlib's default seed changes from one Python process to the next.
DEFAULT_SEED = 42

# MLlib's 1e-6 leaves softmax weights wrong in the fifth decimal; this costs a few passes more.
LOGISTIC_TOLERANCE = 1e-7

# More distinct labels than this usually means that a measured amount was given to a classifier.
MAX_CLASSES = 1_000


@dataclass(frozen=True)
class Learner:
    """An algorithm with its settings, ready to be fitted to any table."""

    algorithm: str
    family: str
    estimator: Estimator
    max_classes: int = MAX_CLASSES
    pool_rows: bool = True

    @property
    def is_named(self) -> bool:
        """False for a caller's own estimator, which is fitted to the rows exactly as it is."""
        return self.algorithm in ALGORITHMS[self.family]

    @property
    def needs_non_negative_features(self) -> bool:
        is_bayes = isinstance(self.estimator, classification.NaiveBayes)
        return is_bayes and self.estimator.getModelType() != "gaussian"

    @property
    def needs_two_classes(self) -> bool:
        kinds = tuple(
            ALGORITHMS[CLASSIFICATION][name] for name in BINARY_ONLY_ALGORITHMS
        )
        return isinstance(self.estimator, kinds)

    def fitter(self) -> Estimator:
        """The estimator that does the fitting."""
        stand_in = CUSTOM_ESTIMATORS.get(self.algorithm)
        settings = get_stage_params(self.estimator)
        if stand_in and matches_required_params(settings, stand_in.assumes):
            return stand_in(**{name: settings[name] for name in stand_in.defaults})
        return self.estimator


def learner(
    algorithm: str | Estimator,
    family: str | None = None,
    /,
    *,
    max_classes: int = MAX_CLASSES,
    pool_rows: bool = True,
    **settings,
) -> Learner:
    """Set up an algorithm, given by name or as any ``pyspark.ml`` estimator.

    ``family`` may be left out where the name or the estimator's class tells it. ``settings``
    override the defaults, as in ``learner("forest", "regression", trees=50, maxBins=64)``. An
    estimator that is passed in is copied, never changed, and gets ``features`` and ``label``.

    A classifier refuses more than ``max_classes`` labels. Trees and boosting first merge the rows
    that share all their bins; ``pool_rows=False`` skips that shuffle and gives the same model,
    which pays on tables so wide that hardly any rows merge.
    """
    if not isinstance(max_classes, int) or not isinstance(pool_rows, bool):
        raise RequestError(
            "max_classes takes a whole number, and pool_rows true or false"
        )
    family = _infer_family(algorithm) if family is None else family
    if family not in TASK_KINDS:
        raise RequestError(
            f"family must be one of {', '.join(TASK_KINDS)}; got {family!r}"
        )
    if isinstance(algorithm, Estimator):
        own = _configure_estimator(algorithm.copy(), settings)
        return Learner(type(algorithm).__name__, family, own, max_classes)
    if algorithm not in ALGORITHMS[family]:
        known = ", ".join(ALGORITHMS[family])
        raise RequestError(f"no {family} algorithm {algorithm!r}; choose from {known}")
    estimator = ALGORITHMS[family][algorithm]()
    defaults = {"seed": DEFAULT_SEED} if estimator.hasParam("seed") else {}
    if algorithm == "logistic":
        defaults["tol"] = LOGISTIC_TOLERANCE
    estimator = _configure_estimator(estimator, defaults | settings)
    return Learner(algorithm, family, estimator, max_classes, pool_rows)


def as_learner(algorithm: str | Estimator | Learner) -> Learner:
    return algorithm if isinstance(algorithm, Learner) else learner(algorithm)


def _infer_family(algorithm: str | Estimator) -> str:
    if isinstance(algorithm, (classification.Classifier, classification.OneVsRest)):
        return CLASSIFICATION
    if isinstance(algorithm, regression.Regressor):
        return REGRESSION
    kinds = [
        family
        for family, known in ALGORITHMS.items()
        if algorithm in known or type(algorithm) in known.values()
    ]
    if len(kinds) != 1:
        raise RequestError(f"cannot tell the family of {algorithm!r}; name it")
    return kinds[0]


def _configure_estimator(estimator: Estimator, settings: dict) -> Estimator:
    is_boosted = isinstance(
        estimator, (classification.GBTClassifier, regression.GBTRegressor)
    )
    names = (
        MLLIB_PARAM_NAMES | {"trees": "maxIter"} if is_boosted else MLLIB_PARAM_NAMES
    )
    for setting, value in settings.items():
        name = names.get(setting, setting)
        if not estimator.hasParam(name):
            raise RequestError(f"{type(estimator).__name__} has no setting {setting!r}")
        try:
            estimator.set(estimator.getParam(name), value)
        except (TypeError, ValueError) as error:
            raise RequestError(f"bad value for {setting!r}: {error}") from error
    for name in ("weightCol", "offsetCol", "validationIndicatorCol"):
        if estimator.hasParam(name) and estimator.isDefined(name):
            raise RequestError(
                f"{name} is not supported: a fit reads only features and label"
            )
    try:
        # Copying hands the values to the JVM, where MLlib checks their ranges.
        return estimator.copy()
    except IllegalArgumentException as error:
        raise RequestError(f"bad value: {error}") from error
