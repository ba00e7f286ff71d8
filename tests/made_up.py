"""Small tables made up for the tests, with every kind of odd row that the jobs must cope with.

There are nulls, NaNs, infinities, negative zeros and ids, labels outside the classes, repeated and
late rows, and a segment, a model and a score that each hold a third of their table.
"""

from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import sigmoid

NAN, INF = float("nan"), float("inf")
NOT_FINITE = [None, NAN, INF, -INF]
SEGMENTS = ["north", "north", "north", "North", " north", "", None, "café", "café"]

PLAN = [
    ("classification", "logistic", "binary_samples", 4, None),
    ("classification", "logistic", "binary_samples", 4, "{}"),
    ("classification", "gbt", "binary_samples", 3, '{"trees": 2, "max_depth": 2}'),
    ("classification", "tree", "multiclass_samples", 10, '{"max_depth": 2}'),
    ("classification", "linear_svc", "multiclass_samples", 4, None),
    ("classification", None, "multiclass_samples", 4, None),
    ("regression", "linear", "wide_samples", 24, '{"l2": 0.1}'),
    ("regression", "linear", "regression_samples", 5, None),
    ("regression", "linear", "regression_samples", 2**31 - 1, None),
    ("regression", "linear", "regression_samples", 0, None),
    ("regression", "linear", "regression_samples", None, None),
    ("regression", "linear", "cluster_points", 2, None),
    ("regression", "linear", "Binary_Samples", 2, None),
    ("regression", "kmeans", "regression_samples", 2, None),
    ("regression", "forest", "regression_samples", 4, '{"trees": '),
    ("regression", "forest", "regression_samples", 4, '{"trees": "many"}'),
    ("regression", "forest", "regression_samples", 4, '{"colour": 1}'),
    ("regression", "forest", "regression_samples", 4, "[3]"),
    ("regression", "glm", "regression_samples", 4, '{"distribution": "binomial"}'),
    ("clustering", "kmeans", "multiclass_samples", 2, '{"k": 3}'),
    ("clustering", "kmeans", None, 2, None),
    ("Clustering", "kmeans", "cluster_points", 2, None),
    (None, None, None, None, None),
]


def write_tables(folder) -> str:
    random = np.random.default_rng(7)
    tables = {
        "binary_samples": binary_samples(random, 1500),
        "multiclass_samples": multiclass_samples(random, 1200),
        "regression_samples": regression_samples(random, 900),
        "cluster_points": cluster_points(random, 900),
        "wide_samples": wide_samples(random, 300),
        "incoming_samples": incoming_samples(random, 600),
        "embeddings": embeddings(random, 200),
        "binary_scores": binary_scores(random, 6000),
        "multiclass_scores": multiclass_scores(random, 600),
        "regression_scores": regression_scores(random, 600),
        "model_catalog": model_catalog(),
        "experiment_plan": experiment_plan(),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def inject_invalid_values(random, values, odd_values=NOT_FINITE) -> pa.Array:
    values = list(map(float, values))
    for at, odd in zip(random.permutation(len(values)), odd_values):
        values[at] = odd
    return pa.array(values, pa.float64())


def identity(random, n) -> dict:
    segments = [SEGMENTS[i] for i in random.integers(len(SEGMENTS), size=n)]
    return {"row_id": np.arange(n) * 3 - 100, "segment": pa.array(segments)}


def generate_observations(
    random, x, labels=None, odd_labels=(), order=None
) -> pa.Table:
    columns = identity(random, len(x))
    for i in order or range(x.shape[1]):
        columns[f"col_{i}"] = inject_invalid_values(
            random, x[:, i], [*NOT_FINITE, -1.0, -0.0]
        )
    if labels is not None:
        columns["label"] = inject_invalid_values(
            random, labels, [*NOT_FINITE, -0.0, *odd_labels]
        )
    return pa.table(columns)


def generate_features(random, n, d=10):
    x = random.gamma(3, 0.7, (n, d)).round(3)
    x[:, 2] = x[:, 2].round()
    x[:5] = 0
    x[5:40] = x[40:75]
    return x


def generate_binary_labels(random, x):
    return random.random(len(x)) < sigmoid(x[:, :5] @ [1.2, -1, 0.5, 0, 0.3] - 3)


def binary_samples(random, n):
    x = generate_features(random, n)
    return generate_observations(random, x, generate_binary_labels(random, x))


def multiclass_samples(random, n):
    x = generate_features(random, n)
    classes = (1.5 * x[:, :4] + random.gumbel(size=(n, 4))).argmax(axis=1)
    return generate_observations(
        random, x, np.array([0, 1, 3, 7])[classes], odd_labels=[-2.0, 0.5]
    )


def regression_samples(random, n):
    x = generate_features(random, n, 4)
    x[100:112, 3] = 2 * x[100:112, 1]
    labels = x @ [8, -3, 4, 0] + 5 * random.standard_t(4, n)
    table = generate_observations(random, x, labels, order=[2, 0, 1, 3])
    segments = table["segment"].to_pylist()
    segments[100:123] = ["dependent"] * 12 + ["five rows"] * 5 + ["six rows"] * 6
    return table.set_column(1, "segment", pa.array(segments))


def cluster_points(random, n):
    centers = np.array([[0, 0, 0, 0], [1, 8, 0, 3], [20, -5, 9, 0], [22, -5, 16, 5]])
    groups = random.choice(4, n, p=[0.4, 0.25, 0.2, 0.15])
    return generate_observations(
        random, centers[groups] + random.normal(size=(n, 4)) * [1, 1.5, 1, 0.5]
    )


def wide_samples(random, n):
    x = random.normal(0, 5, (n, 40))
    x[:, 25], x[:, 35] = 1, x[:, 7]
    kinds = [
        lambda values: inject_invalid_values(random, values),
        lambda values: inject_invalid_values(random, values).cast(pa.float32()),
        lambda values: pa.array(
            [Decimal(f"{v:.2f}") for v in values], pa.decimal128(9, 2)
        ),
        lambda values: pa.array([None, *(values[1:] > 0).tolist()]),
        lambda values: values.astype(np.int32),
        lambda values: (values * 1000).astype(np.int64),
        lambda values: values.astype(np.int16),
    ]
    columns = identity(random, n) | {
        "col_01": inject_invalid_values(random, x[:, 1]),
        "col_3_old": x[:, 3],
    }
    for i in [12, 2, 7, 1, 0, 3, 4, 5, 6, 11, 10, 9, 8, *range(39, 12, -1)]:
        columns[f"col_{i}"] = kinds[i % 7](x[:, i])
    columns["remark"] = [None if i % 5 else "note " * i for i in range(n)]
    return pa.table(
        columns
        | {
            "label": inject_invalid_values(
                random, x.sum(axis=1) + random.normal(size=n)
            )
        }
    )


def generate_timestamps(random, n) -> pa.Array:
    times = [
        datetime(2025, 3, 1) + timedelta(hours=int(h))
        for h in random.integers(240, size=n)
    ]
    return pa.array([None, None, *times[2:]], pa.timestamp("us"))


def add_duplicates(random, table) -> pa.Table:
    copies = random.integers(len(table), size=len(table) // 20)
    return table.take(random.permutation([*range(len(table)), *copies, *copies[:3]]))


def incoming_samples(random, n):
    x = generate_features(random, n)
    x[-3:, 0] = [-4, 80, 900]
    table = generate_observations(
        random, x, generate_binary_labels(random, x), odd_labels=[None] * 30 + [2.0]
    )
    table = table.set_column(0, "row_id", pa.array(np.arange(n) % (n * 4 // 5)))
    table = table.add_column(
        1, "revision", pa.array(1 + np.arange(n) // (n * 4 // 5), pa.int32())
    )
    return add_duplicates(
        random, table.add_column(2, "sent_at", generate_timestamps(random, n))
    )


def embeddings(random, n):
    labels = random.choice([0, 2, 5], n)
    vectors = random.normal(size=(n, 64)) + np.eye(64)[labels]
    vectors[:, 10] = 0.25
    odd_vectors = [None, [], [1.0] * 63, [NAN] * 64, [None] + [1.0] * 63]
    return pa.table(
        {
            "vec_id": np.arange(n),
            "embedding": pa.array(
                odd_vectors + vectors[5:].tolist(), pa.list_(pa.float32())
            ),
            "label": pa.array([*labels[:-2].tolist(), None, -1], pa.int32()),
        }
    )


def log(random, models, labels, predictions, **scores) -> pa.Table:
    n, odd = len(models), [*NOT_FINITE, *NOT_FINITE]
    columns = {
        "score_id": np.arange(n) + 2**40,
        "model_id": models,
        "segment": identity(random, n)["segment"],
        "scored_at": generate_timestamps(random, n),
        "label": inject_invalid_values(random, labels, odd),
        "prediction": inject_invalid_values(random, predictions, [*odd, -0.0]),
    }
    return add_duplicates(random, pa.table(columns | scores))


def binary_scores(random, n):
    """Model 1 is hot, 2 codes -1/1, 3 gives one score, 4 sees one class and 5 has no labels.

    The positives of model 6 have neither prediction nor score.
    """
    models = random.choice([1, 1, 1, 1, 2, 3, 3, 3, 3, 4, 5, 6], n)
    raw = np.where(models == 3, 0.0, random.normal(size=n))
    raw = np.where(models == 2, raw.round(1), raw)
    labels = (random.random(n) < sigmoid(2 * raw - 1)) | (models == 4)
    raw = np.where((models == 6) & labels, NAN, raw)
    predictions = np.where(np.isnan(raw), NAN, raw > 0)
    labels, predictions = (
        np.where(models == 2, 2.0 * v - 1, v) for v in (labels, predictions)
    )
    scores = {
        "probability": inject_invalid_values(random, sigmoid(raw)),
        "raw_score": inject_invalid_values(random, raw**5),
    }
    return log(
        random, models, np.where(models == 5, NAN, labels), predictions, **scores
    )


def multiclass_scores(random, n):
    chances = random.dirichlet(np.ones(4), n).round(1)
    labels = (chances + random.normal(0, 0.2, (n, 4)))[:, :3].argmax(axis=1)
    lists = [None, [], [0.5], [None, NAN, 0.2, INF], *chances[4:].tolist()]
    predictions = chances[:, 1:].argmax(axis=1) + 1
    return log(
        random,
        random.choice([11, 12], n),
        labels,
        predictions,
        probability=pa.array(lists),
    )


def regression_scores(random, n):
    """Model 22 has a constant label, 23 huge values of small spread and 24 no error."""
    models = random.choice([21, 22, 23, 24], n)
    labels = np.where(
        models == 22, 0.1, random.normal(size=n) * 100 + (models == 23) * 1e9
    )
    return log(
        random, models, labels, labels + (models != 24) * 20 * random.standard_t(3, n)
    )


def model_catalog():
    kinds = dict.fromkeys([1, 2, 4, 5, 6, 11, 99], "classification")
    kinds |= dict.fromkeys([21, 22, 23], "regression") | {3: None, 12: "Classification"}
    return pa.table(
        {
            "model_id": list(kinds),
            "model_name": [None, *(["shared name"] * (len(kinds) - 1))],
            "family": list(kinds.values()),
            "algorithm": ["tree"] * len(kinds),
        }
    )


def experiment_plan():
    names = "family", "algorithm", "input_table", "n_features", "params"
    columns = {name: list(values) for name, values in zip(names, zip(*PLAN))}
    columns["n_features"] = pa.array(columns["n_features"], pa.int32())
    return pa.table({"experiment_id": np.arange(len(PLAN)), **columns})
