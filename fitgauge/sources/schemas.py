"""Explicit schemas for streaming sources, since a stream may start before any file exists."""

_FEATURES = ", ".join(f"col_{i} double" for i in range(10))
_OBSERVATION = f"segment string, {_FEATURES}, label double"
_LOG_ENTRY = (
    "score_id bigint, model_id bigint, segment string, scored_at timestamp_ntz, "
    "label double, prediction double"
)

STREAM_SCHEMAS = {
    "binary_samples": f"row_id bigint, {_OBSERVATION}",
    "multiclass_samples": f"row_id bigint, {_OBSERVATION}",
    "incoming_samples": f"row_id bigint, revision int, sent_at timestamp_ntz, {_OBSERVATION}",
    "binary_scores": f"{_LOG_ENTRY}, probability double, raw_score double",
    "multiclass_scores": f"{_LOG_ENTRY}, probability array<double>",
    "regression_scores": _LOG_ENTRY,
}
