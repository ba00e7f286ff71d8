-- ROC area of each binary model with DeLong's standard error and 95% limits, from mean ranks.
WITH entries AS (
    SELECT model_id, probability, (label = max(label) OVER (PARTITION BY model_id))::INT AS outcome
    FROM binary_scores
    WHERE isfinite(label)
),
placed AS (
    SELECT
        model_id, outcome,
        (rank() OVER overall + count(*) OVER overall - rank() OVER own - count(*) OVER own) / 2
            / nullif(
                count(*) OVER (PARTITION BY model_id)
                    - count(*) OVER (PARTITION BY model_id, outcome),
                0
            ) AS share_outranked
    FROM entries
    WHERE isfinite(probability)
    WINDOW
        overall AS (PARTITION BY model_id ORDER BY probability),
        own AS (PARTITION BY model_id, outcome ORDER BY probability)
)
SELECT
    model_id,
    avg(share_outranked) FILTER (outcome = 1) AS area_under_roc,
    sqrt(
        var_samp(share_outranked) FILTER (outcome = 1) / sum(outcome)
        + var_samp(share_outranked) FILTER (outcome = 0) / sum(1 - outcome)
    ) AS std_error,
    if(std_error >= 0, greatest(area_under_roc - 1.959963984540 * std_error, 0), NULL) AS lower,
    if(std_error >= 0, least(area_under_roc + 1.959963984540 * std_error, 1), NULL) AS upper
FROM placed
GROUP BY model_id
