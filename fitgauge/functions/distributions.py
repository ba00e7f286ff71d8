"""Two-sided p-values for coefficient significance tests."""

import math

import numpy as np

# Above this many degrees of freedom, the normal approximation with a first-order correction is
# accurate to about 1e-11.
LARGE_DOF = 100_000


def normal_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def student_p_value(t: float, dof: int) -> float:
    """Return P(|T| > |t|) for Student's t with ``dof`` degrees of freedom, accurate to about 1e-11.

    Uses the finite series of Abramowitz and Stegun 26.7.3 and 26.7.4, and 26.7.8 for large samples.
    """
    if dof > LARGE_DOF:
        return normal_p_value(
            t * (1 - 1 / (4 * dof)) / math.hypot(1, t / math.sqrt(2 * dof))
        )
    angle = math.atan2(abs(t), math.sqrt(dof))
    sine, cosine = math.sin(angle), math.cos(angle)
    steps = np.arange(2 + dof % 2, dof, 2)
    series = (
        1 + float(np.cumprod(cosine**2 * (steps - 1) / steps).sum()) if dof > 1 else 0.0
    )
    central_prob = (
        (angle + sine * cosine * series) * 2 / math.pi if dof % 2 else sine * series
    )
    return max(0.0, 1 - central_prob)
