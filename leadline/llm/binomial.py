"""Exact binomial tail probabilities and confidence bounds."""

from math import exp, lgamma, log, log1p


def binomial_cdf(successes: int, trials: int, p: float) -> float:
    """Return the probability of at most ``successes`` in ``trials``, for ``p`` strictly between 0 and 1."""
    if successes >= trials:
        return 1.0
    # Sum the smaller tail, starting from its largest term and stopping once the terms are negligible.
    if successes <= trials * p:
        return _lower_tail(successes, trials, log(p), log1p(-p))
    return 1 - _lower_tail(trials - successes - 1, trials, log1p(-p), log(p))


def clopper_pearson_upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound, which the true rate exceeds with probability at most ``alpha``."""
    if successes >= trials:
        return 1.0
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if binomial_cdf(successes, trials, mid) > alpha else (low, mid)
        )
    return high


def _lower_tail(successes: int, trials: int, log_p: float, log_q: float) -> float:
    log_binom_coeff = (
        lgamma(trials + 1) - lgamma(successes + 1) - lgamma(trials - successes + 1)
    )
    term = total = exp(
        log_binom_coeff + successes * log_p + (trials - successes) * log_q
    )
    failure_odds = exp(log_q - log_p)
    while successes and term > total * 1e-17:
        term *= failure_odds * successes / (trials - successes + 1)
        total += term
        successes -= 1
    return total
