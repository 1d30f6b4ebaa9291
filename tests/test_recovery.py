"""A re-tuned trial replaces an overfitting best only when within the gap limit and better."""

from marquee.plans.model_jobs import after_recovery


def trial(t, gap, objective):
    return ("forest", "recovery", t, "{}", 0.9, 0.6, gap, objective)


def test_replaces_only_when_within_limit_and_better():
    best = ("forest", "search", 0, "{}", 0.95, 0.6, 0.35, 0.2)
    assert after_recovery(best, []) == best
    assert after_recovery(best, [trial(0, 0.25, 0.9)]) == best           # still overfits
    assert after_recovery(best, [trial(0, 0.10, 0.1)]) == best           # within limit but worse
    better = trial(1, 0.10, 0.5)
    assert after_recovery(best, [trial(0, 0.10, 0.3), better]) == better
    # the best recovery trial decides; a worse healthy one does not stand in for an overfitting top trial
    assert after_recovery(best, [trial(0, 0.30, 0.8), trial(1, 0.05, 0.4)]) == best
