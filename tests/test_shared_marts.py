"""The recommendation jobs compute the marts once for training, scoring and checking."""

import pytest

from basketflow.plans import recommendation, training


class Trained(Exception):
    pass


@pytest.fixture
def steps(monkeypatch):
    """Marts that were computed and handed to the training, which ends the job."""
    seen = []

    def train(*_, computed=None):
        seen.append(computed)
        raise Trained

    monkeypatch.setattr(training, "checkpointed_marts", lambda *_: seen.append("computed") or ("profiles", "stats"))
    monkeypatch.setattr(training, "train_bundle", train)
    return seen


def test_recommendations_train_on_the_marts_that_they_score(steps):
    with pytest.raises(Trained):
        recommendation.recommend_products(None, "")
    assert steps == ["computed", ("profiles", "stats")]


def test_hits_are_checked_with_the_marts_of_the_recommendations(steps):
    with pytest.raises(Trained):
        recommendation.recommendation_hits(None, "")
    assert steps == ["computed", ("profiles", "stats")]
