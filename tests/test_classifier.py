"""The headline classifier beats the majority-label baseline on held-out reviews."""

from __future__ import annotations

from reviewlens.operators.classifier import headline_rating_classifier
from reviewlens.sources.parquet import read_reviews


def test_beats_baseline_and_scores_every_headline(spark, sf001):
    reviews = read_reviews(spark, f"{sf001}/product_reviews.parquet")
    result = headline_rating_classifier(reviews)
    m = result.metrics.first()
    assert m.n_test > 0 and m.n_train > 3 * m.n_test
    assert m.accuracy >= m.baseline_accuracy + 0.05
    preds = result.predictions
    assert preds.columns == ["review_id", "predicted_rating"]
    n_ids = reviews.where("review_headline IS NOT NULL").select("review_id").distinct().count()
    assert preds.count() == n_ids == preds.select("review_id").distinct().count()
    assert preds.where("predicted_rating NOT BETWEEN 1 AND 5").count() == 0
