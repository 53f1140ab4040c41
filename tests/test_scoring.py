"""Scoring jobs: laws that tie the reports together, and held-out accuracy of
the learned capture classifier."""

from __future__ import annotations

from pyspark.sql import functions as F

from inkshard.operators import captures
from inkshard.plans import capture_jobs, sample_jobs
from inkshard.session import read_table


def test_confusion_and_class_reports_agree_with_evaluation(spark, sf001):
    ev = capture_jobs.evaluate_model(spark, sf001).first()
    cm = capture_jobs.confusion_matrix(spark, sf001).collect()
    assert sum(r["n"] for r in cm) == ev["n"] > 0
    assert abs(sum(r["n"] for r in cm if r["label"] == r["prediction"]) / ev["n"] - ev["accuracy"]) < 1e-12
    per_class = capture_jobs.per_class_accuracy(spark, sf001).collect()
    assert sorted(r["class"] for r in per_class) == list(range(10))
    assert sum(r["support"] for r in per_class) == sum(r["predicted"] for r in per_class) == ev["n"]
    writers = capture_jobs.per_writer_accuracy(spark, sf001).collect()
    assert sum(r["n"] for r in writers) == ev["n"]
    assert sum(r["correct"] for r in writers) == sum(r["correct"] for r in per_class)


def test_predictions_are_distributions(spark, sf001):
    rows = capture_jobs.predict_digits(spark, sf001).select("probability", "prediction").collect()
    assert rows
    for r in rows:
        assert abs(sum(r["probability"]) - 1.0) < 1e-9
        assert r["prediction"] == r["probability"].index(max(r["probability"]))


def test_top_k_is_ranked_and_wrong(spark, sf001):
    rows = capture_jobs.misclassified_top_k(spark, sf001, k=5).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(r["label"] != r["prediction"] for r in rows)
    assert all(a["confidence"] >= b["confidence"] for a, b in zip(rows, rows[1:]))


def test_classifier_held_out_accuracy(spark, sf001):
    predicted = sample_jobs.classify_test_captures(spark, sf001)
    images, labels = read_table(spark, sf001, "digit_images"), read_table(spark, sf001, "digit_labels")
    pairs = captures.pair_images_labels(images, labels).where("dataset = 'postal-forms'")
    assert pairs.where("split = 'train'").count() >= 500
    truth = pairs.where("split = 'test'").select("position", "label")
    acc = predicted.join(truth, "position").agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc >= 0.85
    clean_tests = captures.clean_captures(images).where("dataset = 'postal-forms' AND split = 'test'").count()
    assert predicted.count() == clean_tests
