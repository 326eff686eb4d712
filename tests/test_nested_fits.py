"""Scoring test rows with the models of all retraining rounds, on rows made up for this test."""

from moodtally.operators import nested_fits


def test_scores_of_all_rounds_are_not_shuffled(spark):
    test = spark.createDataFrame([(1, "love", ["good"]), (2, "hate", ["new"])], "rid long, sentiment string, words array<string>")
    labels = [(r, s, 5, i, -0.5 - i) for r in (0, 1) for i, s in enumerate(("hate", "love"))]
    labels = spark.createDataFrame(labels, "round int, sentiment string, n long, label_index int, log_prior double")
    likely = [(r, s, i, "good", -5.0 + 4 * i) for r in (0, 1) for i, s in enumerate(("hate", "love"))]
    likely = spark.createDataFrame(likely, "round int, sentiment string, label_index int, term string, log_likelihood double")
    found = nested_fits.predict_rounds(test, labels, likely, 1)
    assert sorted((r.rid, r["round"], r.predicted) for r in found.collect()) == [(1, 0, "love"), (1, 1, "love"), (2, 0, "hate"), (2, 1, "hate")]
    plan = found._jdf.queryExecution().sparkPlan().toString() + found._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "hashpartitioning(rid" in line]
    assert dealt and not any("label_index" in line for line in dealt)
