"""Published provider tables and column types of CSV files, on made-up rows."""

import pytest

from claimrisk.plans import publishing


def scored(spark, rows):
    """(Provider, claims, probability) as a published row; other features are null."""
    columns = ", ".join(f"{c} double" for c in publishing.SHOWN)
    full = [(p, float(n), *[None] * (len(publishing.SHOWN) - 1), q, int(q >= 0.32)) for p, n, q in rows]
    return spark.createDataFrame(full, f"Provider string, {columns}, Probability double, Predicted_Class int")


def test_a_publication_replaces_the_table(spark):
    asked = spark.createDataFrame([("P1",), ("P2",), ("p1",), ("P1 ",), ("P3",)], "Provider string")

    def answers():
        return {r.Provider: (r.found, r.Probability) for r in publishing.answer(asked, "test_scores").collect()}

    publishing.publish(scored(spark, [("P1", 3, 0.5), ("P2", 1, 0.1)]), "test_scores")
    assert answers() == {"P1": (True, 0.5), "P2": (True, 0.1), "p1": (False, None), "P1 ": (False, None), "P3": (False, None)}
    publishing.publish(scored(spark, [("P1", 3, 0.7), ("P3", 1, 0.2)]), "test_scores")
    assert answers() == {"P1": (True, 0.7), "P2": (False, None), "p1": (False, None), "P1 ": (False, None), "P3": (True, 0.2)}
    one = publishing.lookup(spark, "P3", "test_scores")
    assert [r.Probability for r in one.collect()] == [0.2]
    assert "EqualTo(Provider,P3)" in one._jdf.queryExecution().executedPlan().toString()


COLUMNS = {
    "whole": (["1", " +007 ", "-9223372036854775808", "NA"], "bigint"),
    "too_long": (["1", "9223372036854775808", "2", "3"], "string"),
    "decimal": (["1", "9223372036854775808", "2.5", "-.5e3"], "double"),
    "late_text": (["1", "2", "3", "4x"], "string"),
    "truth": (["true", "FALSE", "NULL", "False"], "boolean"),
    "mixed_truth": (["true", "1", "0", "tRUE"], "string"),
    "nothing": (["NA", "", "N/A", "NaN"], "double"),
    "day": (["2009-01-01", "2009-02-01", "", "NULL"], "string"),
    "with.dot": (["a,b", 'say ""x""', "two\nlines", "NA"], "string"),
}
