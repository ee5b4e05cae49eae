"""Changes of wording between successive documents; the texts are made up for the test."""

from docsignals.operators.changes import wording_changes


def test_lines_added_and_removed(spark):
    texts = [
        ("s_20200101_a", "Rates  stay.\nGrowth is firm.\n\nGrowth is firm."),
        ("s_20200301_a", "growth is firm.\n Rates stay. "),
        ("s_20200301_b", "Another issuer."),
        ("s_20200501_a", "growth is firm."),
        ("s_20201301_a", "No such date."),
        ("s_20200101", "One."),
        ("s_20200102", "Two."),
    ]
    got = {tuple(r) for r in wording_changes(spark.createDataFrame(texts, "doc_id string, text string")).collect()}
    assert got == {
        ("s_20200301_a", "s_20200101_a", "added", "growth is firm."),
        ("s_20200301_a", "s_20200101_a", "removed", "Growth is firm."),
        ("s_20200501_a", "s_20200301_a", "removed", "Rates stay."),
        ("s_20200102", "s_20200101", "added", "Two."),
        ("s_20200102", "s_20200101", "removed", "One."),
    }
