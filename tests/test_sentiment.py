"""Word-list tone and its comparison with scores. The texts are made up for the tests."""

from __future__ import annotations

import pytest
from docsignals.plans import annotation

TEXTS = [
    (1, "Tightening, TIGHTENED. easing"),  # 2 to 1
    (2, "easing/easing retightening easing2"),  # 0 to 2: words inside others do not count
    (3, "restrictive"),
    (3, "restrictive"),
    (4, "nothing"),
    (5, None),
]
SCORES = [(1, "1"), (2, "1"), (3, "2"), (4, "2"), (5, "2"), (3, "5"), (9, "1")]


def test_swapped_lists_negate_the_correlation(spark, sf001):
    ours = annotation.dictionary_baseline(spark, sf001).collect()
    swapped = annotation.dictionary_baseline(spark, sf001, annotation.se.DOVISH, annotation.se.HAWKISH).collect()
    assert ours and [r.n_docs for r in ours] == [r.n_docs for r in swapped]
    assert [r.correlation for r in ours] == [r.correlation and pytest.approx(-r.correlation) for r in swapped]
