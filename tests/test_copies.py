"""Copied texts, held against a comparison of all pairs."""

import datetime as dt
import random
import re
from appmart.plans import studies


def _words(text):
    return set(re.findall(r"[^\W\d_]+", (text or "").lower()))


def _check(rows, found, least_share):
    """Every row found must be right, and at least a share of all copies be found."""
    sets = {i: (time, _words(text)) for i, time, text in rows if len(_words(text)) >= 10}
    similarity = {}
    for a, (time_a, words_a) in sets.items():
        for b, (time_b, words_b) in sets.items():
            if (time_b, b) < (time_a, a) and 5 * len(words_a & words_b) >= 4 * len(words_a | words_b):
                similarity[a, b] = len(words_a & words_b) / len(words_a | words_b)
    assert all(similarity[r.id, r.copy_of] == r.similarity for r in found)
    assert len({r.id for r in found}) == len(found) >= least_share * len({a for a, _ in similarity})
    return len(found)


def test_copied_reviews_name_both_apps(spark, small):
    reviews = {r.review_id: r for r in studies.stg_reviews(spark, small).collect()}
    found = studies.copied_reviews(spark, small)
    rows = [(r.review_id, r.reviewed_at, r.review_text) for r in reviews.values()]
    _check(rows, found.withColumnRenamed("review_id", "id").collect(), 0.95)
    assert all((r.app_id, r.copied_app_id) == (reviews[r.review_id].app_id, reviews[r.copy_of].app_id) for r in found.collect())
