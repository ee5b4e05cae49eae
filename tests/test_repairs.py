"""Cases on which details of replies, pages and runs once went wrong; all inputs are made up."""

from pyspark.sql import functions as F

from docsignals.config import MACRO_PROMPT
from docsignals.functions.text import html_to_text
from docsignals.operators.divergence import agreement_kappa, review_queue
from docsignals.operators.exports import unwiden_annotations
from docsignals.operators.replies import extract_score_fields, split_categories


def page(spark, html):
    return spark.createDataFrame([(html,)], "h string").select(html_to_text(F.col("h"))).first()[0]


def test_page_text_keeps_what_noise_tags_do_not_hold(spark):
    assert page(spark, "<nav/><p>k</p>") == "k"
    assert page(spark, "<nav-bar>x</nav-bar><p>k</p>") == "x \nk"
    assert page(spark, "<nav>a<nav>b</nav>c</nav>d") == "d"
    assert page(spark, '<p title="a > b">text</p>') == "text"
    assert page(spark, "<aside>" + "x <b>y</b> " * 50_000 + "</aside>z") == "z"
    assert page(spark, "a<footer>never closed") == "a"


def test_page_text_decodes_references(spark):
    assert page(spark, "&eacute;&uuml;&minus; &copy 2020 &#150;&#146; &amp;lt; &nonesuch;") == "éü− © 2020 –’ &lt; &nonesuch;"


def test_topic_payloads_stay_json(spark):
    reply = '{"Inflation": "none", "Growth": null, "Employment": "{\\"Mention\\": 1}"}'
    rows = spark.createDataFrame([(1, "m", MACRO_PROMPT, "ok", reply)], "doc_id long, model_key string, prompt_key string, status string, clean string")
    long = split_categories(rows)
    payloads = {r.category: r.payload for r in long.collect()}
    assert payloads["Inflation"] == '"none"'
    assert all(r.value is None for r in extract_score_fields(long).collect())


def test_long_integers_count_in_the_review_queue(spark):
    rows = [(1, "t", None, True, "12345678901", "1"), (2, "t", None, True, "9" * 40, "0")]
    compared = spark.createDataFrame(rows, "doc_id long, doc_type string, doc_date date, diverge boolean, value_a string, value_b string")
    assert [(r.doc_id, r.score_gap) for r in review_queue(compared).collect()] == [(2, (1 << 63) - 1), (1, 12345678900)]


def test_model_keys_may_hold_underscores(spark):
    wide = spark.createDataFrame([(1, "{}", "[]")], "doc_id long, qwen_mini_Policy_Layer string, a_Inflation string")
    assert {tuple(r) for r in unwiden_annotations(wide).collect()} == {(1, "qwen_mini", "Policy_Layer", "{}"), (1, "a", "Inflation", "[]")}


def test_kappa_of_a_known_table(spark):
    pairs = [("1", "1")] * 20 + [("1", "0")] * 5 + [("0", "1")] * 10 + [("0", "0")] * 15
    rows = spark.createDataFrame([("c", "f", a, b) for a, b in pairs], "category string, field string, value_a string, value_b string")
    found = agreement_kappa(rows).first()
    assert (found.p_observed, found.p_expected, round(found.kappa, 6)) == (0.7, 0.5, 0.4)
