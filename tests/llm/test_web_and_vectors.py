"""Address rules, revisits and nearest vectors on small rows, checked against plain readings."""

import datetime as dt
import random

from quayside.llm.revisits import resolve_revisits
from quayside.llm.top_k import exact_top_k, whole_numbers
from quayside.llm.url_filter import judge_urls, page_text


def test_rules_decide_first_and_the_longest_wins(spark):
    urls = {
        "http://a.ORG/x?y": ("a.org", "/x", "org/", "allow"),
        "https://www.example.org/es/1#t": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://notorg/x": ("notorg", "/x", None, "allow"),
        "http://a.org": ("a.org", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://cheappills.net/a": ("cheappills.net", "/a", None, "block"),
    }
    rows = [(i, u, "<title>cheap words</title>" if i % 2 else None) for i, u in enumerate(urls)]
    rows += [(100 + i, f"http://plain{i}.net/b", "<title>plain cheap</title>") for i in range(20)]
    judged = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), ["org/"], ["example.org/es/"])
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert len(got) == len(rows)
    assert [got[i] for i in range(len(urls))] == list(urls.values())


def test_words_of_whole_pages_keep_host_names_whole(spark):
    page = "<html><title>home</title><style>.lo {}</style><script>up = '<p>lo'</script><body class='up'>Your <b>uploads</b> &amp; files</body></html>"
    rows = [(i, f"http://{host}/a", page) for i, host in enumerate(["uploads.example.com", *[f"plain{n}.net" for n in range(20)], "cheapads.net"])]
    judged = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), [], [])
    assert {r.host for r in judged.where("verdict = 'block'").collect()} == {"cheapads.net"}


def test_page_text_leaves_markup_out(spark):
    pages = {
        "<title>a</title><p class='x'>b<br/>c</p>": "a b c",
        "a<SCRIPT src=x>if (1 < 2) {}</Script >b<style>p {}</style>c": "a b c",
        "a<!-- <p>no</p> -->b&nbsp;c &#233; 1 < 2": "a b c 1 < 2",
        "a<script>never closed": "a",
        "a<scripted>b<p unfinished": "a b",
        "": "",
        None: None,
    }
    frame = spark.createDataFrame([(h,) for h in pages], "html string").select("html", page_text("html").alias("text"))
    assert {r.html: r.text and " ".join(r.text.split()) for r in frame.collect()} == pages


def test_revisits_refer_to_the_latest_earlier_response(spark):
    t = lambda hours: dt.datetime(2026, 1, 1) + dt.timedelta(hours=hours)
    # Made-up records; the second response shares its time with a revisit.
    rows = [
        (1, "response", "http://www.A.com/x", t(0), None, {"etag": "1", "content-length": "9", "age": "0"}),
        (2, "response", "https://a.com/x#f", t(5), None, {"etag": "2"}),
        (3, "revisit", "http://a.com/x", t(5), None, {"etag": "1", "content-length": "0", "age": "7"}),
        (4, "revisit", "http://a.com/x/", t(5.5), None, {"etag": "2"}),
        (5, "revisit", "http://a.com/x?utm_source=q", t(90), None, {"etag": "1"}),
        (6, "revisit", "http://b.com/", t(1), None, None),
        (7, "revisit", None, t(1), None, None),
        (8, "revisit", "http://a.com/x", None, None, None),
    ]
    frame = spark.createDataFrame(rows, "record_id long, kind string, url string, captured_at timestamp, digest string, headers map<string,string>")
    got = {r.record_id: r for r in resolve_revisits(frame).collect()}
    assert {k: (r.status, r.refers_to) for k, r in got.items()} == {
        3: ("resolved", 1), 4: ("resolved", 2), 5: ("changed", None), 6: ("missing", None), 7: ("missing", None), 8: ("missing", None),
    }
    assert got[3].headers == {"etag": "1", "content-length": "9", "age": "7"}


def test_any_differing_validator_means_changed(spark):
    t = lambda hours: dt.datetime(2026, 1, 1) + dt.timedelta(hours=hours)
    # Made-up records; all revisits have the response's etag.
    rows = [
        (1, "response", "http://a.com/x", t(0), "d1", {"etag": "1", "last-modified": "Mon"}),
        (2, "revisit", "http://a.com/x", t(1), "d1", {"etag": "1", "last-modified": "Mon"}),
        (3, "revisit", "http://a.com/x", t(2), None, {"etag": "1", "last-modified": "Tue"}),
        (4, "revisit", "http://a.com/x", t(3), "d2", {"etag": "1"}),
        (5, "revisit", "http://a.com/x", t(4), None, {"etag": "1"}),
    ]
    frame = spark.createDataFrame(rows, "record_id long, kind string, url string, captured_at timestamp, digest string, headers map<string,string>")
    got = {r.record_id: r.status for r in resolve_revisits(frame).collect()}
    assert got == {2: "resolved", 3: "changed", 4: "changed", 5: "resolved"}


def test_nearest_vectors_equal_a_full_comparison(spark):
    rng = random.Random(9)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(8)]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(40)] + [(400, None), (401, [float("nan")] * 8), (402, [None] * 8), (None, rows[0][1])]
    frame = spark.createDataFrame(rows, "id long, vector array<double>").select("id", whole_numbers("vector").alias("vector"))
    found = exact_top_k(spark, frame, frame.where("id % 50 = 0"), 5).collect()
    whole = {r.id: r.vector for r in frame.dropna().collect()}
    expected = set()
    for q in [i for i in whole if i % 50 == 0]:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in found} == expected
