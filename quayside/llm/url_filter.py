"""Judge web addresses by rules, and by the words in them where no rule fits.

Host names run words together.  Each name is split into its likeliest words by
unigram frequencies (Viterbi), which are counted in the texts of all pages.  A
naive Bayes model then weighs the words of host and path.  Its examples are the
addresses themselves: those with a word of an unwanted topic in their host
stand for unwanted ones, all others for the rest.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.graph import cut_lineage

# Words of topics that a training corpus does without.
UNWANTED = ("ads", "adult", "bet", "bets", "casino", "gambling", "pills", "poker", "porn", "spam", "viagra", "xxx")
# A part of a host name has at most so many characters, so no word in it is longer.
LONGEST_WORD = 63
# Pages of one host are spread over so many parts when they look up its words.
SALTS = 16
BUCKETS = 1 << 16
# Added to every word's count in both classes.
SMOOTHING = 0.01

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host in lower case and the path; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def page_text(html: str) -> Column:
    """A page's words without scripts, styles, comments, tags and character references; what is never closed runs to the end."""
    hidden = r"(?is)<(script|style)\b.*?(?:</\1\b[^>]*>?|\z)|<!--.*?(?:-->|\z)|</?[a-z!?][^>]*>?|&#?\w{1,32};"
    return F.regexp_replace(html, hidden, " ")


def fitting_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` (``host/path``) that fits a host or its subdomains and the start of a path; else null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, rest = rule.partition("/")
        out = F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}"), F.lit(rule)).otherwise(out)
    return out


@F.arrow_udf(T.ArrayType(T.StringType()))
def _split_names(names: pa.Array, words: pa.Array, costs: pa.Array) -> pa.Array:
    """Cut each name into the words of the least total cost; other characters cost more the longer they run."""
    out = []
    for name, known in zip(names.to_pylist(), map(dict, map(zip, words.to_pylist(), costs.to_pylist()))):
        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            ways = []
            for start in range(max(0, end - LONGEST_WORD), end):
                piece = name[start:end]
                ways.append((best[start][0] + known.get(piece, 25.0 + 5.0 * len(piece)), start))
            best.append(min(ways))
        parts, end = [], len(name)
        while end:
            start = best[end][1]
            parts.append(name[start:end])
            end = start
        out.append(parts[::-1])
    return pa.array(out, pa.list_(pa.string()))


def segment_names(names: DataFrame, texts: DataFrame) -> DataFrame:
    """Split distinct ``name`` values into words: ``name, words``; frequencies are counted in ``text``.

    A name's possible words meet the counted ones in a join, so neither list has to fit anywhere.
    """
    word = F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")
    counts = texts.select(word).where(F.length("word").between(2, LONGEST_WORD)).groupBy("word").agg(F.count("*").alias("n"))
    # Kept, so that the pages' texts are read once.
    counts = cut_lineage(texts.sparkSession, counts)
    total = counts.agg(F.sum("n")).first()[0] or 1
    costs = counts.select("word", (F.lit(math.log(total + 1)) - F.log("n")).alias("cost"))
    # A topic word counts as a common word, also where no page has it.
    topics = F.transform(F.array(*map(F.lit, UNWANTED)), lambda w: F.struct(w.alias("word"), F.lit(5.0).alias("cost")))

    places = F.sequence(F.lit(1), F.greatest(F.length("name") - 1, F.lit(1)))
    lengths = lambda i: F.sequence(F.lit(2), F.least(F.length("name") - i + 1, F.lit(LONGEST_WORD)))
    pieces = F.flatten(F.transform(places, lambda i: F.transform(lengths(i), lambda n: F.substr("name", i, n))))
    names = names.where(F.length("name") > 0)
    held = names.select("name", F.explode(F.array_distinct(pieces)).alias("word")).join(costs, "word")
    held = held.groupBy("name").agg(F.collect_list(F.struct("word", "cost")).alias("held"))
    known = names.join(held, "name", "left").withColumn("held", F.concat(F.coalesce("held", F.array().cast("array<struct<word:string,cost:double>>")), topics))
    return known.select("name", _split_names("name", F.col("held.word"), F.col("held.cost")).alias("words"))


def judge_urls(pages: DataFrame, allow: list[str], block: list[str]) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``page_id, url, html``.

    ``score`` is the log odds of an unwanted address, which decide where no
    rule fits.  Empty hosts and paths have no words and get the model's prior.
    """
    host, path = host_and_path("url")
    pages = pages.select("page_id", host.alias("host"), path.alias("path"), page_text("html").alias("text"))
    hosts = pages.select("host").distinct()
    labels = hosts.select("host", F.explode(F.split("host", r"[^\p{L}]+")).alias("name"))
    words = segment_names(labels.select("name").distinct(), pages.select("text"))
    named = labels.join(words, "name").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("host_words"))

    none = F.array().cast("array<string>")
    # Numbers in a path tell nothing but their length.
    in_path = F.filter(F.split(F.regexp_replace(F.lower("path"), r"\p{N}", "0"), r"[^\p{L}0]+"), lambda w: w != "")
    named = named.withColumn("salt", F.explode(F.array(*map(F.lit, range(SALTS)))))
    salted = pages.drop("text").withColumn("salt", F.pmod(F.xxhash64("page_id", "path"), F.lit(SALTS)).cast("int"))
    urls = salted.join(named, ["host", "salt"], "left").withColumn("host_words", F.coalesce("host_words", none))
    tokens = F.transform(F.concat("host_words", in_path), lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))
    urls = urls.withColumn("tokens", tokens).withColumn("unwanted", F.arrays_overlap("host_words", F.array(*map(F.lit, UNWANTED))).cast("int"))
    urls = cut_lineage(pages.sparkSession, urls.drop("host_words", "salt"))

    # One row for each bucket at most.
    counts = urls.select("unwanted", F.explode("tokens").alias("token")).groupBy("token").agg(F.sum("unwanted").alias("bad"), F.count("*").alias("n")).toPandas()
    rows, bad_rows = urls.agg(F.count("*"), F.coalesce(F.sum("unwanted"), F.lit(0))).first()
    bad, good = np.full(BUCKETS, SMOOTHING), np.full(BUCKETS, SMOOTHING)
    at = counts["token"].to_numpy(dtype=np.int64)
    bad[at] += counts["bad"].to_numpy(dtype=np.float64)
    good[at] += (counts["n"] - counts["bad"]).to_numpy(dtype=np.float64)
    odds = np.log(bad / bad.sum()) - np.log(good / good.sum())
    prior = math.log((bad_rows + 1) / (rows - bad_rows + 1))

    @F.arrow_udf(T.DoubleType())
    def score(tokens: pa.Array) -> pa.Array:
        size = tokens.value_lengths().to_numpy()
        owner = np.repeat(np.arange(len(size)), size)
        return pa.array(prior + np.bincount(owner, weights=odds[tokens.flatten().to_numpy()], minlength=len(size)))

    rule = fitting_rule(F.col("host"), F.col("path"), allow + block)
    judged = urls.select("page_id", "host", "path", rule.alias("rule"), score("tokens").alias("score"))
    own = F.when(F.col("score") > 0, "block").otherwise("allow")
    verdict = F.when(F.col("rule").isNull(), own).when(F.col("rule").isin(*block), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
