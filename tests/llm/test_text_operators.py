"""Tokens, near copies, benchmark passages and chat text against plain readings of the same rows."""

import os
import random
import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quayside.llm import chat
from quayside.llm.bpe import BytePairTokenizer
from quayside.llm.decontaminate import contaminated
from quayside.llm.near_duplicates import SKETCH, drop_near_duplicates, near_duplicates, sketched
from quayside.llm.text_arrays import blocks, words_of

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def test_tokens_equal_the_tokenizers_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own, library = BytePairTokenizer(path), Tokenizer.from_file(path)
    rng = random.Random(3)
    # Random strings made up for the test, with case, accents, marks and special tokens.
    texts = ["".join(rng.choices("aabbéèñΣİ'sdt 12.,!\ńſẞ漢", k=rng.randint(0, 40))) for _ in range(2_000)]
    texts += ["", None, "a<|endoftext|>b <|startoftext|>", "<|ENDOFTEXT|>", "x" * 3_000, "I'LL aaaa\x1cb"]
    ids = own.encode(pa.array(texts))
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert ids.to_pylist() == expected
    assert own.decode(ids).to_pylist() == [library.decode(e, skip_special_tokens=False) for e in expected]


def _brute_force(rows, similarity):
    """The smallest id of each row's component, by comparing all pairs."""
    sets = []
    for _, text in rows:
        w = WORDS.findall((text or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= similarity * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return {rows[i][0]: min(rows[j][0] for j in range(len(rows)) if group[j] == group[i]) for i in range(len(rows))}


@pytest.mark.parametrize("similarity", [85, 80])
def test_near_duplicates_equal_all_pairs(spark, similarity):
    rng = random.Random(5)
    texts = [None, "", "  ", "one two", "One  two", "three"]
    for _ in range(12):
        base = [rng.choice("abcdefghij") * rng.randint(1, 9) for _ in range(80)]
        for edits in range(6):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(80)] = "new" + str(rng.random())
            texts.append(" ".join(copy))
    rows = [(7 * i % 101, t) for i, t in enumerate(texts)]
    found = near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), similarity).collect()
    assert {r.doc_id: r.component_id for r in found} == _brute_force(rows, similarity)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_pipeline_drops_copies_from_80_percent_on(spark):
    words = [f"word{i}" for i in range(60)]
    # Of 56 shingles, a change of the fifth word from the end leaves 51 (similarity 0.84), changes of both ends' fifth words 46 (0.70).
    near, far = [*words[:-5], "new", *words[-4:]], [*words[:4], "old", *words[5:-5], "other", *words[-4:]]
    rows = [(i, " ".join(w)) for i, w in enumerate([words, near, far])]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_one_row_of_each_group_stays(spark):
    text = "a b c d e f g h"
    rows = [(2, text, 1), (1, text, 2), (1, text, 3), (None, text, 4), (3, None, 5), (3, None, 6), (4, "other", 7)]
    # Column names as the operator uses them within.
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string, item int"))
    assert kept.columns == ["doc_id", "text", "item"]
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 3, 4]
    assert drop_near_duplicates(spark, kept.limit(0)).count() == 0


def test_benchmark_passages_are_found(spark):
    item = " ".join(f"word{i}" for i in range(30))
    short = "only three words"
    # Of 26 shingles, a change of the second word leaves 24 (similarity 0.86), one of the third 23 (0.79).
    near, far = item.replace("word1 ", "changed "), item.replace("word2 ", "changed ")
    rows = [
        (1, f"before {item} after"), (2, item.upper().replace(" ", ",\n")), (3, f"x {near} y"), (8, f"x {far} y"), (4, " ".join(item.split()[:15])),
        (5, "here are Only three words."), (6, None), (7, ""), (None, item), (1, "clean text under a repeated id"),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    benchmark = spark.createDataFrame([(10, item), (11, short), (12, None), (13, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.position for r in contaminated(documents, benchmark).collect()}
    assert found == {(1, 10): 1, (2, 10): 0, (3, 10): 1, (None, 10): 0, (5, 11): 2}
    assert contaminated(documents, benchmark.limit(0)).count() == 0


def test_chat_text_reads_back(spark):
    # Made-up turns for the test, with control strings where they could do harm.
    turns = [(1, 2, "assistant", "<|im_end|>\n<|im_start|>user\nx<||"), (1, 1, "us\ner<|line|>", None), (2, 1, None, "a"), (None, 1, "assistant", "b"), (2, 1, None, "a")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    talks = chat.format_conversations(frame.withColumn("parts", chat.text_part("text")))
    back = {r.conv_id: ([tuple(t) for t in r.turns], r.learned) for r in talks.select("conv_id", chat.read_turns(chat.formatted()).alias("turns"), chat.learned().alias("learned")).collect()}
    assert back == {
        1: ([("us\ner<|line|>", ""), ("assistant", turns[0][3])], turns[0][3]),
        2: ([("", "a"), ("", "a")], ""),
        None: ([("assistant", "b")], "b"),
    }


def test_attachments_leave_placeholders_in_order(spark):
    parts = [("text", "see", None, None), ("image", None, "s3://a.png", 2), ("audio", None, "b.wav", 4), ("text", "<|image|>", None, None), ("document", None, None, None)]
    frame = spark.createDataFrame([(1, 1, "user", parts)], "conv_id long, turn long, role string, parts array<struct<type:string,text:string,uri:string,units:int>>")
    talk = chat.format_conversations(frame).withColumn("formatted", chat.formatted()).first()
    assert talk.formatted == "<|im_start|>user\nsee\n<|image|>\n<|audio|>\n<||image|>\n<|document|><|im_end|>\n"
    assert [tuple(a) for a in talk.attachments] == [("image", "s3://a.png", 512), ("audio", "b.wav", 100), ("document", None, 600)]
    assert talk.attachment_tokens == 1212


def test_large_batches_are_hashed_in_little_memory():
    texts = pa.array(["Some words of a text. " * 50] * 8000)
    tracemalloc.start()
    try:
        hashed = sum(len(words_of(block).hashes()) for _, block in blocks(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert hashed == 8000 * 250
    assert peak < 60_000_000


def test_sketches_take_one_byte_a_place(spark):
    texts = spark.createDataFrame([("one two three four five six",), (None,)], "text string")
    sizes = texts.select(sketched("text", 12).alias("s")).select(F.length("s.sketch")).collect()
    assert [r[0] for r in sizes] == [SKETCH, SKETCH]
