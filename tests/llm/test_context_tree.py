"""Context-tree scores against a plain recursion over all contexts."""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import cache

import pytest
from pyspark.sql import functions as F

from tarmac.llm.context_tree import score_texts

DEPTH = 5

# Made-up texts: repeats, case, runs of white space, blanks, characters of several bytes.
TEXTS = ["the cat sat on the mat", "The  cat\tsat", None, "", " \n ", "the mat the mat the mat", "où est le café", "où est la", "zq xj", "the cat " * 60,
         "a", "the cat sat on the mat", " x", "mat sat\n"]
HELD_OUT = {1, 4, 7, 8, 12}


def symbols(text):
    lower = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
    return b" ".join(re.findall(rb"[^\x20\x09-\x0D]+", lower)) + b"\n"


def decisions(text):
    """(bytes before, bits of this byte so far, bit) for each decision of a text."""
    padded = b"\n" * DEPTH + symbols(text)
    for i in range(DEPTH, len(padded)):
        bits = f"{padded[i]:08b}"
        for k in range(8):
            yield padded[i - DEPTH:i], bits[:k], int(bits[k])


def plain_score(texts, held_out):
    counts = Counter()
    longer = {}
    for i, text in enumerate(texts):
        if i not in held_out:
            for before, bits, bit in decisions(text):
                for d in range(DEPTH + 1):
                    context = before[DEPTH - d:]
                    counts[context, bits, bit] += 1
                    if d:
                        longer.setdefault((context[1:], bits), set()).add(context)

    def own(context, bits):
        zeros, ones = counts[context, bits, 0], counts[context, bits, 1]
        return math.lgamma(zeros + .5) + math.lgamma(ones + .5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    @cache
    def weighted(context, bits):
        if len(context) == DEPTH:
            return own(context, bits)
        below = sum(weighted(c, bits) for c in longer.get((context, bits), ()))
        a, b = own(context, bits), below
        return max(a, b) + math.log1p(math.exp(-abs(a - b))) - math.log(2)

    def probability(before, bits, bit, d=0):
        context = before[DEPTH - d:]
        total = counts[context, bits, 0] + counts[context, bits, 1]
        estimate = (counts[context, bits, bit] + .5) / (total + 1)
        if d == DEPTH or before[DEPTH - d - 1:] not in longer.get((context, bits), ()):
            return estimate
        share = math.exp(own(context, bits) - math.log(2) - weighted(context, bits))
        return share * estimate + (1 - share) * probability(before, bits, bit, d + 1)

    return [sum(math.log10(probability(*step)) for step in decisions(text)) for text in texts]


def scored(spark, texts, held_out):
    rows = [(i, text, i in held_out, "other") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, held_out boolean, score string").repartition(3)
    return {r.doc_id: r for r in score_texts(docs.drop("held_out"), F.col("doc_id").isin(*held_out) if held_out else F.lit(False)).collect()}


def test_scores_equal_a_plain_recursion(spark):
    found = scored(spark, TEXTS, HELD_OUT)
    for i, expected in enumerate(plain_score(TEXTS, HELD_OUT)):
        assert found[i].score == pytest.approx(expected, rel=1e-5), TEXTS[i]
        assert found[i].bits_per_byte == pytest.approx(-expected / math.log10(2) / len(symbols(TEXTS[i])), rel=1e-5)


def test_word_scores_equal_a_plain_count(spark):
    found = scored(spark, TEXTS, HELD_OUT)
    tokens = [symbols(t)[:-1].split(b" ") if symbols(t) != b"\n" else [] for t in TEXTS]
    counts = Counter(w for i, words in enumerate(tokens) if i not in HELD_OUT for w in [*words, None])
    total, different = sum(counts.values()), len(counts)
    for i, words in enumerate(tokens):
        words = [*words, None]
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + different + 1)) for w in words), rel=1e-12)


def test_without_training_texts_every_bit_counts_one_half(spark):
    found = scored(spark, ["ab", None], {0, 1})
    assert found[0].score == pytest.approx(24 * math.log10(.5), rel=1e-6)
    assert (found[1].bits_per_byte, found[1].train_tokens) == (pytest.approx(8, rel=1e-6), 0)


def test_an_empty_table_gives_no_scores(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert score_texts(docs, F.lit(False)).collect() == []


def test_unseen_text_of_a_known_kind_costs_fewer_bits(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    noise = docs.select((-1 - F.col("doc_id")).alias("doc_id"), F.sha2("text", 512).alias("text")).where("text is not null")
    scores = score_texts(docs.unionByName(noise), (F.col("doc_id") < 0) | (F.col("doc_id") % 5 == 0))
    bits = {r.noise: r.bits for r in scores.where("held_out and n_tokens > 1").groupBy((F.col("doc_id") < 0).alias("noise"))
            .agg(F.avg("bits_per_byte").alias("bits")).collect()}
    assert bits[False] < 3.5 < bits[True]
