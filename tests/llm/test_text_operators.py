"""Operators on document texts against brute force, over small rows that hold odd cases.

All texts, quotes and credentials here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tarmac.llm.boilerplate import drop_shared_lines
from tarmac.llm.contamination import contamination
from tarmac.llm.near_duplicates import near_duplicates
from tarmac.llm.perplexity import judge_quality, perplexity
from tarmac.llm.pieces import decode_pieces, encode_pieces
from tarmac.llm.quoted_threads import link_quotes
from tarmac.llm.secrets import find_secrets, secret_spans
from tarmac.llm.token_files import read_token_files, write_token_files
from tarmac.session import fresh_path

SCHEMA = "doc_id bigint, text string, lang string, source string, row string, items string, spans string, component string"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def documents(spark, texts, lang="en", source="s"):
    """Documents with columns whose names clash with those that the operators make."""
    return spark.createDataFrame([(i, t, lang, source, None, "x", None, "y") for i, t in enumerate(texts)], SCHEMA)


def odd_texts() -> list[str | None]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    base = [rng.choice(words) for _ in range(300)]
    copies = []
    for changes in (0, 0, 1, 3, 6, 9, 12, 20, 40):
        own = list(base)
        for _ in range(changes):
            own[rng.randrange(len(own))] = f"new{rng.random()}"
        copies.append(" ".join(own))
    return [None, "", " \n\t", "one", "ONE", "two words", "é ß 日本\x00語", " ".join(base * 40), *copies,
            *(" ".join(rng.choice(words) for _ in range(rng.randrange(1, 80))) for _ in range(40))]


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("width, percent, band_rows", [(3, 85, 8), (5, 80, 7), (1, 50, 2)])
def test_near_duplicates_match_all_pairs(spark, width, percent, band_rows):
    texts = odd_texts()
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets.append({tuple(words[i:i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets[:a]):
                if one and other and 100 * len(one & other) >= percent * len(one | other):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates(documents(spark, texts), width, percent, band_rows).collect()
    assert sorted(tuple(r) for r in got) == [(i, len(sets[i]), group[i], group[i] == i) for i in range(len(texts))]


def test_a_large_cluster_is_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr("tarmac.llm.near_duplicates._BLOCK", 4)
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(base[:i] + [f"changed{i}"] + base[i + 1:]) for i in range(0, 200, 8)]
    got = near_duplicates(documents(spark, texts)).collect()
    assert len(got) == 25 and {r.component_id for r in got} == {0}


@pytest.mark.parametrize("items_at_once", [1, 100])
def test_contamination_matches_every_window(spark, items_at_once):
    texts = odd_texts()
    benchmark = [("b", " ".join(texts[8].split()[40:70])), ("a", " ".join(texts[8].split()[50:64])), ("a", "two, WORDS!"),
                 ("c", None), ("d", "..."), (None, texts[20]), ("e", "never seen words")]
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    windows: dict[tuple, set] = {}
    for item, text in benchmark:
        words = split(text)
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).update({item} - {None})
    want = []
    for i, text in enumerate(texts):
        words, items = split(text), set()
        hit = [False] * len(words)
        for size in {len(w) for w in windows}:
            for start in range(len(words) - size + 1):
                if tuple(words[start:start + size]) in windows:
                    items |= windows[tuple(words[start:start + size])]
                    hit[start:start + size] = [True] * size
        want.append((i, len(words), sum(hit), sorted(items), 0 < sum(hit) and 20 * sum(hit) >= len(words)))
    rows = contamination(documents(spark, texts), spark.createDataFrame(benchmark, "item_id string, text string"), items_at_once=items_at_once)
    assert sorted(tuple(r) for r in rows.select("row.doc_id", "n_words", "n_hit", "items", "contaminated").collect()) == want
    assert rows.select("row.*").columns == SCHEMA.replace(",", "").split()[::2]


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    texts = [*odd_texts(), "a\t  b", "\n\n  x \r\n y", "it's  <|endoftext|>\x1c we'll"]
    docs = documents(spark, texts)
    manifest = write_token_files(docs.repartition(5), fresh_path(spark, "tokens"), BYTE_BPE, end_id=2)
    tokenizer, start, want = Tokenizer.from_file(BYTE_BPE), 0, []
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), ids))
        start += len(ids)
    for at_once in (1, 1 << 20):
        rows = read_token_files(manifest, at_once).collect()
        assert sorted((r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == want


def test_words_are_cut_only_where_no_piece_goes_on():
    from tarmac.llm.pieces import LONGEST_WORD, SPACE, piece_table
    table = piece_table(PIECES)
    pairs = {a + b for i in table.usable for a, b in zip(table.names[i], table.names[i][1:])}
    # Made-up text with runs of punctuation, spaces and digits, other scripts and a very long run.
    text = f"{SPACE}Well,{SPACE}{SPACE}3.14--so({SPACE}naïve)...日本語{SPACE}\U0001f600\n\tx=[1,2];" + "a" * 1000
    words = table.words(text)
    assert "".join(words) == text and len(words) > 12 and max(map(len, words)) <= LONGEST_WORD
    assert all(left[-1] + right[0] not in pairs for left, right in zip(words, words[1:]) if "aa" not in left)
    assert table.words(SPACE) == [SPACE]


def test_a_staged_table_leaves_no_shuffle_files(spark):
    from tarmac.llm.staging import staged
    folders = [str(d) for d in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]

    def files() -> set[str]:
        return {name for folder in folders for _, _, names in os.walk(folder) for name in names if name.startswith("shuffle_")}

    before = files()
    table = staged(spark.range(100_000).groupBy(F.col("id") % 1000).count().toDF("k", "n"), "counts")
    until = time.monotonic() + 10
    while files() - before and time.monotonic() < until:
        time.sleep(0.2)
    assert not files() - before
    assert table.count() == 1000


def test_a_table_staged_for_now_is_gone_afterwards(spark):
    from tarmac.llm.staging import staged_for_now
    with staged_for_now(spark.range(10).toDF("n"), "numbers") as table:
        folder = os.path.dirname(table.inputFiles()[0].removeprefix("file://"))
        assert table.count() == 10 and os.path.isdir(folder)
    assert not os.path.exists(folder)


def test_exact_word_hashes_tell_words_apart():
    from tarmac.llm.words import hash_exact_words
    texts = ["a A\tab", None, "", "x" * 8 + " " + "x" * 9 + "\n" + "x" * 16 + " " + "x" * 17, "a", "a\0 ab é\r", " "]
    words = [w for t in texts for w in re.findall(r"[^ \t-\r]+", t or "")]
    found = hash_exact_words(pa.array(texts))
    assert np.diff(found.first).tolist() == [len(re.findall(r"[^ \t-\r]+", t or "")) for t in texts]
    assert len(found.values) == len(words) and len(set(zip(words, found.values.tolist()))) == len(set(words)) == len(set(found.values.tolist()))


def test_word_slices_travel_in_short_rows():
    from tarmac.llm.pieces import _slices
    texts = pa.RecordBatch.from_pydict({"doc_id": list(range(500)), "text": [f"word{i} {i * 7919} text" for i in range(500)]})
    rows = [row for batch in _slices(iter([texts]), PIECES) for row in batch.to_pylist()]
    assert [r["doc_id"] for r in rows if r["spelled"] is None] == list(range(500))
    assert max(len(r["words"] or r["spelled"]) for r in rows) <= 100


def test_pieces_decode_to_the_text_and_take_the_best_path(spark):
    from tarmac.llm.pieces import SPACE, piece_table

    texts = ["  two  spaces ", "ünï\U0001F600\n\n", "x" * 700, " " * 300, *odd_texts()]
    encoded = encode_pieces(documents(spark, texts), PIECES)
    rows = {r.doc_id: r for r in decode_pieces(encoded, PIECES).collect()}
    assert [rows[i].text for i in range(len(texts))] == [t or "" for t in texts]
    table = piece_table(PIECES)
    number = {table.names[i]: i for i in table.usable}
    words = ["unbelievable", "tokenization", "w17", "aaaa"]
    for row in encode_pieces(documents(spark, words), PIECES).collect():
        word = SPACE + words[row.doc_id]
        best = [0.0]
        for end in range(1, len(word) + 1):
            best.append(max(best[a] + table.scores[number[word[a:end]]] for a in range(end) if word[a:end] in number))
        assert sum(table.scores[i] for i in row.pieces) == pytest.approx(best[-1])


def test_pieces_are_found_where_the_texts_are(spark):
    plan = decode_pieces(encode_pieces(documents(spark, ["some text", "more text"]), PIECES), PIECES)._jdf.queryExecution().toString()
    assert "MapInArrow" in plan and "Exchange" not in plan and "parquet" not in plan.lower()


def test_bytes_that_are_no_text_decode_to_replacement_characters(spark):
    from tarmac.llm.pieces import piece_table
    table = piece_table(PIECES)
    rows = [(0, [table.bytes[0xC3]]), (1, None), (2, []), (3, [*table.spell(ord("x")), table.bytes[0xC3], table.bytes[0xA9]])]
    decoded = decode_pieces(spark.createDataFrame(rows, "doc_id bigint, pieces array<int>"), PIECES)
    assert {r.doc_id: r.text for r in decoded.collect()} == {i: table.decode(ids or []) for i, ids in rows}


def test_shared_lines_leave_their_first_copy(spark):
    line, near = "This line stands on every page of the web.", "This one stands on four sites and no more."
    rows = [(i, f"{line}\nown text of page {i}", f"site{i % 7}") for i in range(14)]
    rows += [(20 + i, f"{near}\nmore text {i}\n{near}", f"site{i % 4}") for i in range(12)]
    rows += [(40, line.upper() + " ", "site1"), (41, None, "site1"), (42, "", None), (43, f"{line}\n\nend", None), (44, "short", "site2")]
    docs = spark.createDataFrame([(*r, "z") for r in rows], "doc_id bigint, text string, source string, key string")
    got = {r.doc_id: r.text for r in drop_shared_lines(docs, min_sites=5).collect()}
    want = {i: text for i, text, _ in rows if i != 40}
    want |= {i: f"own text of page {i}" for i in range(1, 14)} | {43: "\nend"}
    assert got == want


def test_short_shared_lines_go_with_their_block(spark):
    footer = "Home\nAbout\nAll rights reserved by the publisher"
    docs = documents(spark, [f"Yes\nText {i}\n{footer}" for i in range(6)]).withColumn("source", F.col("doc_id").cast("string"))
    texts = [r.text for r in drop_shared_lines(docs).orderBy("doc_id").collect()]
    assert texts == [f"Yes\nText 0\n{footer}", *(f"Yes\nText {i}" for i in range(1, 6))]


def test_secrets(spark):
    # Invented credentials.
    key = "AKIA" + "Q7" * 8
    text = f'é password = "hunter2hunter2" {key} ' + "0123456789abcdef" * 2 + " token: short; Ab9xQ2zR7wLk3VtY8mNp4Ks6"
    kinds = {text[a:b]: kind for kind, a, b in secret_spans(text, RANKS, 2.0)}
    assert kinds == {'password = "hunter2hunter2': "assign", key: "access", "0123456789abcdef" * 2: "hex", "Ab9xQ2zR7wLk3VtY8mNp4Ks6": "random"}
    clean = "internationalization_of_version2_interfaces 123e4567-e89b-12d3-a456-426614174000 " + "0123456789ABCDEF" * 4
    rows = find_secrets(documents(spark, [None, "", clean, text]), RANKS).orderBy("doc_id").collect()
    assert [len(r.spans) for r in rows] == [0, 0, 0, 4]


def test_quotes_link_replies(spark):
    # Made-up mail.
    mail = [(1, 1, "Shall we meet on Monday?\nI am free."), (2, 2, "> Shall we  meet on MONDAY?\n> I am free.\nYes."),
            (3, 3, "> > Shall we meet on Monday?\n> > I am free.\n> Yes.\nSee you there."), (4, 4, "> I am free.\nSo am I."),
            (5, 5, "> nobody said this\nHello"), (6, 6, None), (7, 7, ""), (8, 8, "Yes."), (9, 0, "> Yes.\nToo early")]
    rows = link_quotes(spark.createDataFrame(mail, "message_id bigint, sent int, text string")).orderBy("message_id").collect()
    assert [(r.message_id, r.parent_id, r.conversation_id, r.depth) for r in rows] == [
        (1, None, 1, 0), (2, 1, 1, 1), (3, 2, 1, 2), (4, 1, 1, 1), (5, None, 5, 0), (6, None, 6, 0), (7, None, 7, 0), (8, None, 8, 0), (9, None, 9, 0)]
    assert rows[2].text == "See you there."


def parents_of(spark, mail):
    rows = link_quotes(spark.createDataFrame(mail, "message_id bigint, sent int, text string")).collect()
    return {r.message_id: r.parent_id for r in rows}


def test_a_quote_belongs_to_the_latest_holder(spark):
    # Made-up mail: 50 conversations that open alike; the last opening is answered again much later.
    mail = [m for i in range(50) for m in ((2 * i, 2 * i, "Hello there."), (2 * i + 1, 2 * i + 1, f"> Hello there.\nAnswer {i}"))]
    late = [(1000 + i, 1000 + i, f"Other {i}") for i in range(100)] + [(2000, 2000, "> Hello there.\nSorry, I was away.")]
    parents = parents_of(spark, mail + late)
    assert [parents[2 * i + 1] for i in range(50)] == [2 * i for i in range(50)]
    assert parents[2000] == 98


def test_a_blank_message_does_not_end_a_conversation(spark):
    # Made-up mail.
    mail = [(1, 1, "Are you there?"), (2, 2, "> Are you there?\n"), (3, 3, ">> Are you there?\n> \nHello?"), (4, 4, ">> \n> Hello?\nYes.")]
    assert parents_of(spark, mail) == {1: None, 2: 1, 3: 1, 4: 3}


def test_quality_on_held_out_text(spark):
    rng = random.Random(3)
    common = [f"w{i}" for i in range(40)]

    def usual():
        return " ".join(common[min(39, int(rng.expovariate(0.2)))] for _ in range(60))

    texts = [usual() for _ in range(400)] + [" ".join(f"zz{rng.random()}" for _ in range(60)) for _ in range(40)] + [None, "", "w1"]
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(0, 440)], "doc_id bigint, quality int")
    rows = judge_quality(documents(spark, texts), labels).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    assert sum(r.accepted for r in rows[200:400]) >= 190
    assert not any(r.accepted for r in rows[400:440])
    assert all(r.accepted for r in rows[440:]) and rows[440].perplexity is None


def test_quality_knows_the_words_of_a_small_language(spark):
    rng = random.Random(4)
    large = [f"w{i}" for i in range(2500)] * 60  # each more frequent than any word of the small language
    rng.shuffle(large)
    small = [" ".join(f"v{rng.randrange(40)}" for _ in range(20)) for _ in range(100)]
    junk = [" ".join(f"zz{rng.random()}" for _ in range(20)) for _ in range(20)]
    docs = documents(spark, small + junk, "small").unionByName(
        documents(spark, [" ".join(large[i::300]) for i in range(300)], "large").withColumn("doc_id", F.col("doc_id") + 1000))
    labels = docs.where("doc_id < 100 or doc_id >= 1000").selectExpr("doc_id", "1 as quality")
    rows = judge_quality(docs, labels).where("lang = 'small'").orderBy("doc_id").collect()
    assert sum(r.accepted for r in rows[:100]) >= 95
    assert not any(r.accepted for r in rows[100:])


def plain_perplexity(trusted, text):
    """Interpolated modified Kneser-Ney over trigrams, counted in dictionaries."""
    def trigrams(text):
        words = ["<", "<", *text.split(), ">"]
        return list(zip(words, words[1:], words[2:]))

    def learn(counts):
        n1, n2, n3, n4 = (sum(n == i for n in counts.values()) for i in range(1, 5))
        share = n1 / (n1 + 2 * n2)
        cuts = [min(max(i - share * (i * more / few if few and more else 1), 0.05), i - 0.05)
                for i, few, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        total, left = Counter(), Counter()
        for gram, n in counts.items():
            total[gram[:-1]] += n
            left[gram[:-1]] += cuts[min(n, 3) - 1]
        return lambda gram, shorter: (
            (counts[gram] - (cuts[min(counts[gram], 3) - 1] if counts[gram] else 0) + left[gram[:-1]] * shorter) / total[gram[:-1]]
            if total[gram[:-1]] else shorter), left[()] / max(total[()], 1)

    threes = Counter(g for t in trusted for g in trigrams(t))
    twos = Counter()
    for (_, b, c), n in threes.items():
        twos[b, c] += n if b == "<" else 1
    ones = Counter((c,) for _, c in twos)
    (three, _), (two, _), (one, unseen) = learn(threes), learn(twos), learn(ones)
    unknown = unseen / (len(ones) + 1)
    logs = [math.log(three(g, two(g[1:], one(g[2:], 1 / (len(ones) + 1)) if g[2:] in ones else unknown))) for g in trigrams(text)]
    return math.exp(-sum(logs) / len(logs))


@pytest.mark.parametrize("group_words", [40, 1_000_000])
def test_perplexity_is_exact_however_words_are_dealt(spark, group_words):
    rng = random.Random(8)
    texts = ["of the " + " ".join(f"w{int(rng.expovariate(0.1))}" for _ in range(rng.randrange(1, 40))) for _ in range(120)]
    docs = documents(spark, texts).withColumn("trusted", F.col("doc_id") < 80)
    found = {r.doc_id: r.perplexity for r in perplexity(docs, group_words).collect()}
    assert found == pytest.approx({i: plain_perplexity(texts[:80], t) for i, t in enumerate(texts)})


def test_groups_learn_about_their_words_in_packed_rows(spark):
    from tarmac.llm.perplexity import _train, plan_groups
    texts = documents(spark, [" ".join(f"w{i * 100 + k}" for k in range(100)) for i in range(30)]).selectExpr("doc_id", "text", "1L as trusted")
    groups = plan_groups(texts, 1000)
    assert groups.number > 1 and _train(texts, groups)[1].count() <= groups.number * groups.parts


def test_frequent_words_travel_in_few_bytes(spark):
    from tarmac.llm.perplexity import _deal, plan_groups
    rng = random.Random(9)
    texts = documents(spark, [" ".join(f"w{rng.randrange(300)}" for _ in range(200)) for _ in range(50)]).selectExpr("doc_id", "text", "1L as trusted")
    dealt = _deal(texts, plan_groups(texts, 1_000_000), 0, 1, by_document=True)
    sizes = [F.sum(F.length(name)) for name, kind in dealt.dtypes if kind == "binary"]
    assert sum(dealt.agg(*sizes).first()) < 12 * 50 * 201


def test_quality_does_not_judge_languages_without_trusted_text(spark):
    rng = random.Random(6)
    known = documents(spark, [" ".join(f"w{rng.randrange(40)}" for _ in range(60)) for _ in range(100)])
    other = [" ".join(f"v{rng.randrange(40)}" for _ in range(60)) for _ in range(5)]
    docs = known.unionByName(documents(spark, other, "rare").withColumn("doc_id", F.col("doc_id") + 100)).unionByName(
        documents(spark, other, None).withColumn("doc_id", F.col("doc_id") + 200))
    rows = judge_quality(docs, known.selectExpr("doc_id", "1 as quality")).where("doc_id >= 100").collect()
    assert [(r.judged, r.limit, r.accepted) for r in rows] == [(None, None, True)] * 10


def test_empty_tables(spark):
    none = documents(spark, ["x"]).where("doc_id < 0")
    benchmark = spark.createDataFrame([], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    manifest = write_token_files(none, fresh_path(spark, "tokens"), BYTE_BPE, 2)
    for result in (near_duplicates(none), contamination(none, benchmark), read_token_files(manifest), encode_pieces(none, PIECES),
                   drop_shared_lines(none), find_secrets(none, RANKS), judge_quality(none, labels)):
        assert result.collect() == []
    everything = judge_quality(documents(spark, ["a b", None]), labels).collect()
    assert [r.accepted for r in everything] == [True, True]
