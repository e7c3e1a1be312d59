"""Streams over small topic folders written by the tests.

Each file of a topic folder is one micro-batch (``maxFilesPerTrigger=1``),
so the tests control exactly what every micro-batch holds.  All messages
are made up for the tests.
"""

from __future__ import annotations

import datetime
import os
import time
from collections import Counter

from tarmac.schema import MESSAGE_SCHEMA, WORD_MESSAGE_SCHEMA
from tarmac.sources.topics import read_topic
from tarmac.streaming import delays, monitor, words

T0 = datetime.datetime(2022, 12, 31, 0, 0, 0)


def flight(origin, carrier, delay):
    dep = "" if delay is None else f"{delay:.2f}"
    return f'1,"{carrier}","10",2022-12-30,"{origin}","XYZ","0805",{dep},"1030",1.00,0.00'


def write_batches(spark, folder, batches, schema=MESSAGE_SCHEMA, start=0):
    """Write each batch of (topic, value, seconds after T0) as its own file."""
    for i, batch in enumerate(batches, start=start):
        rows = [(topic, None, value, T0 + datetime.timedelta(seconds=s))
                for topic, value, s in batch]
        if schema is WORD_MESSAGE_SCHEMA:
            rows = [(t, v, ts) for t, _, v, ts in rows]
        df = spark.createDataFrame(rows, schema).coalesce(1)
        df.write.mode("append").parquet(os.path.join(folder, f"part={i:03d}"))
        time.sleep(0.05)


def run_delays(spark, folder, work, cumulative=False, report="origin_carrier"):
    stream = read_topic(spark, folder, "ontime-east,ontime-west", maxFilesPerTrigger=1)
    query = delays.start_delay_stream(stream, report, f"{work}/table", f"{work}/checkpoint",
                                      cumulative=cumulative, trigger={"availableNow": True})
    query.awaitTermination()
    return {tuple(r[:-1]): r[-1]
            for r in delays.read_delay_table(spark, f"{work}/table", report).collect()}


BATCHES = [
    [("ontime-east", flight("KKK", "AA", 10), 0.1), ("ontime-west", flight("KKK", "AA", 20), 0.5),
     ("ontime-east", flight("JJJ", "AA", 4), 1.0)],
    [("ontime-east", flight("KKK", "AA", 60), 2.5),
     ("ontime-audit", flight("JJJ", "AA", 99), 2.6)],
]


def test_per_batch_latest_batch_wins(spark, scratch):
    folder = os.path.join(scratch, "topic")
    write_batches(spark, folder, BATCHES)
    got = run_delays(spark, folder, os.path.join(scratch, "work"))
    assert got == {("KKK", "AA"): 60.0, ("JJJ", "AA"): 4.0}


def test_cumulative_mean(spark, scratch):
    folder = os.path.join(scratch, "topic")
    write_batches(spark, folder, BATCHES)
    got = run_delays(spark, folder, os.path.join(scratch, "work"), cumulative=True)
    assert got == {("KKK", "AA"): 30.0, ("JJJ", "AA"): 4.0}


def test_late_record_joins_its_own_batch(spark, scratch):
    folder = os.path.join(scratch, "topic")
    batches = [
        [("ontime-east", flight("KKK", "AA", 10), 4.0)],
        # Late: message time in the first two seconds, after a later batch.
        [("ontime-east", flight("KKK", "AA", 50), 0.5), ("ontime-east", flight("KKK", "AA", 20), 5.0)],
    ]
    write_batches(spark, folder, batches)
    got = run_delays(spark, folder, os.path.join(scratch, "work"))
    assert got == {("KKK", "AA"): 15.0}


def test_restart_resumes_without_double_counting(spark, scratch):
    folder = os.path.join(scratch, "topic")
    work = os.path.join(scratch, "work")
    write_batches(spark, folder, BATCHES[:1])
    run_delays(spark, folder, work, cumulative=True)
    write_batches(spark, folder, BATCHES[1:], start=1)
    got = run_delays(spark, folder, work, cumulative=True)
    assert got == {("KKK", "AA"): 30.0, ("JJJ", "AA"): 4.0}


def test_replayed_batch_is_skipped(spark, scratch):
    from pyspark.sql import functions as F
    from tarmac.streaming.delays import delay_batch_writer
    work = os.path.join(scratch, "work")
    rows = [(flight("KKK", "AA", 10), T0)]
    batch = spark.createDataFrame(rows, "value string, ts timestamp")
    write = delay_batch_writer(f"{work}/table", "origin_carrier", cumulative=True)
    write(batch, 0)
    write(batch.withColumn("value", F.lit(flight("KKK", "AA", 90))), 0)
    got = delays.read_delay_table(spark, f"{work}/table", "origin_carrier").collect()
    assert [tuple(r) for r in got] == [("KKK", "AA", 10.0)]


def brute_force_windows(messages, length=600, slide=2):
    counts = Counter()
    for value, ts in messages:
        if value is None:
            continue
        epoch = (ts - datetime.datetime(1970, 1, 1)).total_seconds()
        for word in value.split(" "):
            if not word:
                continue
            first_end = (int(epoch // slide) + 1) * slide
            for end in range(first_end, first_end + length, slide):
                counts[(end, word)] += 1
    return counts


def _as_counts(rows):
    epoch = datetime.datetime(1970, 1, 1)
    return Counter({(int((r["window_end"] - epoch).total_seconds()), r["word"]): r["n"]
                    for r in rows})


WORD_BATCHES = [
    [("words", "taxi  gate Gate", 0.3), ("words", " départ\tlate taxi ", 1.9)],
    [("words", "taxi", 3.0), ("words", "", 4.0), ("words", None, 4.5)],
    # A late message, 20 minutes before the newest one.
    [("words", "gate taxi", 1300.0), ("words", "gate", 100.0)],
]


def test_sliding_word_count_batch_matches_brute_force(spark):
    messages = [(v, T0 + datetime.timedelta(seconds=s)) for b in WORD_BATCHES for _, v, s in b]
    df = spark.createDataFrame(messages, "value string, ts timestamp")
    got = _as_counts(words.sliding_word_count(df, 600, 2).collect())
    assert got == brute_force_windows(messages)


def test_sliding_word_count_stream_matches_batch(spark, scratch):
    folder = os.path.join(scratch, "words")
    write_batches(spark, folder, WORD_BATCHES, schema=WORD_MESSAGE_SCHEMA)
    stream = read_topic(spark, folder, "words", schema=WORD_MESSAGE_SCHEMA, maxFilesPerTrigger=1)
    work = os.path.join(scratch, "work")
    query = words.start_sliding_word_count(stream, f"{work}/table", f"{work}/checkpoint",
                                           trigger={"availableNow": True})
    query.awaitTermination()
    got = _as_counts(words.read_word_counts(spark, f"{work}/table").collect())
    messages = [(v, T0 + datetime.timedelta(seconds=s)) for b in WORD_BATCHES for _, v, s in b]
    assert got == brute_force_windows(messages)


def test_preview_shows_at_most_ten_per_batch(spark, scratch):
    folder = os.path.join(scratch, "topic")
    batch = [("ontime-east", f"message {i}", 0.01 * i) for i in range(25)]
    batch += [("ontime-west", "other batch", 3.0), ("ontime-west", None, 3.1)]
    write_batches(spark, folder, [batch])
    stream = read_topic(spark, folder, "ontime-east,ontime-west")
    work = os.path.join(scratch, "work")
    query = monitor.start_preview(stream, f"{work}/checkpoint", f"{work}/capture", n=10,
                                  show=False, trigger={"availableNow": True})
    query.awaitTermination()
    shown = monitor.read_preview(spark, f"{work}/capture").collect()
    per_batch = Counter(r["batch_start"] for r in shown)
    assert sorted(per_batch.values()) == [1, 10]
    assert all(r["value"] is not None for r in shown)


def test_word_count_across_many_chunks_matches_brute_force(spark):
    import random
    rng = random.Random(7)
    # Made-up messages spread over three hours, with bursts and long gaps,
    # so stretches of window ends cross many chunk boundaries.
    vocabulary = ["taxi", "gate", "Gate", "départ", "a\tb", "1", "2"]
    messages = []
    for _ in range(400):
        second = rng.choice([rng.uniform(0, 600), rng.uniform(3000, 3700), rng.uniform(0, 10800)])
        text = " ".join(rng.choice(vocabulary + [""]) for _ in range(rng.randint(0, 6)))
        messages.append((text, T0 + datetime.timedelta(seconds=second)))
    df = spark.createDataFrame(messages, "value string, ts timestamp").repartition(5)
    for chunk_windows in (1, 3):
        got = _as_counts(words.sliding_word_count(df, 600, 2, chunk_windows=chunk_windows).collect())
        assert got == brute_force_windows(messages)
    coarse = _as_counts(words.sliding_word_count(df, 60, 4).collect())
    assert coarse == brute_force_windows(messages, length=60, slide=4)


def test_stream_keeps_only_its_newest_versions(spark, scratch):
    from tarmac.streaming.delays import delay_batch_writer
    work = os.path.join(scratch, "work")
    write = delay_batch_writer(f"{work}/table", "origin_carrier", keep_versions=2)
    for batch_id in range(5):
        rows = [(flight("KKK", "AA", 10 * batch_id), T0 + datetime.timedelta(seconds=2 * batch_id))]
        write(spark.createDataFrame(rows, "value string, ts timestamp"), batch_id)
    folders = sorted(n for n in os.listdir(f"{work}/table") if n.startswith("_v="))
    assert [n.split("_")[1] for n in folders] == ["v=0000000004", "v=0000000005"]
    got = delays.read_delay_table(spark, f"{work}/table", "origin_carrier").collect()
    assert [tuple(r) for r in got] == [("KKK", "AA", 40.0)]


def test_state_partitions_apply_to_one_query_only(spark, scratch):
    folder = os.path.join(scratch, "words")
    write_batches(spark, folder, WORD_BATCHES[:1], schema=WORD_MESSAGE_SCHEMA)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    stream = read_topic(spark, folder, "words", schema=WORD_MESSAGE_SCHEMA)
    work = os.path.join(scratch, "work")
    query = words.start_sliding_word_count(stream, f"{work}/table", f"{work}/checkpoint",
                                           trigger={"availableNow": True}, state_partitions=3)
    query.awaitTermination()
    used = {s["numShufflePartitions"] for p in query.recentProgress for s in p["stateOperators"]}
    assert used == {3}
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_replaced_partitions_are_deleted_and_rows_kept(spark, scratch):
    from pyspark.sql import types as T
    from tarmac.sinks.tables import VersionedTable
    from tarmac.streaming.upserts import upsert_batch_writer
    schema = T.StructType([T.StructField("day", T.DateType()), T.StructField("key", T.StringType()),
                           T.StructField("v", T.LongType()), T.StructField("seq", T.LongType())])
    day1, day2 = datetime.date(2022, 1, 1), datetime.date(2022, 1, 2)
    store = spark.createDataFrame([(day1, "a", 0, None), (day2, "z", 0, None)], schema)
    batches = [[(day1, "a", 1, 1)], [(day2, "b", 2, 2)], [(day1, "a", 3, 3), (day1, "c", 4, 0)]]
    results = {}
    for every in (None, 1):
        path = os.path.join(scratch, f"table-{every}")
        write = upsert_batch_writer(path, ["day", "key"], schema, order=["seq"],
                                    partition_by="day", base=store, keep_versions=every)
        for batch_id, rows in enumerate(batches):
            write(spark.createDataFrame(rows, schema), batch_id)
        table = VersionedTable(spark, path, schema, "day", base=store)
        results[every] = sorted(tuple(r) for r in table.read().collect())
        if every:
            assert sorted(table.committed()) == [2, 3]
    assert results[None] == results[1]
    assert results[1] == [(day1, "a", 3, 3), (day1, "c", 4, 0), (day2, "b", 2, 2),
                          (day2, "z", 0, None)]


def test_word_count_change_log_takes_the_newest_count_once(spark, scratch):
    from tarmac.streaming.words import PANE_COUNT_SCHEMA, pane_count_batch_writer
    t = [T0 + datetime.timedelta(seconds=s) for s in (2, 4)]
    batches = [[(t[0], "taxi", 1), (t[1], "gate", 1)], [(t[0], "taxi", 2)],
               [(t[1], "gate", 5), (t[0], "late", 1)]]
    path = os.path.join(scratch, "counts")
    write = pane_count_batch_writer(path)
    for batch_id, rows in enumerate(batches):
        write(spark.createDataFrame(rows, PANE_COUNT_SCHEMA), batch_id)
    write(spark.createDataFrame([(t[0], "taxi", 9)], PANE_COUNT_SCHEMA), 1)  # a replay
    got = words.read_word_counts(spark, path, length="2 seconds").collect()
    assert sorted((r["word"], r["window_end"], r["n"]) for r in got) == [
        ("gate", t[1], 5), ("late", t[0], 1), ("taxi", t[0], 2)]


def test_word_count_restarts_with_late_messages(spark, scratch):
    folder, work = os.path.join(scratch, "words"), os.path.join(scratch, "work")
    for start, batches in ((0, WORD_BATCHES[:2]), (2, WORD_BATCHES[2:])):
        write_batches(spark, folder, batches, start=start, schema=WORD_MESSAGE_SCHEMA)
        stream = read_topic(spark, folder, "words", schema=WORD_MESSAGE_SCHEMA, maxFilesPerTrigger=1)
        words.start_sliding_word_count(stream, f"{work}/table", f"{work}/checkpoint",
                                       trigger={"availableNow": True}).awaitTermination()
    got = _as_counts(words.read_word_counts(spark, f"{work}/table").collect())
    messages = [(v, T0 + datetime.timedelta(seconds=s)) for b in WORD_BATCHES for _, v, s in b]
    assert got == brute_force_windows(messages)


def test_delay_stream_sends_changed_means_to_a_store(spark, scratch):
    folder, work = os.path.join(scratch, "topic"), os.path.join(scratch, "work")
    write_batches(spark, folder, BATCHES)
    stream = read_topic(spark, folder, "ontime-east,ontime-west")
    store = {"fmt": "parquet", "keys": ["origin", "carrier"], "path": f"{work}/store",
             "rename": {"origin": "airport", "avg_dep_delay": "mean"}}
    delays.start_delay_stream(stream, "origin_carrier", f"{work}/table", f"{work}/checkpoint", cumulative=True,
                              trigger={"availableNow": True}, store=store).awaitTermination()
    got = spark.read.parquet(f"{work}/store").select("airport", "carrier", "mean").collect()
    assert {(r[0], r[1]): r[2] for r in got} == {("KKK", "AA"): 30.0, ("JJJ", "AA"): 4.0}


def test_word_count_of_many_files_counts_every_message(spark, sf0001, scratch, monkeypatch):
    # Each file spans the whole period, as the files of a stored table may.
    from tarmac.plans import jobs
    from tarmac.sources.tables import read_table
    read_table(spark, sf0001, "word_messages").repartition(3).write.parquet(f"{scratch}/word_messages.parquet")
    monkeypatch.setattr(jobs, "FILES_PER_BATCH", 1)
    streamed, replayed = (job(spark, scratch) for job in (jobs.sliding_word_count, jobs.sliding_word_count_batch))
    assert streamed.exceptAll(replayed).isEmpty() and replayed.exceptAll(streamed).isEmpty()


def test_route_preview_does_not_depend_on_arrival(spark, sf0001, scratch, monkeypatch):
    from tarmac.plans import jobs
    from tarmac.sources.tables import read_table
    read_table(spark, sf0001, "flight_messages").repartition(3).write.parquet(f"{scratch}/flight_messages.parquet")
    expected = jobs.stream_route_carrier_preview(spark, sf0001)
    monkeypatch.setattr(jobs, "FILES_PER_BATCH", 1)
    found = jobs.stream_route_carrier_preview(spark, scratch)
    assert not expected.isEmpty()
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_store_tables_follow_the_delay_streams(spark, sf0001, scratch):
    from tarmac.plans import jobs
    stored = jobs.stream_delays_to_store(spark, sf0001, path=scratch)
    again = jobs.stream_delays_to_store(spark, sf0001, path=scratch)
    assert again.exceptAll(stored).isEmpty() and stored.count() == again.count()
    for table, job in (("group2_1", jobs.stream_origin_carrier_delay), ("group2_2", jobs.stream_origin_dest_delay),
                       ("group2_3", jobs.stream_route_carrier_delay)):
        rows = stored.where(stored.store_table == table).drop("store_table")
        assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, job(spark, sf0001).collect()))


def test_saving_reports_again_changes_nothing(spark, sf0001, scratch):
    from tarmac.plans import jobs
    first = jobs.save_reports_to_store(spark, sf0001, path=scratch).collect()
    assert sorted(first) == sorted(jobs.save_reports_to_store(spark, sf0001, path=scratch).collect())
    for table, job, columns in (("group1_1", jobs.top_airports, ["airport", "flights"]), ("group2_2", jobs.origin_dest_delay, ["origin", "dest", "avg_dep_delay"])):
        found = sorted(tuple(v for v in r[1:] if v != "") for r in first if r.store_table == table)
        assert found == sorted(tuple(r) for r in job(spark, sf0001).select(*columns).collect())


def _stop_before_last_commit(checkpoint):
    """Leave the checkpoint as a stop between a batch's last write and its commit does."""
    commits = sorted((n for n in os.listdir(f"{checkpoint}/commits") if n.isdigit()), key=int)
    for name in (commits[-1], f".{commits[-1]}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")


def test_leg_and_record_streams_resume_after_a_stop(spark, scratch):
    from tarmac.streaming import legs
    topic = f"{scratch}/topic"
    runs = {
        "legs": lambda stream, out, checkpoint: legs.start_leg_upsert_stream(stream, out, checkpoint, trigger={"availableNow": True}),
        "records": lambda stream, out, checkpoint: monitor.start_refine_stream(stream, out, checkpoint, {"availableNow": True}),
    }

    def run():
        for name, start in runs.items():
            stream = read_topic(spark, topic, "ontime-east,ontime-west", maxFilesPerTrigger=1)
            start(stream, f"{scratch}/{name}", f"{scratch}/{name}-checkpoint").awaitTermination()

    write_batches(spark, topic, [[("ontime-east", flight("ORD", "AA", 5), 0)], [("ontime-west", flight("ORD", "AA", 7), 2), ("ontime-east", flight("LAX", "UA", 1), 2)]])
    run()
    for name in runs:
        _stop_before_last_commit(f"{scratch}/{name}-checkpoint")
    write_batches(spark, topic, [[("ontime-east", flight("LAX", "UA", 3), 4)]], start=2)
    run()
    served = {r.route: r.dep_delay for r in legs.read_leg_table(spark, f"{scratch}/legs").collect()}
    assert served == {"ORD-XYZ": 7.0, "LAX-XYZ": 3.0}
    assert sorted(r.dep_delay for r in spark.read.parquet(f"{scratch}/records").collect()) == [1.0, 3.0, 5.0, 7.0]
