import datetime as dt
import json
import os

from ledgerflow.streaming import messages, words


def test_word_counts_split_on_single_spaces(spark):
    df = spark.createDataFrame([("a  b\tc",), ("a",)], "value string")
    got = {r.word: r["count"] for r in words.word_counts(df).collect()}
    assert got == {"a": 2, "": 1, "b\tc": 1}


def test_per_batch_counts_and_restart(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def add(name, lines):
        with open(os.path.join(src, name), "w") as fh:
            fh.write("\n".join(json.dumps({"value": x}) for x in lines))

    add("0.json", ["x y", "x"])
    words.stream_word_counts(words.read_message_files(spark, src), out, ckpt).awaitTermination()
    add("1.json", ["x"])
    words.stream_word_counts(words.read_message_files(spark, src), out, ckpt).awaitTermination()
    got = sorted((r.batch_id, r.word, r["count"]) for r in words.read_counts(spark, out).collect())
    assert got == [(0, "x", 2), (0, "y", 1), (1, "x", 1)]


def test_decode_replaces_invalid_utf8(spark):
    df = spark.createDataFrame([(b"1", b"ok \xff")], messages.MESSAGE_SCHEMA)
    r = messages.decode(df).collect()[0]
    assert (r.key, r.value) == ("1", "ok �")


def test_time_messages(spark):
    df = spark.createDataFrame([(7, dt.datetime(2024, 1, 1, 13, 5, 9))], "event_id bigint, ts timestamp")
    r = messages.time_messages(df).collect()[0]
    assert (r.key, bytes(r.value)) == ("7", b"13:05:09")


def test_repeats_are_dropped_across_a_restart_and_late_messages_go(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, n) for n in ("in", "out", "ckpt"))
    noon = dt.datetime(2024, 1, 1, 12)

    def run(*sent):
        rows = [(k, v, noon + dt.timedelta(minutes=m)) for k, v, m in sent]
        spark.createDataFrame(rows, messages.TIMED_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        stream = messages.read_messages(spark, src, timed=True)
        messages.consume(stream, out, ckpt, repeats_within="1 hour").awaitTermination()
        return sorted((r.key or "", r.value or "") for r in spark.read.parquet(out).collect())

    first = run((b"1", b"a", 0), (b"1", b"a", 5), (b"1", b"b", 5), (b"1a", b"", 6), (None, b"a", 7), (b"", b"a", 7))
    assert first == [("", "a"), ("", "a"), ("1", "a"), ("1", "b"), ("1a", "")]
    # A repeat of the first run and a new message, which moves the time on by three hours.
    second = run((b"1", b"b", 20), (b"2", b"c", 200))
    assert second == sorted([*first, ("2", "c")])
    # Too late to tell whether it is a repeat; and the same content again, long after, is a new message.
    assert run((b"3", b"late", 30), (b"1", b"b", 210)) == sorted([*second, ("1", "b")])
