"""The conversation trie against a plain version that walks every conversation."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from propensa.llm import conversation_trie as trie
from propensa.llm import queries

SCHEMA = "conv_id long, turn long, role string, text string, depth int, level string"
# Made-up chat turns: copies, branches at every depth, null fields, repeated rows, negative and large ids.
CHATS = {1: "abc", 2: "abc", 3: "ab", 4: "abd", 5: "x", 6: "abcde", 7: "abcdf", -8: "abcde", 10**12: "xy", 2500: "abc", 11: "a"}


def plain(sequences):
    nodes, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in sequences.items():
        for d in range(len(turns) + 1):
            nodes[tuple(turns[:d])].append(conv_id)
    for prefix in nodes:
        if prefix:
            children[prefix[:-1]].append(prefix)
    totals, out = {}, {}
    for prefix in sorted(nodes, key=len, reverse=True):
        members, below = nodes[prefix], [totals[k] for k in children[prefix]]
        saved = (len(members) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        totals[prefix] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
        ends = ",".join(str(c) for c in sorted(members) if len(sequences[c]) == len(prefix))
        out[min(members), len(prefix)] = (min(nodes[prefix[:-1]]) if prefix else None, len(members), len(below),
                                          *totals[prefix], sha256(ends.encode()).hexdigest())
    return out


def rows(frame):
    got = frame.collect()
    out = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in got}
    assert len(out) == len(got)
    return out


def test_trie_of_made_up_chats(spark):
    data = [(c, k, "user", t * 3, 7, "z") for c, chat in CHATS.items() for k, t in enumerate(chat)]
    data += [(20, None, None, None, 7, "z"), (20, 0, "user", "", 7, "z"), (20, 0, "user", "", 7, "z"), (None, 1, "user", "lost", 7, "z")]
    turns = trie.digest_turns(spark.createDataFrame(data, SCHEMA).repartition(3))
    ids = turns.select("conv_id").distinct().unionByName(spark.createDataFrame([(99,)], "conv_id long"))
    sequences = {c: [("user", t * 3) for t in chat] for c, chat in CHATS.items()}
    sequences |= {20: [("", ""), ("user", ""), ("user", "")], 99: []}
    assert rows(trie.prefix_trie(turns, ids)) == plain(sequences)


def test_many_copies_of_one_long_chat(spark):
    # Made-up: 3,000 copies of one chat whose ids fill several pieces, and one longer one.
    chats = spark.range(3000).select(F.col("id").alias("conv_id"), F.explode(F.sequence(F.lit(1), F.when(F.col("id") == 1700, 60).otherwise(40))).alias("turn"))
    turns = trie.digest_turns(chats.withColumns({"role": F.lit("user"), "text": F.col("turn").cast("string")}))
    sequences = {c: [("user", str(t)) for t in range(1, (60 if c == 1700 else 40) + 1)] for c in range(3000)}
    assert rows(trie.prefix_trie(turns, spark.range(3000).select(F.col("id").alias("conv_id")))) == plain(sequences)


def test_no_conversations(spark):
    turns = trie.digest_turns(spark.createDataFrame([], SCHEMA))
    assert trie.prefix_trie(turns, turns.select("conv_id")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_shared_openings(spark, data_root, scale):
    stored = defaultdict(list)
    for r in spark.read.parquet(f"{data_root}/{scale}/conversations.parquet").orderBy("turn").collect():
        stored[r["conv_id"]].append((r["role"], r["text"]))
    sequences = {}
    for c, turns in stored.items():
        h = crc32(str(c).encode()) % 9
        sequences[c] = stored.get(c - c % 5, [])[:h] + turns[h:]
    assert rows(queries.conversation_prefixes(spark, f"{data_root}/{scale}")) == plain(sequences)
