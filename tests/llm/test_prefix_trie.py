"""The trie and running sums against plain versions over invented conversations."""

import hashlib
import random

from pyspark.sql import functions as F

from geostrata.llm.prefix_trie import end_digests, prefix_trie
from geostrata.llm.running import running


def _conversations():
    """Made-up turns: shared openings, copies, one long conversation, missing values and one without turns."""
    draw, talks = random.Random(3), {}
    for conv in range(60):
        start = talks[draw.randrange(conv)] if conv and draw.random() < 0.8 else []
        talks[conv] = start[:draw.randrange(len(start) + 1)] + [
            (draw.choice(["user", "assistant", None]), draw.choice(["a b", "c", "", None, "d  e\nf"])) for _ in range(draw.randrange(4))]
    talks[60] = [("user", str(i % 7)) for i in range(300)]
    talks[61] = talks[60][:150] + [("user", "x")]
    talks[62] = list(talks[60])
    talks[63] = []
    return talks


def _expected(talks):
    talks = {c: tuple((r or "", t or "") for r, t in turns) for c, turns in talks.items()}
    members = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(conv)
    rows = {}
    for node in sorted(members, key=len, reverse=True):
        below = [rows[n] for n in members if len(n) == len(node) + 1 and n[:-1] == node]
        ends = ",".join(map(str, sorted(c for c in members[node] if len(talks[c]) == len(node))))
        words = len(node[-1][1].split()) if node else 0
        rows[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                      sum(b[5] for b in below) or 1, (len(members[node]) - 1) * words + sum(b[6] for b in below),
                      hashlib.sha256(ends.encode()).hexdigest())
    return sorted(rows.values(), key=str)


def test_trie_matches_a_plain_one(spark):
    talks = _conversations()
    rows = [(c, i or None, r, t, "aside") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "aside")], "conv_id long, turn int, role string, text string, depth string")
    trie = prefix_trie(turns.repartition(5), spark.createDataFrame([(c,) for c in [*talks, None]], "conv_id long"))
    found = trie.nodes.join(end_digests(trie.ends), ["n1", "n2"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("digest", F.sha2(F.lit(""), 256))).collect()
    assert sorted(map(tuple, found), key=str) == _expected(talks)


def test_trie_of_nothing(spark):
    trie = prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert trie.nodes.count() == trie.ends.count() == end_digests(trie.ends).count() == 0


def test_running_sums_go_on_across_partitions(spark):
    draw = random.Random(4)
    rows = [(0 if i % 3 else i % 40, i, draw.randrange(-9, 9)) for i in range(3000)]
    found = running(spark.createDataFrame(rows, "g long, i long, x long").repartition(7), ["g"], ["i"], ["x"], base=3).collect()
    assert len({r.g for r in found}) > 10
    count, total = {}, {}
    for r in sorted(found, key=lambda r: (r.g, r.i)):
        n, before = count.get(r.g, 0), total.get(r.g, 0)
        total[r.g] = before + r.x * 3 ** n
        assert (r.pos, r.x_before % 2 ** 64, r.x_sum % 2 ** 64) == (n, before % 2 ** 64, total[r.g] % 2 ** 64)
        count[r.g] = n + 1
