"""Phrases, formatted conversations and hard negatives against plain versions on small made-up rows."""

import hashlib
import os
import random
import re
import subprocess
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rentwise.llm import chat, negatives, phrases, queries

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_collocations(docs, least, top):
    counts, totals = Counter(), Counter()
    for text, lang in docs:
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(found)
            counts.update((lang or "und", *found[i : i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1))
    rows = []
    for (lang, *w), a in counts.items():
        if len(w) < 2 or a < least:
            continue
        if len(w) == 2 and any(len(g) == 4 and g[0] == lang and f >= least and w in ([*g[1:3]], [*g[2:4]]) and 2 * f >= a for g, f in counts.items()):
            continue
        cuts = [(counts[lang, *w[:k]], counts[lang, *w[k:]]) for k in range(1, len(w))]
        score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        rows.append((lang, " ".join(w), a, l, r, totals[lang], score))
    rows.sort(key=lambda x: (x[0], -x[6], -x[2], x[1].encode()))
    ranks = Counter()
    out = []
    for lang, *rest in rows:
        ranks[lang] += 1
        if ranks[lang] <= top:
            out.append((lang, ranks[lang], *rest))
    return out


def test_collocations_match_a_plain_count(spark):
    pick = random.Random(5)
    vocabulary = [*"abcdefghij", "É", "x y", "Z"]
    docs = [("".join(pick.choice(vocabulary) + pick.choice([" ", " ", " ", "\t", "  ", ", ", "\n"]) for _ in range(200)), lang) for lang in ["en", "de", None] * 8]
    docs += [("new york city. " * 30, "en"), ("new york " * 12, "en"), (None, "en"), ("", "de"), (" \t.;", "xx"), ("one two", "fr"), ("same same " * 40, "de")]
    frame = spark.createDataFrame([(*d, i, 1, "k") for i, d in enumerate(docs)], "text string, lang string, block int, words int, phrase string")
    for top in (2000, 7):
        found = [tuple(r) for r in phrases.collocations(frame.repartition(5), top=top).orderBy("lang", "rank").collect()]
        assert found == plain_collocations(docs, 10, top)
    assert phrases.collocations(frame.limit(0)).count() == 0


def test_fingerprints_of_a_share_are_added_up_over_blocks():
    shares = phrases.Shares(3)
    start = shares.size
    given = {7: {start: 4, start + 9: 9, 2 * start - 1: 255}, 8: {start: 6, start + 9: 0, start + 70_000: 3}}
    pieces = []
    for block, marks in given.items():
        for share, at, stored in shares.cut(np.array(sorted(marks), np.uint64)):
            pieces.append({"block": block, "share": share, "marks": stored, "counts": bytes(marks[m] for m in sorted(marks))[at]})
    found = phrases.frequent(pa.Table.from_pylist(pieces), shares, 10)
    assert [shares.read(np.array([r["share"]]), [r["marks"]]).tolist() for r in found.to_pylist()] == [[start, 2 * start - 1], [start]]


def test_colliding_phrases_of_a_block_stay_apart(monkeypatch):
    monkeypatch.setattr(phrases, "mixed", lambda values, seed: np.zeros(len(values), np.uint64))
    body, _ = phrases._coded(pa.table({"text": ["a b a b c"], "lang": ["en"]}))
    shares = phrases.Shares(1)
    pointers = pa.table({"share": [0], "marks": [bytes(shares.width)]})
    total = Counter()
    for r in phrases.spelled_out(pointers, pa.table({"body": [phrases.pack(**body)]}), shares, 2).to_pylist():
        total[r["phrase"]] += r["count"]
    assert total == {"a": 2, "b": 2, "c": 1, "a b": 2, "b a": 1, "b c": 1}


CHATS = [
    (1, 2, "assistant", " Yes.\n\n"), (1, 1, "user", "Is it?"), (1, 3, "user", None), (1, 4, "assistant", "é日本 👍🏽 <|endoftext|> "),
    (2, 1, "user", "[INST]x[/INST\\]</s\\\\>"), (2, 2, "assistant", "</s>[INST] ok [/INST]"), (2, 3, "assistant", "]</s>\\"),
    (3, 1, "assistant", ""), (4, None, None, "no role"), (4, 1, "[INST]", "a mark as role"), (5, 1, "tool", "\u0000  "),
    (None, 1, "user", "no id"), (None, 1, "assistant", "same"), (None, 1, "assistant", "same"),
]


@pytest.mark.parametrize("part", [2_000_000, 5])
def test_conversations_read_back_as_they_were(spark, part):
    frame = spark.createDataFrame([(*c, "t") for c in CHATS], "conv_id bigint, turn bigint, role string, text string, part string").repartition(3)
    wanted = {}
    for key in {c[0] for c in CHATS}:
        turns = sorted((c[1:] for c in CHATS if c[0] == key), key=lambda t: (t[0] or 0, t[1] or "", t[2] or ""))
        said = "".join(t[2] or "" for t in turns if t[1] == "assistant")
        whole = "".join(f"{t[1] or ''}\n{t[2] or ''}\n" for t in turns)
        wanted[key] = (len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(said), hashlib.sha256(said.encode()).hexdigest())
    found = queries.chat_digests(frame, TOKENIZER, part_chars=part).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in found} == wanted and len(found) == len(wanted)
    parts = chat.format_chats(frame, TOKENIZER, part_chars=part).collect()
    assert sum(r.formatted_chars for r in found) == sum(len(r.formatted) for r in parts)
    assert all(len(r.ids) == len(r.loss) for r in parts) and (len(parts) > len(wanted)) == (part == 5)
    assert chat.format_chats(frame.limit(0), TOKENIZER).count() == 0


def plain_negatives(rows, anchors):
    out = []
    for a, label, v in anchors:
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, m) for i, m, w in rows if i != a and len(w) == len(v))
        for s, p, _ in [x for x in scored if x[2] == label][:5]:
            near = [(n, -t) for t, n, m in scored if m != label and 80 * -s <= 100 * -t <= 100 * -s][:5]
            out += [(a, p, k, n, -s, t) for k, (n, t) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [10_000, 20])
def test_hard_negatives_match_all_products(spark, monkeypatch, size):
    monkeypatch.setattr(negatives, "ROWS_AT_ONCE", size)
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", size)
    pick = random.Random(2)
    rows = [(i, pick.randint(0, 2), [pick.randint(-3, 9) for _ in range(4)]) for i in range(150)]
    rows += [(200 + i, i % 2, [5, 5, 5, 5]) for i in range(30)] + [(300, 7, [1, 1, 1, 1]), (301, 0, [2, 3]), (302, 0, [3, 3]), (303, 1, [3, 2]), (304, 0, [-9] * 4)]
    odd = [(None, 1, [9] * 4), (400, None, [9] * 4), (401, 1, None), (402, 1, [None, 9, 9, 9]), rows[3], rows[3]]
    frame = spark.createDataFrame([(*r, 1, 2) for r in rows + odd], "vec_id bigint, label int, vector array<bigint>, size int, slot int")
    asked = (F.col("vec_id") % 10 == 0) | F.col("vec_id").isin(301, 304)
    found = sorted(tuple(r) for r in negatives.hard_negatives(frame, frame.where(asked)).collect())
    assert found == plain_negatives(rows, [r for r in rows if r[0] % 10 == 0 or r[0] in (301, 304)])
    assert negatives.hard_negatives(frame, frame.limit(0)).count() == 0


def test_chats_are_coded_without_threads_of_their_own():
    code = f"""
import os
from rentwise.llm import chat
coder = chat.chat_tokenizer(open({TOKENIZER!r}).read())
before = len(os.listdir("/proc/self/task"))
for text in ["made up for the test"] * 50:
    ids, loss = chat.encode(coder, text, [(0, 4), (7, 20)])
    assert chat.learned_texts(ids, loss, coder) == ["made", " for the test"]
print(len(os.listdir("/proc/self/task")) - before)
"""
    assert subprocess.run([sys.executable, "-c", code], stdout=subprocess.PIPE, text=True, check=True).stdout == "0\n"
