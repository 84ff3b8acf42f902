"""Fill-in-the-middle texts, common lines and prefix tries against plain versions on made-up rows."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from paylens.llm import common_lines, infill
from paylens.llm.prefix_trie import PerfectSlots, prefix_trie
from paylens.llm.storage import Workspace


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_infill(key, text, seed=7, share=100, suffix_first=50):
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    drawn = [int(sha(f"{seed}:{key}")[8 * k : 8 * k + 8], 16) for k in range(4)]
    one, two = sorted(d % (len(units) + 1) for d in drawn[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:one], units[one:two], units[two:]))
    if not text or re.search("<[PSM]>", text) or drawn[2] % 100 >= share:
        return text, "plain", len(units), None, None
    if drawn[3] % 100 < suffix_first:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(units), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(units), len(prefix), len(middle)


@pytest.fixture
def cut_texts():
    rng = random.Random(1)
    pieces = ["a", "é\n", "\n", "😀", "<", "P", ">", "<S", "word "]
    return ["", "a", "<P>", "x<S", "> y\n", "\n\n", "é\nü", *("".join(rng.choices(pieces, k=rng.randint(0, 60))) for _ in range(1500))]


@pytest.mark.parametrize("block", [37, infill.BLOCK])
def test_texts_are_cut_and_restored(monkeypatch, cut_texts, block):
    monkeypatch.setattr(infill, "BLOCK", block)
    drawn = infill.draws(pa.array([str(k) for k in range(len(cut_texts))]), 7)
    for share, suffix_first in ((100, 50), (60, 0)):
        columns = infill.rearrange(pa.array(cut_texts), drawn, share, suffix_first)
        rows = list(zip(*(c.to_pylist() for c in columns)))
        assert rows == [plain_infill(k, t, 7, share, suffix_first) for k, t in enumerate(cut_texts)]
        assert infill.put_back(columns[0], columns[1]).to_pylist() == cut_texts


def test_infill_of_odd_tables(spark):
    rows = [(1, None, "x"), (None, "a\nb\n", "y"), (2, "a\nb\nc", "z"), (2, "a\nb\nc", "z"), (3, "line\n" * 40_000, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")  # form is also an added column
    cut = infill.fill_in_middle(docs)
    found = infill.restore(cut).collect()
    assert [r.restored for r in found] == [t or "" for _, t, _ in rows]
    assert [r.infill for r in found] == [plain_infill("" if k is None else k, t or "")[0] for k, t, _ in rows]
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def plain_lines(docs, least_chars, least_docs):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    holders = defaultdict(list)
    for k, text in docs:
        for line in {key(line) for line in (text or "").split("\n")}:
            if k is not None and len(line) >= least_chars:
                holders[line].append(k)
    last = {line: max(ids) for line, ids in holders.items() if len(ids) >= least_docs}
    for k, text in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines if k is None or last.get(key(line), k) == k]
        yield k, "\n".join(kept), len(lines), len(lines) - len(kept)


def by_id(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("largest_join", [None, 0])
def test_common_lines_match_a_plain_count(spark, monkeypatch, largest_join):
    if largest_join is not None:  # more common lines than a broadcast may hold
        monkeypatch.setattr(common_lines, "broadcast_if_small", lambda df: df)
    rng = random.Random(3)
    common = [f"{'É' * rng.randint(0, 3)}line {k} of the common ones" for k in range(30)]
    docs = [(0, None), (1, ""), (2, "\n \n"), (None, common[0]), (9, common[0]), (9, common[0])]
    for k in range(10, 300):
        lines = [rng.choice(["  ", "\t", ""]) + rng.choice([str.upper, str])(rng.choice(common)) if rng.random() < 0.3 else f"own line {k} {rng.random()}"
                 for _ in range(rng.randint(1, 12))]
        docs.append((k, "\n".join([*lines, "short"])))
    table = spark.createDataFrame([(k, t, "x") for k, t in docs], "doc_id long, text string, line string")
    found = common_lines.drop_common_lines(table, least_chars=24, least_docs=5)
    rows = found.select("doc_id", "kept_text", "n_lines", "n_dropped").collect()
    assert by_id(rows) == by_id(plain_lines(docs, 24, 5)) and sum(r.n_dropped for r in rows) > 100
    assert common_lines.drop_common_lines(table.limit(0)).count() == 0


def test_index_takes_batches_in_any_order(spark):
    rng = random.Random(4)
    rows = [(bytes([rng.randint(0, 40)]), k) for k in range(400)]
    rng.shuffle(rows)
    index = common_lines.LineRuns(Workspace(spark, "test-lines"), least_docs=9, per_level=2)
    for begin in range(0, 400, 80):
        index.add(spark.createDataFrame(rows[begin : begin + 80], "line binary, id long"))
    assert [len(level) for level in index.levels] == [1, 0, 1]
    holders = defaultdict(list)
    for line, k in rows:
        holders[line].append(k)
    assert {(bytes(r.line), r["last"]) for r in index.common().collect()} == {(line, max(ids)) for line, ids in holders.items() if len(ids) >= 9}


def test_perfect_slots_are_gapless_and_verified():
    rng = np.random.default_rng(1)
    high = rng.integers(-(2**63), 2**63, 5000)
    high[2500:] = high[:2500]  # half of the digests differ in the lower part only
    low = rng.integers(-(2**63), 2**63, 5000)
    slots = PerfectSlots(high, low)
    assert sorted(slots.of(high, low)) == list(range(5000))
    with pytest.raises(KeyError):
        slots.of(high[:1], low[:1] + 1)


def plain_trie(conversations):
    """``conversations`` maps ids to lists of (role, text)."""
    members, children, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) if children[node] else 1
        last = len(node[-1][1].encode()) if node else 0
        saved[node] = (len(members[node]) - 1) * last + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        yield (members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(children[node]),
               leaves[node], saved[node], sha(ends))


def test_trie_matches_a_plain_one(spark):
    rng = random.Random(5)
    conversations = {k: [(rng.choice("ab"), rng.choice(["yes", "né", ""])) for _ in range(rng.choice([1, 2, 5, 40]))] for k in range(300)}
    conversations |= {k: conversations[0] for k in range(70_000, 70_900)}  # one large group of copies
    rows = [(c, turn, role, text, 1) for c, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    conversations[400] = []
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    roster = spark.createDataFrame([(400,), (3,)], "conv_id long")
    assert sorted(map(tuple, prefix_trie(turns, roster).collect()), key=str) == sorted(plain_trie(conversations), key=str)


def test_trie_of_odd_rows(spark):
    rows = [(1, 0, "user", "hi"), (1, None, None, None), (2, None, "", ""), (2, 0, "user", "hi"), (2, 0, "user", "hi"), (None, 0, "user", "hi")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    one = [("", ""), ("user", "hi")]
    assert sorted(map(tuple, prefix_trie(turns).collect()), key=str) == sorted(plain_trie({1: one, 2: [*one, one[1]]}), key=str)
    assert prefix_trie(turns.limit(0)).count() == 0
