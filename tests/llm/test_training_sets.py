"""Packing, resampling and conversation repair against plain versions. All texts and turns are made up."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import pytest
from tokenizers import Tokenizer

from docsignals.llm import repairs
from docsignals.llm.packing import SquaredGaps, WordTokens, pack_documents
from docsignals.llm.repairs import repair_conversations, report_repairs
from docsignals.llm.resampling import resample_documents


def texts(count: int, longest: int) -> list[str]:
    pick = random.Random(7)
    words = ["", "Tree", "d'été", "naïve,", "42", "it's", "x" * 70, "日本語", "été", "(ok)", "a\x1cb", " "]
    words += [f"w{i}" for i in range(300)]
    return [pick.choice([" ", "\n", "\t "]).join(pick.choices(words, k=pick.randint(0, longest))) for _ in range(count)]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_packing_keeps_every_token_in_gapless_sequences(spark, vocabulary):
    rows = [*enumerate(texts(300, 120)), (5, None), (None, "no id"), (7, "again"), (7, "again"), (900, "long " * 700)]
    docs = spark.createDataFrame([(i, t, "own", 1) for i, t in rows], "doc_id long, text string, ids string, length int")
    found = pack_documents(docs.repartition(3), vocabulary, length=256).collect()
    plain = Tokenizer.from_str(vocabulary)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 256)):
            expected[doc_id, piece, start, tuple(ids[start : start + 256])] += 1
    numbers = lambda data: tuple(int.from_bytes(data[i : i + 4], "little") for i in range(0, len(data), 4))
    assert Counter((r.doc_id, r.piece, r.start, numbers(r.ids)) for r in found) == expected
    sequences = defaultdict(list)
    for r in found:
        assert r.length == len(r.ids) // 4
        sequences[r.sequence_id].append((r.offset, r.length))
    ends = []
    for pieces in sequences.values():
        end = 0
        for offset, size in sorted(pieces):
            assert offset == end
            end += size
        ends.append(end)
    assert max(ends) <= 256
    assert len(ends) <= math.ceil(sum(ends) / 256 * 1.03)
    assert pack_documents(docs.limit(0), vocabulary).collect() == []


def test_packing_places_by_least_sum_of_squares():
    pick, bins, gaps = random.Random(3), SquaredGaps(20), Counter()
    for item in range(400):
        size = pick.randint(1, 20)
        sums = {}
        for gap in [20, *(g for g in gaps if g >= size and gaps[g])]:
            after = gaps - Counter({gap: 1}) if gap < 20 else +gaps
            after[gap - size] += 1
            sums[gap] = sum(n * n for g, n in after.items() if g)
        bins.add(item, size)
        now = Counter({g: int(n) for g, n in enumerate(bins.counts) if n and g})
        assert sum(n * n for n in now.values()) == min(sums.values())
        gaps = now


def test_tokenizers_that_keep_blanks_get_whole_texts():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    words, plain = WordTokens(definition), Tokenizer.from_str(definition)
    for text, ids in zip(sample := texts(20, 30), words.encode([t.encode() for t in sample])):
        assert [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)] == plain.encode(text).ids


def test_resampling_equals_a_plain_version(spark):
    rows = [*enumerate(texts(250, 90)), (250, None), (251, ""), (251, "x " * 40), (251, "x " * 40), (None, "w1 w2 " * 15)]
    target = ["w1 w2 w3", "Tree, w4 w5?", None, "42 日本語"]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, rank int, segment int").repartition(3)
    found = resample_documents(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=20)

    def features(text):
        lowered = (text or "").encode().lower() if (text or "").isascii() else (text or "").translate({i: i + 32 for i in range(65, 91)}).encode()
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        runs = [b" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run) % 10000 for run in runs]

    source, wanted = (Counter(b for t in all_texts for b in features(t)[1]) for all_texts in ([t for _, t in rows], target))
    whole, aim = source.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (whole + 10000) / ((source[b] + 1) * (aim + 10000))))
    expected = []
    for doc_id, text in rows:
        n_words, buckets = features(text)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, buckets))
        expected.append([doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words])
    drawn = [r for r in expected if r[4] >= 20]
    drawn.sort(key=lambda r: (-r[3], r[0] is None, r[0] or 0, r[1], r[2]))
    ranks = defaultdict(list)
    for rank, row in enumerate(drawn, 1):
        ranks[tuple(row)].append(rank if rank <= len(drawn) * 20 // 100 else None)
    result = [(*row[:4], ranks[tuple(row)].pop(0) if row[4] >= 20 else None) for row in expected]
    order = lambda rows: sorted(map(str, map(tuple, rows)))
    assert order(found.collect()) == order(result)
    assert resample_documents(docs.limit(0), docs.limit(0)).collect() == []


# --- conversations ------------------------------------------------------------------------

LINES = ["Made up.", "Why?", "cut off", "  ", "", None, "Fine!\n"]
ROLES = ["system", "user", "assistant", "user", "assistant", "tool", None]


def conversations() -> list[tuple]:
    pick = random.Random(11)
    rows = []
    for conv in [*range(150), None]:
        for turn in range(pick.randint(1, 6)):
            row = (conv, pick.choice([turn, turn, turn + 1, None]), pick.choice(ROLES), pick.choice(LINES))
            rows += [row] * pick.choice([1, 1, 1, 2])
    return rows


def plain_repair(rows: list[tuple]) -> tuple:
    """Try all edits of a short conversation."""
    low = lambda value: (value is not None, value if value is not None else 0)
    rows = sorted(rows, key=lambda r: (low(r[1]), r[2] is not None, r[2] or "", r[3] is not None, r[3] or ""))
    faults, seen = [], set()
    for _, _, role, text in rows:
        last = (text or "").rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        if last:
            seen.add((role, text))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(maxsize=None)
    def best(i: int, before: str, inserted: int) -> tuple:
        options = [(0, "", ())] if i == len(rows) and before in ("", "a") else []
        if inserted < 2:
            for role in set(follows[before]) - {"s"}:
                cost, audit, turns = best(i, role, inserted + 1)
                options.append((cost + 3, "I" + audit, ((("user" if role == "u" else "assistant"), ""), *turns)))
        if i < len(rows):
            cost, audit, turns = best(i + 1, before, 0)
            options.append((cost + 4, "D" + audit, turns))
            if faults[i] not in ("blank", "duplicate"):
                _, _, role, text = rows[i]
                more = 3 if faults[i] else 0
                for new in [role, "user", "assistant"]:
                    if new and new[0] in follows[before]:
                        cost, audit, turns = best(i + 1, new[0], 0)
                        kept = new == role
                        options.append((cost + more + 3 * (not kept), ("K" if kept else "R") + audit, ((new, text), *turns)))
        return min(options, default=(10**6, "", ()), key=lambda o: o[:2])

    cost, audit, turns = best(0, "", 0)
    initials = [(r[2] or "")[:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    known = [r[1] for r in rows if r[1] is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in turns).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest


def test_conversation_repairs_equal_trying_all_edits(spark):
    rows = conversations()
    by_id = defaultdict(list)
    for row in rows:
        by_id[row[0]].append(row)
    turns = spark.createDataFrame([(*r, "own") for r in rows], "conv_id long, turn long, role string, text string, fault string")
    found = {r.conv_id: tuple(r)[1:] for r in report_repairs(repair_conversations(turns)).collect()}
    assert found == {conv: plain_repair(own) for conv, own in by_id.items()}
    assert report_repairs(repair_conversations(turns.limit(0))).collect() == []


@pytest.mark.parametrize("prime", [repairs._PRIME, 3])
def test_long_conversations_settle_and_survive_hash_collisions(monkeypatch, prime):
    monkeypatch.setattr(repairs, "_PRIME", prime)
    pick = random.Random(2)
    rows = [(i, pick.choice(["user", "assistant", "system"]), "t.", pick.choice([None, None, "truncated", "duplicate"])) for i in range(400)]
    whole, parts = repairs.Repairs(), repairs.Repairs()
    edits = []
    for i, row in enumerate(rows):
        whole.add(row)
        parts.add(row)
        if i % 50 == 49:
            edits += parts.settled()
            assert max(edit.depth for _, edit in parts.best.values()) < 30
    kinds = "".join(e.kind for e in whole.finish())
    assert "".join(e.kind for e in [*edits, *parts.finish()]) == kinds
    monkeypatch.setattr(repairs, "comes_first", lambda a, b: [e.kind for e in repairs._chain(a)] < [e.kind for e in repairs._chain(b)])
    plain = repairs.Repairs()
    for row in rows:
        plain.add(row)
    assert "".join(e.kind for e in plain.finish()) == kinds
