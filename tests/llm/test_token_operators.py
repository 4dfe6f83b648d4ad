"""Shared prefixes, tokens of two tokenizers and packed sequences, against brute force on made-up rows."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from quarry.llm import conversation_trie, packing, token_alignment
from quarry.llm.vocabularies import ByteTokens, loaded

# Made-up texts: scripts, control characters, a character that one vocabulary writes for spaces, very long words, repeats.
TEXTS = [None, "", " ", "\n ", "it's 　x\n\n y ٣² 漢字 😀", "a▁b", "<s> <|endoftext|>", "ab" * 5000, " " * 1_500_000 + "x", "the cat " * 3000, "same", "same"]


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


# --- shared prefixes ---------------------------------------------------------------------

def _trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, below = defaultdict(list), defaultdict(set)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        if node:
            below[node[:-1]].add(node)
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[b] for b in below[node]) or 1
        saved[node] = sum(saved[b] for b in below[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        out.add((
            members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(below[node]),
            leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_trie_equals_brute_force(spark, monkeypatch, seed):
    monkeypatch.setattr(conversation_trie, "RUN", 4)
    monkeypatch.setattr(conversation_trie, "IDS", 3)
    draw = np.random.default_rng(seed)
    talks = {c: [("user", "ab"[i] * (i + 1)) for i in draw.integers(0, 2, draw.integers(0, 7)).tolist()] for c in range(-5, 60)}
    talks |= {c: [("user", "b")] * 23 for c in range(60, 75)}  # long copies, and one that goes on
    talks[75] = [("user", "b")] * 40
    rows = [(c, t, role, text, "kept") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    order = draw.permutation(len(rows)).tolist()
    turns = spark.createDataFrame([rows[i] for i in order], "conv_id long, turn long, role string, text string, depth string")
    convs = spark.createDataFrame([(c,) for c in talks] + [(3,), (None,)], "conv_id long")
    found = [tuple(r) for r in conversation_trie.prefix_trie(conversation_trie.number_turns(turns), convs).collect()]
    assert len(found) == len(set(found)) and set(found) == _trie(talks)


def test_trie_of_odd_turns(spark):
    rows = [(1, None, None, None), (1, 0, "user", "x"), (1, 0, "user", "x"), (2, 5, "", ""), (None, 1, "user", "x")]
    turns = conversation_trie.number_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = conversation_trie.prefix_trie(turns, turns.select("conv_id")).collect()
    assert {tuple(r) for r in found} == _trie({1: [("", ""), ("user", "x"), ("user", "x")], 2: [("", "")]})
    assert not conversation_trie.prefix_trie(turns.limit(0), turns.select("conv_id").limit(0)).collect()


def test_parentheses_close_where_a_stack_says():
    draw = np.random.default_rng(3)
    for parent in (np.array([draw.integers(-1, i) for i in range(5000)]), np.arange(-1, 3000), np.zeros(0, np.int64)):
        tree = conversation_trie.Parentheses(parent)
        stack, want = [], {}
        for at, opened in enumerate(tree.opened.tolist()):
            if opened:
                stack.append(at)
            else:
                want[stack.pop()] = at
        opens = np.flatnonzero(tree.opened)
        assert tree.close(opens).tolist() == [want[i] for i in opens.tolist()]


# --- tokens of two tokenizers ------------------------------------------------------------

def test_alignment_equals_brute_force(spark, tokenizer):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.createDataFrame([(i // 2, t, "mine") for i, t in enumerate(TEXTS)], "doc_id long, text string, N_A string")
    found = token_alignment.align(docs.repartition(3))
    assert found.columns[:2] == ["doc_id", "text"] and "N_A" not in found.columns
    spelled = loaded(ByteTokens, None, "byte_bpe_50k.json").spellings
    times, texts = Counter(), []
    for t in TEXTS:
        whole = f" {t}".encode() if t else b""
        sides = [[(i, spelled[i]) for i in tokenizer.encode(f" {t}", add_special_tokens=False).ids] if t else []]
        pieces = [(i, model.id_to_piece(i)) for i in (model.encode(t) if t else [])]
        sides.append([(i, bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces])
        if any(b"".join(s for _, s in side) != whole for side in sides):
            sides = [[], []]
        ends = [{sum(len(s) for _, s in side[: k + 1]): k for k in range(len(side))} if len(side) < 100 else _ends(side) for side in sides]
        cuts = sorted(ends[0].keys() & ends[1].keys())
        links = [(sides[0][ends[0][e]][0], sides[1][ends[1][e]][0]) for e in cuts]
        groups, at = [], [0, 0]
        for e in cuts:
            upto = [ends[k][e] + 1 for k in (0, 1)]
            groups.append("|".join(",".join(str(i) for i, _ in sides[k][at[k] : upto[k]]) for k in (0, 1)))
            at = upto
        times.update(links)
        texts.append((t, len(sides[0]), len(sides[1]), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    most = Counter()
    for (_, b), n in times.items():
        most[b] = max(most[b], n)
    want = Counter((t, a, b, len(ln), len(ln), sum(times[x] == most[x[1]] for x in ln), sum(times[x] for x in ln), h) for t, a, b, ln, h in texts)
    assert Counter(tuple(r)[1:] for r in found.collect()) == want
    assert not token_alignment.align(docs.limit(0)).collect()


def _ends(side: list[tuple[int, bytes]]) -> dict[int, int]:
    return dict(zip(np.cumsum([len(s) for _, s in side]).tolist(), range(len(side))))


def test_perfect_hash_numbers_its_keys_without_gaps():
    for n in (0, 1, 2, 3, 1000, 50_000):
        keys = np.unique(np.random.default_rng(n).integers(0, 2**60, n).astype(np.uint64))
        made = token_alignment.PerfectHash.of(keys)
        assert sorted(made.number(keys).tolist()) == list(range(len(keys)))
        assert (made.number(keys + np.uint64(2**61)) == -1).all()


# --- packed sequences --------------------------------------------------------------------

def _fewest(sizes: list[int], room: int) -> int:
    """The fewest sequences, by trying all ways."""
    best = len(sizes)

    def go(i: int, bins: list[int]) -> None:
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(sizes):
            best = len(bins)
            return
        for b in {bins.index(x) for x in bins if x + sizes[i] <= room}:
            go(i + 1, [*bins[:b], bins[b] + sizes[i], *bins[b + 1 :]])
        go(i + 1, [*bins, sizes[i]])

    go(0, [])
    return best


def test_fixed_sets_cost_no_sequence():
    draw = np.random.default_rng(4)
    for _ in range(150):
        room = int(draw.integers(5, 25))
        sizes = sorted(draw.integers(1, room + 1, draw.integers(1, 10)).tolist(), reverse=True)
        left = np.bincount(sizes, minlength=room + 1)
        fixed = sum(times for _, times in packing.fixed_sets(left))
        rest = np.repeat(np.arange(room + 1), left)[::-1].tolist()
        assert fixed + (_fewest(rest, room) if rest else 0) == _fewest(sizes, room)


def test_plan_fills_every_sequence_without_gaps():
    draw = np.random.default_rng(5)
    for n, low, high in ((0, 1, 2), (400, 1, 100), (3000, 20, 45), (3000, 1, 9)):
        sizes = draw.integers(low, high + 1, n)
        bins, seen = defaultdict(list), set()
        for length, first, many, sequence, each, offset in packing.plan(np.bincount(sizes, minlength=101)):
            for i in range(many):
                bins[sequence + i // each].append((offset + i % each * length, length))
                seen.add((length, first + i))
        assert len(seen) == n
        for pieces in bins.values():
            ends = [at + length for at, length in sorted(pieces)]
            assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 100
        assert len(bins) <= sizes.sum() / 100 * 11 / 9 + 2


def test_sequences_hold_all_documents_whole(spark, tokenizer):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, offset int")
    packed = packing.pack(packing.cut_documents(docs)).cache()
    whole = {r.sequence_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in packing.sequences(packed).collect()}
    assert max(map(len, whole.values())) <= packing.ROOM
    found = defaultdict(list)
    for r in packed.orderBy("doc_id", "piece").collect():
        assert r.start == len(found[r.doc_id]) and (r.piece == 0 or r.length == packing.ROOM)
        found[r.doc_id] += whole[r.sequence_id][r.offset : r.offset + r.length]
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(TEXTS)}
    assert sum(map(len, whole.values())) == sum(map(len, found.values()))
    assert not packing.pack(packing.cut_documents(docs.limit(0))).collect()
