"""Token counts, spelling variants and the conversation trie against plain Python versions.

All texts and chat turns here are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierline.llm import conversation_trie as trie
from tierline.llm import spelling
from tierline.llm.token_counts import TokenCounter, token_count


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# --- token counts -----------------------------------------------------------------------------

ODD_PIECES = ["a", "B", "é", "é", "́", " ", "\n", "\t", "\x0b", "\x1c", " ", "　", "1", "½", "'s", "'", "<|endoftext|>", "<|", "Σ", "字", "。", "!", "_", "🙂", "a b"]


@pytest.mark.parametrize("name, run_bytes", [("word_bpe_49k.json", 7), ("word_bpe_49k.json", 60), ("byte_bpe_50k.json", 40)])
def test_token_counts_equal_the_library_however_texts_are_cut(name, run_bytes):
    draw = random.Random(1)
    texts = ["".join(draw.choice(ODD_PIECES) for _ in range(draw.randrange(40))) for _ in range(3000)] + [None, ""]
    whole = Tokenizer.from_file(tokenizer_file(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)
    counted = TokenCounter(tokenizer_file(name), run_bytes).count(pa.array(texts)[5:])
    assert list(counted) == [len(e) for e in whole[5:]]


def test_token_counts_of_odd_rows(spark):
    long = "many different words, 1234 of them! " * 40_000
    rows = [(1, "Hello there", "x"), (1, "Hello there", "x"), (2, None, None), (None, " \n", None), (3, long, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    path = tokenizer_file("word_bpe_49k.json")
    got = docs.select("doc_id", token_count(F.col("text"), path).alias("n")).collect()
    expected = len(Tokenizer.from_file(path).encode(long, add_special_tokens=False))
    assert sorted(map(tuple, got), key=str) == sorted([(1, 2), (1, 2), (2, 0), (None, 0), (3, expected)], key=str)
    assert docs.limit(0).select(token_count(F.col("text"), path)).collect() == []


# --- spelling variants ------------------------------------------------------------------------


def near_by_brute_force(words):
    near = defaultdict(set)
    for a in words:
        for b in words:
            same = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
            if same or len(a) + 1 == len(b) and any(b[:k] + b[k + 1 :] == a for k in range(len(b))):
                near[a].add(b)
                near[b].add(a)
    return near


def grouped_by_brute_force(counts):
    near, forms = near_by_brute_force(list(counts)), {}
    for word, n in counts.items():
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None

    def root(word):
        while forms[word]:
            word = forms[word]
        return word

    return {w: (forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()}


def variants(seed, n):
    """Words and misspelt forms of them, some of equal letters, with counts that tie."""
    draw, found = random.Random(seed), {}
    for _ in range(n):
        word = "".join(draw.choice("abcdeàÿ÷") for _ in range(draw.randrange(7, 11)))
        found[word] = draw.choice([2, 500, 500, 60_000])
        for _ in range(4):
            k, letter = draw.randrange(len(word)), draw.choice("abcdezß")
            word = draw.choice([word[:k] + word[k + 1 :], word[:k] + letter + word[k:], word[:k] + letter + word[k + 1 :]])
            found[word] = draw.choice([2, 3, 40, 500])
        found["".join(sorted(word))] = 7
    return {w: n for w, n in found.items() if w}


@pytest.mark.parametrize("cell_words", [16_384, 60])
def test_spelling_groups_equal_all_pairs(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    counts = variants(3, 120)
    got = spelling.group_spellings(spark, spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string"))
    assert {r["word"]: tuple(r)[1:] for r in got.collect()} == grouped_by_brute_force(counts)


def test_spelling_chains_and_no_words(spark):
    counts = {"aaaaaaa": 200_000, "aaaaaab": 20_000, "aaaaabb": 2_000, "aaaabbb": 200, "aaabbbb": 20, "aabbbbb": 2, "zzzzzzz": 9}
    got = {r["word"]: r for r in spelling.group_spellings(spark, spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert {r["root"] for w, r in got.items() if w != "zzzzzzz"} == {"aaaaaaa"}
    assert (got["zzzzzzz"]["form"], got["zzzzzzz"]["root"], got["zzzzzzz"]["n_near"]) == (None, "zzzzzzz", 0)
    assert spelling.group_spellings(spark, spark.createDataFrame([], "word string, n long")).collect() == []


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Straßen-Fahrer FAHRERIN, Ärztinnen ärztinnen", "fahrerinłfahrerin 漢字fahrerin", None, "", "x" * 50_000 + " fahrers", "x" * 50_000]
    docs = spark.createDataFrame([(t, "w") for t in [*texts, texts[0]]], "text string, word string").repartition(3)
    expected = Counter(
        re.sub("[A-Z]", lambda m: m[0].lower(), run) for t in [*texts, texts[0]] for run in re.findall("[A-Za-zÀ-ÿ]+", t or "")
    )
    got = {r["word"]: r["n"] for r in spelling.count_words(docs).collect()}
    assert got == {w: n for w, n in expected.items() if len(w) >= 7 and n >= 2}


# --- conversation trie ------------------------------------------------------------------------


def trie_by_brute_force(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in members if n and n[:-1] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_trie_equals_brute_force(spark):
    draw = random.Random(4)
    said = [("user", "tell me more"), ("assistant", "more of it"), ("user", ""), ("", "two words"), ("user", "tell me  more")]
    conversations = {c: [draw.choice(said[: 1 + c % 5]) for _ in range(draw.randrange(1, 9))] for c in range(60)}
    conversations |= {500: [said[0]] * 70, 501: [said[0]] * 70 + [said[1]], 600: [], 601: []}
    rows = [(c, k if k else None, role or None, text or None, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    rows += [(None, 1, "user", "nobody's turn", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(5)
    listed = spark.createDataFrame([(c,) for c in [*conversations, 600]] + [(None,)], "conv_id long")
    got = [tuple(r) for r in trie.conversation_trie(spark, turns, listed).collect()]
    expected = trie_by_brute_force(conversations)
    assert len(got) == len(expected) and set(got) == expected


def test_trie_of_repeated_turns_and_of_nothing(spark):
    schema = "conv_id long, turn long, role string, text string"
    again = [(1, 0, "user", "hi there"), (1, 0, "user", "hi there"), (2, None, "user", "hi there"), (2, None, "user", "hi there"), (2, 1, "user", "bye")]
    got = {(r["conv_id"], r["depth"]): r for r in trie.conversation_trie(spark, spark.createDataFrame(again, schema)).collect()}
    assert sorted(got) == [(1, 0), (1, 1), (1, 2), (2, 3)]
    assert got[1, 0]["saved_tokens"] == 4 and got[2, 3]["parent_conv_id"] == 1
    assert trie.conversation_trie(spark, spark.createDataFrame([], schema)).collect() == []


def test_id_lists_are_hashed_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(trie, "_CHUNK_BYTES", 20)
    ids = {b"a": range(5, 3000, 7), b"b": [12], b"c": [-3, 2]}
    rows = spark.createDataFrame([(name, c) for name, of in ids.items() for c in of], "name binary, conv_id long").repartition(7)
    got = {bytes(r["name"]): r["digest"] for r in trie.id_list_digests(rows).collect()}
    assert got == {name: hashlib.sha256(",".join(map(str, of)).encode()).hexdigest() for name, of in ids.items()}
