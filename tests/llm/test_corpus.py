"""The corpus operators against plain Python versions, over small tables with odd rows.

All texts here are made up for the tests, credentials and personal data included.
"""

import os
import random
import re
import time
import tracemalloc
import zlib
from itertools import combinations
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tierline.llm import decontamination, fingerprint, language_id, license_scan, mixing, ngram_join
from tierline.llm import personal_data, secret_scan, token_files, url_filter
from tierline.llm.components import connected_components
from tierline.llm.words import hash_words, text_slices

SCHEMA = "doc_id long, text string, lang string, source string, scan string, key string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ten", "rus") for b in ("da", "vel", "sor", "ni", "pek", "um")]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 80)
    near = base.replace(base.split()[40], "changed", 1)
    return [base, base, near, base.upper(), prose(2, 60), "one two", "One  two", "", None, " \n\t", prose(3, 30_000), "päivää é ß 漢字 😀"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "xx", ["a", "b", None][k % 3], "mine", "k") for k, t in enumerate(texts)]
    rows += [rows[4], (None, texts[4], None, None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect() if r["doc_id"] is not None}


def gram_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def test_ngram_join_equals_all_pairs(spark, docs, texts):
    got = by_id(ngram_join.ngram_jaccard_join(spark, docs))
    sets = [gram_set(t) for t in texts]
    label = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            label = [label[a] if x == label[b] else x for x in label]
    assert [got[k]["n_shingles"] for k in range(len(texts))] == [len(s) for s in sets]
    assert [got[k]["component_id"] for k in range(len(texts))] == label


def test_ngram_join_in_many_fragments_and_blocks(spark, monkeypatch):
    base = prose(5, 120).split()
    rows = [(k, " ".join(base[: 3 * k] + [f"new{k}"] + base[3 * k + 1 :])) for k in range(30)] + [(90, prose(6, 100))]
    small = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(ngram_join, "FRAGMENT_GRAMS", 400)
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 7)
    got = by_id(ngram_join.ngram_jaccard_join(spark, small))
    assert {r["component_id"] for k, r in got.items() if k < 90} == {0} and got[90]["component_id"] == 90


def test_overlaps_equal_set_sizes():
    draw = np.random.default_rng(2)
    sets = [np.unique(draw.integers(0, 60, 40)).astype(np.uint64) for _ in range(25)]
    expected = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    got = ngram_join.overlaps(sets, fragment=16)
    np.fill_diagonal(got, 0)
    np.fill_diagonal(expected := np.array(expected), 0)
    assert (got == expected).all()


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k + 1, k) for k in range(40)] + [(100, 101), (7, 7), (None, 3)], "x long, y long")
    got = {r["node"]: r["root"] for r in connected_components(spark, links).collect()}
    assert got == {**{k: 0 for k in range(41)}, 100: 100, 101: 100}


def test_words_do_not_depend_on_blocks():
    import pyarrow as pa

    texts = pa.array(["a bb  ccc", None, "", "x" * 50, "é\x0bü", "tail "])
    ((_, data, offsets),) = text_slices(texts)
    whole, bounds = hash_words(data, offsets)
    parts, cut = hash_words(data, offsets, block=7)
    assert bounds.tolist() == cut.tolist() == [0, 3, 3, 3, 4, 6, 7] and (whole == parts).all()


def test_token_files_round_trip(spark, docs, texts, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    odd = ["a  b", "a\n \nb ", " a   b  ", "it's  we'll\t\tq   ", "x\u00a0 \u2003y"]
    more = spark.createDataFrame([(100 + k, t) for k, t in enumerate(odd)], "doc_id long, text string")
    known = docs.select("doc_id", "text").filter("doc_id is not null").distinct().unionByName(more)
    files = token_files.write_token_files(spark, known, f"{scratch}/tokens", path, length=16)
    got, at = by_id(token_files.read_documents(files)), 0
    for k, text in [*enumerate(texts), *enumerate(odd, 100)]:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert (got[k]["start"], got[k]["n_tokens"]) == (at, len(ids))
        assert got[k]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)
    last = files.orderBy("file").collect()[-1]
    reader = token_files.open_sequences(last["path"])
    ids, mask = token_files.sequence(reader, (last["n_tokens"] - 1) // 16)
    assert len(ids) == len(mask) == 16 and mask.sum() == (last["n_tokens"] - 1) % 16 + 1


SECRETS = [
    'token = "abcdefgh12345678" and TOKEN:short', "AKIA" + "A1" * 8 + " AKIAB", "f" * 31 + " " + "0a" * 16 + "g",
    "Api_Key='x.y-z/abc=' secret  :  deadbeef", "no secret here", "ſecret=abcdefghijk", None, "", "a" * 5000,
]


def test_secret_patterns(spark):
    kinds = (
        ("assign", r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    )
    df = spark.createDataFrame(list(enumerate(SECRETS)), "doc_id long, text string")
    got = by_id(secret_scan.find_secrets(df, None))
    for k, text in enumerate(SECRETS):
        spans = sorted((m.start(), r, m.end()) for r, (_, p, g, n) in enumerate(kinds) for m in re.finditer(p, text or "") if len(m[g]) >= n)
        assert [(s["start"], s["rank"], s["end"]) for s in got[k]["secrets"]] == spans


def test_secret_network_tells_keys_from_words():
    draw = random.Random(4)
    keys = ["".join(draw.choice("abcdef0123456789") for _ in range(40)) for _ in range(150)]
    plain = [(prose(k, 4).replace(" ", "-") + "-2024")[:40] for k in range(150)]
    windows = [secret_scan.window(f"see {w} now", 4, 4 + len(w)) for w in keys + plain]
    net = secret_scan.train(windows, [True] * 150 + [False] * 150, steps=150)
    fresh = ["".join(draw.choice("abcdef0123456789") for _ in range(36)), "milosor-tenvel-kada-2019-report"]
    codes = np.frombuffer(b"".join(secret_scan.window(w, 0, len(w)) for w in fresh), np.uint8).reshape(2, -1)
    assert (net.probability(codes) >= net.threshold).tolist() == [True, False]
    assert secret_scan.train(windows[:10], [True] * 10) is None


def test_secret_threshold_keeps_the_asked_recall():
    draw = random.Random(8)
    runs = ["".join(draw.choice("abcdef0123456789") for _ in range(40)) for _ in range(1500)]
    windows, labels = [secret_scan.window(r, 0, 40) for r in runs], [draw.random() < 0.2 for _ in runs]
    for recall in (0.98, 0.9):
        net = secret_scan.train(windows, labels, recall=recall, steps=20)
        held = [w for w, secret in zip(windows[::5], labels[::5]) if secret]
        scores = net.probability(np.frombuffer(b"".join(held), np.uint8).reshape(len(held), -1))
        assert (scores >= net.threshold).mean() >= recall


def test_generated_findings_teach_keys_of_other_formats(spark):
    """Keys whose formats were not taught are found, and ordinary text is left alone."""
    other = [f for f in secret_scan.KEY_FORMATS if f[0] in ("ghp_", "sk_live_") or f[2] == 40]
    net = secret_scan.trained_on(secret_scan.generated_findings(formats=[f for f in secret_scan.KEY_FORMATS if f not in other]))
    draw = random.Random(12)
    keys = [begin + "".join(draw.choice(letters) for _ in range(n)) for begin, letters, n in other * 60]
    plain = ["see docs/setup-guide-2024/index and my_first_function_name2", "https://example.org/articles/2023/11/how-to-bake-bread", "release-notes-v12-final-draft"]
    texts = [f"use {key} for it" for key in keys] + plain
    got = by_id(secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), net))
    found = [[(s["start"], s["end"]) for s in got[k]["secrets"] if s["kind"] == secret_scan.LEARNED or s["score"] == 1] for k in range(len(texts))]
    assert sum(bool(f) for f in found[: len(keys)]) >= 0.9 * len(keys)
    assert not any(found[len(keys) :])


def test_reviewed_and_confirmed_findings(spark):
    rows = [("é key QWERTYUIOP123456 x", 6, 22, True), ("é key QWERTYUIOP123456 x", 6, 22, True), ("a/path/to/2024/x", 0, 16, False), (None, 0, 4, True), ("text", None, 4, True)]
    windows, labels = secret_scan.reviewed_findings(spark.createDataFrame(rows, "text string, start int, end int, secret boolean"))
    assert dict(zip(windows, labels)) == {secret_scan.window(t, a, b): s for t, a, b, s in rows[1:3]}
    texts = ["token=QWERTYUIOP123456ASDFGH", "token=QWERTYUIOP123456ASDFGH", "plain-run-of-2024-words", None, ""]
    windows, labels = secret_scan.confirmed_findings(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert windows == [secret_scan.window(texts[0], 0, len(texts[0]))] and labels == [True]


def test_secret_behind_a_long_path(spark):
    draw = random.Random(6)
    key = lambda n: "".join(draw.choice("ABCDEFGHKLMNPQRSTUVWXYZ0123456789") for _ in range(n))
    path = lambda k, n: prose(k, n).replace(" ", "/") + "/2024"
    runs = [key(24 + k % 17) for k in range(200)] + [path(k, 8)[-40:] for k in range(200)]
    before = [path(k + 1000, 6) + "/" if k % 2 else "see " for k in range(400)]
    windows = [secret_scan.window(b + r + " now", len(b), len(b) + len(r)) for b, r in zip(before, runs)]
    net = secret_scan.train(windows, [True] * 200 + [False] * 200)
    texts = [f"see {path(900, n)}/{tail}{more}" for n in (4, 12, 60) for tail in (key(40), "report") for more in (" now", "/" + prose(901, 20).replace(" ", "/"))]
    got = by_id(secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), net))
    for k, text in enumerate(texts):
        run = [(4, len(text.removesuffix(" now")))] if k % 4 < 2 else []
        assert [(s["start"], s["end"]) for s in got[k]["secrets"]] == run, text


PERSONAL = [
    "mail a.b@c.de, x@y and q@w.e_r@t.yu", "ip 1.2.3.4 256.1.1.1 1.2.3.4.5 007.1.1.1", "card 4111 1111 1111 1111 and 4111-1111-1111-1112",
    "call +1 (017) 555-7713 or +12 34", "é😀 +49 30 1234567.", "7" * 20_000, "a" * 20_000 + "@", None, "", "IBAN DE89 3704 0044 0532 0130 00",
]


def luhn(digits):
    return sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def personal_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    )
    if len(text) > 10_000:
        return []
    return sorted((m.start(), r, m.end()) for r, (p, ok) in enumerate(kinds) for m in re.finditer(p, text) if ok(m))


def test_personal_data(spark):
    df = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    got = by_id(personal_data.find_personal_data(df))
    for k, text in enumerate(PERSONAL):
        assert [(s["start"], s["rank"], s["end"]) for s in got[k]["found"] if s["rank"] < 4] == personal_spans(text or ""), text
    assert [s["kind"] for s in got[9]["found"]][:1] == ["iban"]


def test_account_numbers_end_where_their_country_says(spark):
    numbers = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947", "FR14 2004 1010 0505 0001 3M02 606", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]
    texts = [f"IBAN {n}{behind}" for n in numbers for behind in (" Please pay", " BIC COBADEFF", " 2024", ", Thanks", f" {numbers[0]} A")]
    df = spark.createDataFrame(list(enumerate([*texts, "IBAN DE88370400440532013000 Please"])), "doc_id long, text string")
    got = by_id(personal_data.find_personal_data(df))
    for k, text in enumerate(texts):
        spans = [text[s["start"] : s["end"]] for s in got[k]["found"] if s["kind"] == "iban"]
        assert spans == [numbers[k // 5]] + numbers[:1] * (k % 5 == 4), text
    assert not [s for s in got[len(texts)]["found"] if s["kind"] == "iban"]


def test_license_phrases_and_notices(spark):
    texts = ["CC-BY, cc by cc by", "the General Public\nLicense general public license", "Licensed under the Apache License, Version 9.9", "cc bye éby", None, "", "all rights " * 50 + "reserved"]
    phrases = [license_scan.Template("cc-by", "cc by"), license_scan.Template("gpl", "general public license"), license_scan.Template("reserved", "all rights reserved")]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(license_scan.scan_licenses(spark, df.union(df.limit(0)), (*phrases, *license_scan.notices())))
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = sorted((at, t) for t, p in enumerate(phrases) for at in range(len(words)) if words[at : at + len(p.text.split())] == p.text.split())
        assert got[k]["n_words"] == len(words)
        assert [(s["first"], s["template"]) for s in got[k]["licenses"] if s["template"] < 3] == places
    assert "apache-2.0" in {s["label"] for s in got[2]["licenses"]}


def test_licenses_in_other_wordings(spark):
    grant = "Permission is hereby granted, free of charge, to any person who obtains a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
    published = (Path(license_scan.__file__).parent / license_scan.TEXTS / "mpl_2.txt").read_text()
    texts = {
        "Licensed under the MIT License": "mit", "MIT licensed.": "mit", "under a CC BY-NC 4.0 license": "cc-by-nc", "(CC-BY-SA-3.0)": "cc-by-sa",
        "subject to the terms of the Mozilla Public License, v. 2.0": "mpl", "LGPL-2.1-or-later": "lgpl", "ISC License": "isc", "dedicated under CC0 1.0": "cc0",
        "SPDX-License-Identifier: Apache-2.0": "apache-2.0", "you can use it under the 3-clause BSD license": "bsd", grant: "mit",
        published[len(published) // 3 : len(published) // 2]: "mpl",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.": "isc",
        "we were permitted to see the museum without a license": None,
    }
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(license_scan.scan_licenses(spark, df, license_scan.notices()))
    for k, (text, label) in enumerate(texts.items()):
        assert {s["label"] for s in got[k]["licenses"]} == ({label} if label else set()), text


def test_fingerprints(spark):
    text = "".join(f"{prose(k, 12)}. {prose(k + 50, 9)}.\n" for k in range(30))
    edited = text[: len(text) // 2] + prose(999, 200)
    df = spark.createDataFrame([(0, text, edited), (1, text, text), (2, None, ""), (3, text, prose(7, 90))], "k int, a string, b string")
    a, b = (fingerprint.merkle_fingerprint(df[c]) for c in "ab")
    rows = df.select("k", fingerprint.likeness(a, b).alias("near"), fingerprint.changed_paragraphs(a, b).alias("changed"), (a == b).alias("same")).orderBy("k").collect()
    assert 0.3 < rows[0]["near"] < 0.8 and rows[0]["changed"][0] in (14, 15, 16)
    assert [r["same"] for r in rows] == [False, True, True, False] and rows[1]["near"] == rows[2]["near"] == 1.0
    assert rows[3]["near"] == 0.0


def test_languages(spark, empty):
    words = {"aa": ["kala", "vesi", "metsä", "talo"], "bb": ["river", "stone", "cloud", "house"]}
    make = lambda lang, seed: " ".join(random.Random(seed).choices(words[lang], k=40))
    labelled = spark.createDataFrame([(make(lang, k), lang) for lang in words for k in range(20)] + [(None, "aa"), ("x", None)], "text string, lang string")
    learned = language_id.sample_dictionaries(labelled)
    df = spark.createDataFrame([(0, make("aa", 99)), (1, make("bb", 98).upper()), (2, "12 - 3"), (3, None), (4, "")], "doc_id long, text string")
    got = by_id(language_id.identify_languages(df, learned))
    assert [got[k]["language"]["lang"] for k in range(5)] == ["aa", "bb", "und", "und", "und"]
    assert [got[k]["language"]["accepted"] for k in range(5)] == [True, True, False, False, False]
    assert language_id.sample_dictionaries(empty) == {}


def test_url_rules(spark):
    names = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    urls = ["http://a.example.net/en/1", "https://NET/x", "http://x.net", "http://x.net?u=/", "http://example.com/de/", "http://badexample.com/de/1",
            "ftp://w.org/fr/a?b#c", "http://w.org/FR/a", "no url", None, "", "http://ads.w.org/fr/", "http://ads.w.org/x", "a://b://c/d", "http://x.net/\n"]
    df = spark.createDataFrame([(k, u, "mine") for k, u in enumerate(urls + urls[:1])], "page_id long, url string, key string")
    rules = [url_filter.prefix_rule(v, n) for n, v in names.items()]
    got = {r["page_id"]: r["judged"] for r in url_filter.judge_urls(spark, df, (*rules, *url_filter.SERVICE_PAGES)).collect()}
    for k, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        fits = [n for n in names if path.startswith("/" + n.partition("/")[2]) and ("." + host.lower()).endswith("." + n.partition("/")[0])]
        best = max(fits, key=len, default=None)
        assert (got[k]["host"], got[k]["path"]) == (host.lower(), path)
        assert (got[k]["rule"] if got[k]["rule"] in names else None) == best, url
        assert best is None or got[k]["verdict"] == names[best]
    assert got[12]["verdict"] == "block" and len(got) == len(urls) + 1


def test_mix_reaches_its_targets(spark, docs, empty):
    sizes = {"a": 10_000, "b": 90_000, "c": 50_000, None: 400}
    rows = [(k, prose(k, 100), s) for s, n in sizes.items() for k in range(n // 100)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned = mixing.planned_copies(spark, df).selectExpr("source", "mix.*").groupBy("source").agg({"target": "max", "copies": "sum"}).collect()
    got = {r["source"]: (r["max(target)"], r["sum(copies)"] * 100) for r in planned}
    left = sum(sizes.values()) - 30_000 - 1_200  # a and NULL reach three times their size; b and c share 2 to 1
    want = {"a": 30_000, "b": left * 2 / 3, "c": left / 3, None: 1_200}
    for source, target in want.items():
        assert got[source][0] == pytest.approx(target) and got[source][1] == pytest.approx(target, rel=0.1)
    plan = mixing.planned_copies(spark, docs)
    assert plan.count() == docs.count() and mixing.mixed(plan).columns == docs.columns
    assert mixing.planned_copies(spark, empty).count() == 0


def test_benchmark_items_are_found_reworded(spark, docs, empty):
    items = [" ".join(f"w{k}x{j}" if j % 3 else WORDS[(k + j) % 30] for j in range(20 + k)) for k in range(30)]
    reworded = items[3].split()
    reworded[5:5] = ["just", "inserted"]
    del reworded[12]
    texts = [prose(1, 200) + " " + items[0] + " " + prose(2, 90), " ".join(reworded), prose(3, 400), None, "", " ".join(items[7].split()[:6])]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (None, None), (50, "")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_benchmark_items(df, benchmark).collect()} == {(0, 0), (1, 3)}
    assert decontamination.find_benchmark_items(empty, benchmark).count() == 0
    assert decontamination.find_benchmark_items(df, benchmark.limit(0)).count() == 0


def test_benchmark_items_are_found_with_swapped_clauses(spark):
    clause = lambda k: " ".join(f"w{k}x{j}" if j % 3 else WORDS[(k + j) % 30] for j in range(12))
    items = [f"{clause(2 * k)}, {clause(2 * k + 1)}." for k in range(20)] + [f"{clause(2 * k)} {clause(2 * k + 1)}" for k in range(20, 40)]
    swapped = lambda k: f"{clause(2 * k + 1)}, {clause(2 * k)}."
    shuffled = items[5].split()
    random.Random(1).shuffle(shuffled)
    texts = [swapped(3), f"{prose(1, 100)} {swapped(8)} {prose(2, 100)}", swapped(25), " ".join(shuffled), clause(14)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_benchmark_items(df, benchmark).collect()} == {(0, 3), (1, 8), (2, 25)}


@pytest.mark.parametrize("seed", range(3))
def test_common_subsequence(seed):
    draw = np.random.default_rng(seed)
    a, b = draw.integers(0, 6, 30).astype(np.uint64), draw.integers(0, 6, 45).astype(np.uint64)
    table = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
    assert decontamination.common_subsequence(a, b) == table[-1, -1]


def test_odd_and_empty_tables_keep_their_rows(spark, docs, empty):
    jobs = [
        lambda d: ngram_join.ngram_jaccard_join(spark, d), personal_data.find_personal_data, lambda d: secret_scan.find_secrets(d, None),
        lambda d: license_scan.scan_licenses(spark, d, license_scan.notices()), lambda d: language_id.identify_languages(d, {}),
    ]
    for job in jobs:
        assert job(docs).count() == docs.count() and job(empty).count() == 0


def test_url_rules_without_a_whole_token_still_run(spark):
    pages = spark.createDataFrame([("http://intranet/x",), ("http://my.intranet",), ("http://other/intranet",), (None,)], "url string")
    judged = url_filter.judge_urls(spark, pages, [url_filter.prefix_rule("block", "intranet"), url_filter.UrlRule("odd", "block", "(?:foo|bar)", (), 0)])
    assert [r["judged"]["verdict"] for r in judged.orderBy("url").collect()] == ["allow", "block", "block", "allow"]


def test_numbers_that_are_no_digits_are_no_letters():
    learned = {"a": b"some words of one language " * 9, "b": b"andere Worte einer Sprache " * 9}
    assert language_id.Classifier(learned).predict("½ ² 12") == ("und", 0.0)


def test_license_scan_returns_columns_of_any_name(spark):
    docs = spark.createDataFrame([("mine", "general public license", "k"), ("yours", None, "l")], "scan string, text string, key string")
    found = license_scan.scan_licenses(spark, docs, [license_scan.Template("gpl", "general public license")])
    assert sorted((r["scan"], r["key"], len(r["licenses"])) for r in found.collect()) == [("mine", "k", 1), ("yours", "l", 0)]


def test_packing_shared_ngrams_takes_no_longer_with_many_buckets():
    rng = np.random.default_rng(3)
    n = 200_000
    part = pd.DataFrame(
        {
            "ids": [rng.integers(0, 2**63, 2 * n, dtype=np.uint64).tobytes()],
            "sizes": [np.full(n, 9, np.int32).tobytes()],
            "counts": [np.ones(n, np.int32).tobytes()],
            "grams": [rng.integers(0, n // 4, n, dtype=np.uint64).tobytes()],
        }
    )
    spent = []
    for buckets in (1, 2000):
        began = time.process_time()
        assert len(ngram_join._shared_in_fragment(buckets)(part)) == buckets
        spent.append(time.process_time() - began)
    assert spent[1] < 5 * spent[0] + 0.5


def test_finding_shared_ngrams_holds_few_copies_of_a_fragment():
    n = 1_000_000
    grams = np.random.default_rng(4).integers(0, n // 4, n, dtype=np.uint64)
    held = np.full(n // 20, 20, np.int32)
    ids = np.arange(2 * len(held), dtype=np.uint64).tobytes()
    part = pd.DataFrame({"ids": [ids], "sizes": [held.tobytes()], "counts": [held.tobytes()], "grams": [grams.tobytes()]})
    tracemalloc.start()
    try:
        out = ngram_join._shared_in_fragment(30)(part)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 5 * grams.nbytes
    repeats = np.bincount(grams.astype(np.int64))
    found = np.frombuffer(b"".join(out["grams"]), np.uint64)
    assert len(found) == repeats[repeats > 1].sum()
    assert (np.frombuffer(b"".join(out["frequency"]), np.uint32) == repeats[found.astype(np.int64)]).all()
