"""Document operators against plain Python on small made-up rows, odd ones included."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm import (licenses, mixing, packing, personal_data, sharding, simhash, token_files, tokens,
                         toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, score double"
# Made up for the test: ordinary, repeated, empty, missing and very long texts, and odd characters.
WORDS = "the cat sat on a mat while seven grey birds sang above old roofs. Then rain came, and all went home!".split()
TEXTS = ([" ".join(WORDS[i % 7:] * (1 + i % 5)) for i in range(60)] + ["same text here now"] * 40
         + [None, None, "", " \n\t ", "x" * 50_000, "word " * 30_000, "É́x İstanbul ΣΑΣ x's 12 3.4 <|endoftext|>q a\xa0b z ª²"])


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 11 == 0 else f"s{i % 4}", None, i, None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_balanced_and_keep_equal_texts_together(docs, empty):
    rows = sharding.shard_by_bytes(docs.where("length(text) < 1000 or text is null"), 4).collect()
    of_text, bytes_in, slots = defaultdict(set), Counter(), defaultdict(list)
    for r in rows:
        text = TEXTS[r["doc_id"]] or ""
        assert (r["size"], r["text_crc32"]) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        of_text[text].add(r["shard"])
        bytes_in[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == len([t for t in TEXTS if len(t or "") < 1000])
    assert all(len(s) == 1 for s in of_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(bytes_in.values()) - min(bytes_in.values()) < 0.05 * sum(bytes_in.values())
    assert sharding.shard_by_bytes(empty).collect() == []


def test_differencing_beats_largest_first():
    sizes = [8, 7, 6, 5, 4]
    shards = sharding.differencing(sizes, 2)
    sums = [sum(s for s, k in zip(sizes, shards) if k == j) for j in (0, 1)]
    assert sorted(sums) == [14, 16]  # the known result of the method for these numbers
    assert sharding.differencing([], 3) == [] and sharding.differencing([5], 3) == [2]


def test_mix_meets_targets_and_repeats_itself(docs, empty):
    rows = mixing.mix_sources(docs.where("doc_id < 100")).collect()
    sizes, targets, taken = Counter(), {}, Counter()
    name = lambda i: (i % 11 == 0, "" if i % 11 == 0 else f"s{i % 4}")
    for r in rows:
        source = name(r["doc_id"])
        assert r["size"] == len((TEXTS[r["doc_id"]] or "").encode().split()) and 0 <= r["copies"] <= 3
        sizes[source] += r["size"]
        taken[source] += r["size"] * r["copies"]
        targets[source] = r["target"]
    assert math.isclose(sum(targets.values()), sum(sizes.values()))
    weights = dict(zip(sorted(sizes), [1, 2, 3, 1, 2]))
    free = {s: targets[s] / weights[s] for s in sizes if targets[s] < 3 * sizes[s] - 1e-6}
    assert max(free.values()) - min(free.values()) < 1e-6
    assert all(abs(taken[s] - targets[s]) <= 0.02 * targets[s] + 5 for s in sizes)
    assert sorted(rows) == sorted(mixing.mix_sources(docs.where("doc_id < 100").repartition(7)).collect())
    assert mixing.mix_sources(empty).collect() == []


def test_capped_sources_pass_their_excess_on():
    assert mixing.source_targets([10, 10, 1], [1, 2, 3], 3) == [6.0, 12.0, 3.0]
    assert mixing.source_targets([0, 5], [1, 2], 3) == [0.0, 5.0]


def test_word_cache_gives_the_tokenizers_ids():
    with open(tokens.default_tokenizer(), encoding="utf-8") as file:
        encoder = tokens.TokenEncoder(file.read(), recent_words=10)
    odd = ["don't. 1st,2nd ABC.DEF x_y __", "'s 's' ''", "a\tb\r\nc\x0bd\x1ce", "日本語 テキスト。 ΣΑΣ ß ﬁ µm × ÷ ÿŸ"]
    for text in [t for t in TEXTS if t] + odd:
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids + [2]


def expected_ids(texts):
    with open(tokens.default_tokenizer(), encoding="utf-8") as file:
        encoder = tokens.TokenEncoder(file.read())
    return [np.frombuffer(encoder.encode(t), "<u4").tolist() for t in texts]


def test_packing_is_an_exact_round_trip(docs, empty):
    rows = packing.pack_documents(docs, window=512).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] > 0
        pieces[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, ids in enumerate(expected_ids(TEXTS)):
        found = sorted(pieces[doc_id])
        assert sum((p[1] for p in found), []) == ids and {p[2] for p in found} == {len(ids)}
    padding = 0
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512
        padding += 0 if at & (at - 1) == 0 else 512 - at
    assert padding < 0.03 * sum(r["length"] for r in rows)
    assert packing.pack_documents(empty).collect() == []


def test_cuts_cost_no_more_than_any_others():
    ends, penalties, window = [0, 3, 5, 9, 11, 16, 18], [0, 8, 0, 2, 0, 1, 0], 8

    def cost(cuts):
        edges = [0, *cuts]
        if any(b - a > window for a, b in zip(edges, edges[1:])):
            return math.inf
        return sum(window - (b - a) + penalties[ends.index(b)] for a, b in zip(edges, edges[1:]))

    every = ([e for i, e in enumerate(ends[1:-1]) if mask >> i & 1] + [18] for mask in range(32))
    assert cost(packing.choose_cuts(ends, penalties, window)) == min(map(cost, every))


def test_token_files_hold_all_ids_in_order(spark, docs, empty, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path)
    stored = token_files.read_token_files(spark, path)
    at = 0
    sums = {r["doc_id"]: r["ids_crc32"] for r in token_files.with_checksums(stored).collect()}
    for r, ids in zip(sorted(stored.collect()), expected_ids(TEXTS), strict=True):
        assert (r["start"], r["n_tokens"], r["ids"]) == (at, len(ids), ids)
        assert sums[r["doc_id"]] == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)
    files = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    order = [i for f in files for i in pq.read_table(f"{path}/{f}", columns=["doc_id"])["doc_id"].to_pylist()]
    assert order == sorted(order)
    column = [c for g in [pq.ParquetFile(f"{path}/{f}").metadata for f in files] for k in range(g.num_row_groups)
              for c in [g.row_group(k).column(4)]]
    assert all(c.has_offset_index for c in column)
    assert all({"RLE_DICTIONARY", "PLAIN_DICTIONARY", "DELTA_BINARY_PACKED"} & set(c.encodings) for c in column)
    token_files.write_token_files(empty, path + "-none")
    assert token_files.read_token_files(spark, path + "-none").collect() == []


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def brute_groups(values, linked):
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if group[i] != group[j] and linked(values[i], values[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_simhash_groups_match_all_pairs(docs, empty):
    rows = sorted(simhash.near_duplicates(docs).collect())
    prints = [brute_fingerprint(t) for t in TEXTS]
    assert [int(r["fingerprint"], 16) for r in rows] == prints
    groups = brute_groups(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    assert [r["component_id"] for r in rows] == groups
    assert simhash.near_duplicates(empty).collect() == []
    kept = simhash.keep_one_of_each_group(docs.unionByName(docs.where("doc_id < 5")))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups)) and kept.columns == docs.columns


def test_groups_without_a_doc_id_of_their_own_stay(spark):
    rows = [(None, "one two three four"), (None, "five six seven eight"), (None, "five six seven eight"),
            (1, "nine ten eleven twelve"), (1, "red green blue black"), (2, "red green blue black")]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, {r for r in rows if r[0] != 2}))


@pytest.mark.parametrize("crowd", [1000, 3])
def test_near_links_lose_no_connection(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = np.random.default_rng(1)
    values = {0, 3, (1 << 64) - 1}
    for center in rng.integers(0, 1 << 63, 12):
        for _ in range(12):
            values.add(int(center) ^ sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(0, 4)))))
    values = sorted(values)
    table = spark.createDataFrame([(simhash.signed(v),) for v in values], "fingerprint long")
    found = {frozenset((a % (1 << 64), b % (1 << 64))) for a, b in simhash.near_links(table).collect()}
    groups = brute_groups(values, lambda a, b: frozenset((a, b)) in found)
    assert groups == brute_groups(values, lambda a, b: (a ^ b).bit_count() <= 2)


def test_allotment_covers_the_distance():
    cost, units = simhash.allot([[0, 5, 50], [0, 1, 9], [0, 100, 900]], 3)
    assert (cost, units) == (14, [1, 2, 0])


def test_mix_takes_documents_by_hash(spark):
    # Made-up sources of several thousand documents, whose lengths differ widely.
    rng = np.random.default_rng(4)
    lengths = np.minimum(rng.pareto(1.5, 9000) * 20 + 1, 3000).astype(int)
    docs = spark.createDataFrame([(i, "w " * int(n), f"s{i % 3}") for i, n in enumerate(lengths)], "doc_id long, text string, source string")
    h = F.shiftrightunsigned(F.xxhash64("doc_id"), 4).alias("h")
    rows = mixing.mix_sources(docs).join(docs.select("doc_id", "source", h), "doc_id").toPandas()
    for source, part in rows.sort_values("h").groupby("source"):
        target, copies = part["target"].iloc[0], part["copies"].to_numpy()
        assert abs((part["size"] * copies).sum() - target) < 0.002 * target
        assert set(copies) in ({0, 1}, {1, 2}, {1})
        more = copies > copies.min()
        first = int(more.sum())
        assert more[:max(first - 128, 0)].all() and not more[first + 128:].any()  # a threshold, but for a few neighbours
        if 500 < first < 2500:
            assert 0.8 < part["size"][more].mean() / part["size"][~more].mean() < 1.25


def test_toxicity_finds_rare_expressions_in_held_out_texts(spark, empty):
    # Made up for the test: toxic texts use invented words that begin alike.
    rng = np.random.default_rng(3)
    plain = ["".join(rng.choice(list("aeioulnrst"), 5)) for _ in range(300)]
    rude = ["grumpf" + "".join(rng.choice(list("aeiou"), 2)) for _ in range(25)]
    rows, labels = [], []
    for i in range(600):
        toxic = int(i % 6 == 0)
        words = list(rng.choice(plain, 80)) + list(rng.choice(rude, 2)) * toxic
        rows.append((i, " ".join(words)))
        labels.append((i, toxic if i < 400 else None))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame(labels + [(None, 1), (7, 0)], "doc_id long, toxic int")
    kept = {r["doc_id"] for r in toxicity.drop_toxic(docs, labels).collect()}
    new = range(400, 600)
    assert sum(i not in kept for i in new if i % 6 == 0) >= 0.9 * sum(i % 6 == 0 for i in new)
    assert sum(i in kept for i in new if i % 6) >= 0.98 * sum(i % 6 != 0 for i in new)
    model = toxicity.fit_toxicity(docs, labels.limit(0))
    assert 0 <= model.score(None) == model.score("") <= 1
    assert toxicity.drop_toxic(empty, labels).collect() == []


def test_rare_toxic_words_stay_known_in_large_corpora(spark):
    # Made up for the test: counts as of a corpus with ten million texts of either class.
    counts = spark.createDataFrame([("common", 10**7, 10**7), ("usual", 10**7, 10**7), ("grumpf", 10, 0)],
                                   "word string, toxic long, ordinary long")
    model = toxicity.ToxicityModel(toxicity.fit_beginnings(counts))
    assert [w for w in ("common", "grumpf", "usual", "other", "gru") if model.value(w)] == ["grumpf"]


def test_toxic_expressions_are_found_in_unspaced_text(spark):
    # Made up for the test: clauses without spaces, some with an invented expression at their end; one word is very long.
    rng = np.random.default_rng(5)
    clause = lambda: "".join(rng.choice(list("山川木石田土火水月日林森花草空雨雪風星海"), 40))
    rows = [(i, clause() + ("龍虎" if i % 5 == 0 else "") + "。" + "y" * (30_000 if i % 50 == 0 else 3)) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    kept = {r["doc_id"] for r in toxicity.drop_toxic(docs, labels).collect()}
    assert [i for i in range(300, 500) if i not in kept] == list(range(300, 500, 5))


def test_likelihood_differences_by_hand(spark):
    # Made-up counts: three toxic words "ab", one "ac", and four ordinary words "ac".
    counts = spark.createDataFrame([("ab", 3, 0), ("ac", 1, 4)], "word string, toxic long, ordinary long")
    model = toxicity.ToxicityModel(toxicity.fit_beginnings(counts))
    # After "a": toxic "b" (3 - .75) / 4 + .75 * 2 / 4 / 2, ordinary "b" only by backoff, .75 * 1 / 4 / 2.
    expected = math.log((2.25 / 4 + 0.1875) / 0.09375)
    assert expected > toxicity.TELLING and math.isclose(model.value("ab"), expected) and model.value("ac") == 0


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0


def brute_spans(text):
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((m.start(), rank, m.end(), kind))
    return sorted(out)


# Made up for the test: no address, number or name belongs to anybody.
PRIVATE = ["Write to ann.b@mail.example.org, or a@b.c_d@e.f and x@y", "10.0.0.1 1.2.3.4.5.6.7.8 256.1.1.1 01.002.3.4",
           "card 4111 1111 1111 1111, 4111-1111-1111-1112 and 12345678901234567890123",
           "é\U0001f600 +49 (30) 1234-5678. +1 2 +4111111111111111 (", None, "", "1" * 30_000, "a" * 30_000 + "@",
           "1 " * 9_000, "a@b" + ".c" * 20_000, "x 4111111111111111 10.1.1.1 " * 300]


def test_personal_data_matches_plain_patterns(spark, empty):
    docs = spark.createDataFrame(list(enumerate(PRIVATE)), "doc_id long, text string").repartition(3)
    for r in personal_data.find_personal_data(docs).collect():
        assert [tuple(s) for s in r["spans"] if s["kind"] != "term"] == [
            (a, k + 1, b, kind) for a, k, b, kind in brute_spans(PRIVATE[r["doc_id"]])], r["doc_id"]
    clean = {r["doc_id"]: r["text"] for r in personal_data.remove_personal_data(docs).collect()}
    assert clean[0] == "Write to [EMAIL], or [EMAIL][EMAIL] and x@y" and clean[4] is None and clean[5] == ""
    assert all(not brute_spans(t) for t in clean.values())
    assert personal_data.find_personal_data(empty).collect() == []


def test_terms_that_reveal_an_entity_go_too(spark):
    filler = "one two three four five six seven eight nine ten".split()
    rows = [f"{filler[i]} Zebulon {filler[-i]} calls +49 30 1234567 {filler[i - 3]} today" for i in range(8)]
    rows += [f"the {w} calls today and {v} waits" for w in filler for v in filler]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r["doc_id"]: [rows[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"] if s["kind"] == "term"]
             for r in personal_data.find_personal_data(docs).collect()}
    assert all(terms == (["Zebulon"] if i < 8 else []) for i, terms in found.items())
    clean = {r["doc_id"]: r["text"] for r in personal_data.remove_personal_data(docs).collect()}
    assert clean[0] == "one [TERM] one calls [PHONE] eight today" and clean[20] == rows[20]


def test_terms_far_from_an_entity_reveal_it_too(spark):
    # Made up for the test: nobody has this name or number.
    filler = "one two three four five six seven eight nine ten".split()
    rows = [f"Zebulon {a} " + f"{a} {b} " * 600 + f"{b} call +49 30 1234567 {a}, ZEBULON" for a, b in zip(filler, filler[3:])]
    rows += [f"the {w} waits and {v} may call" for w in filler for v in filler]
    docs = spark.createDataFrame([(i, t, -1, "kept") for i, t in enumerate(rows)], "doc_id long, text string, gap int, match string")
    spans = {r["doc_id"]: [rows[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"]]
             for r in personal_data.find_personal_data(docs).collect()}
    assert spans[0] == ["Zebulon", "+49 30 1234567", "ZEBULON"] and spans[30] == []
    clean = {r["doc_id"]: r for r in personal_data.remove_personal_data(docs).collect()}
    assert clean[0]["text"] == rows[0].replace("Zebulon", "[TERM]").replace("ZEBULON", "[TERM]").replace("+49 30 1234567", "[PHONE]")
    assert clean[30]["text"] == rows[30] and {(r["gap"], r["match"]) for r in clean.values()} == {(-1, "kept")}


def test_disclosure_by_hand(spark):
    # Of 100 documents 10 hold the made-up number. "zebu" is in these and 1 other, "yak" in these and 3 others:
    # ln(100 * 10 / (10 * 11)) / ln 10 = 0.959 and ln(100 * 10 / (10 * 13)) / ln 10 = 0.886.
    rows = [f"word{'abcdefghij'[i]} zebu yak +49 30 1234567" for i in range(10)] + ["zebu", "yak", "yak", "yak"] + ["none"] * 86
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = personal_data.find_revealing_terms(docs, *personal_data.find_entities(docs)).collect()
    assert {r["term"] for r in found} == {"zebu"} and len(found) == 10


def test_addresses_that_hold_a_revealing_term_go_whole(spark):
    # Made up for the test: the company, its address and its number don't exist.
    filler = "one two three four five six seven eight nine ten".split()
    rows = [f"{a} {b} Acme, a.b7@acme.com, +49 30 1234567 {b} email {a}" for a, b in zip(filler, filler[3:])]
    rows += [f"the {w} waits and {v} too" for w in filler for v in filler]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in personal_data.remove_personal_data(docs).collect()}
    assert clean[0] == "one four [TERM], [EMAIL], [PHONE] four [TERM] one" and clean[20] == rows[20]


def test_license_notices_are_found_wherever_they_stand(spark, empty):
    mit = licenses.TEMPLATES[1][1]
    texts = [f"Intro. {mit}. End.", "RELEASED under, the mit   license! x " * 3, "the license of the mit", None, "",
             "a " * 20_000 + "Licensed under the Apache License, Version 2.0.",
             mit.replace("free of charge", "at no cost").replace("merge,", "")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(tuple(r) for r in licenses.scan_licenses(docs).collect())
    assert [(r[0], r[1]) for r in found] == [(0, "MIT"), *[(1, "MIT")] * 3, (5, "Apache-2.0"), (6, "MIT")]
    assert texts[5][found[4][3]:found[4][4]] == "Licensed under the Apache License, Version 2.0"
    assert found[0][2] == 1 and 0.8 <= found[-1][2] < 1
    assert licenses.scan_licenses(empty).collect() == []


def test_license_notices_may_hold_further_words():
    scan = licenses.LicenseScanner(licenses.TEMPLATES, 0.8).scan
    for text, name in [("Licensed under the terms of the Apache License, Version 2.0", "Apache-2.0"),
                       ("Released under the terms of the MIT License", "MIT")]:
        assert scan(text) == [(name, 1.0, 0, len(text))]
        assert [(n, share) for n, share, _, _ in scan(f"{text}. " * 3)] == [(name, 1.0)] * 3


def test_similar_licenses_are_told_apart():
    texts = licenses.license_texts()
    scan = licenses.LicenseScanner(licenses.TEMPLATES + texts, 0.8).scan
    gnu = "under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {}"
    for text, names in [
            ("Released under the BSD License.", []), ("Licensed under CC BY 4.0.", ["CC-BY-4.0"]),
            ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]), ("Licensed under CC BY-SA 4.0.", ["CC-BY-SA-4.0"]),
            ("Licensed under a Creative Commons Attribution NonCommercial 4.0 International License", []),
            ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0-only"]),
            ("This work is licensed under the GNU Lesser General Public License, version 3.", ["LGPL-3.0-only"]),
            ("You can redistribute it and/or modify it " + gnu.format("", 2) + " of the License, or any later version.",
             ["GPL-2.0-or-later"]),
            ("Licensed under the Apache License, Version 2.0 or the MIT license", ["Apache-2.0", "MIT"]),
            ("SPDX-License-Identifier: MPL-2.0", ["MPL-2.0"]),
            *[(f"Made here. {text} The end.", [name]) for name, text, _ in texts]]:
        assert [n[0] for n in scan(text)] == names, text[:200]


def test_long_license_texts_are_aligned_a_few_times_a_copy(monkeypatch):
    texts = licenses.license_texts()
    scanner = licenses.LicenseScanner(licenses.TEMPLATES + texts, 0.8)
    gpl = next(text for name, text, _ in texts if name == "GPL-3.0-only")
    aligned = []
    one_alignment = licenses.align_around
    monkeypatch.setattr(licenses, "align_around",
                        lambda text, template, *at: aligned.append(len(template)) or one_alignment(text, template, *at))
    words = gpl.split()
    # Made up for the test: a copy with further words and one that lacks a passage.
    changed = " ".join(words[:900] + ["indeed"] * 40 + words[900:2000] + words[2300:])
    found = scanner.scan("\n".join([gpl, changed, gpl, *[gpl] * 5]))
    assert [(name, share == 1) for name, share, _, _ in found] == [("GPL-3.0-only", n != 1) for n in range(8)]
    assert 8 <= sum(length > 5000 for length in aligned) <= 5 * 8


def test_alignment_finds_nearly_as_much_as_the_longest_common_subsequence():
    rng = random.Random(3)
    template = [f"w{rng.randrange(150)}" for _ in range(200)]
    for _ in range(20):
        text = [word for word in template if rng.random() > 0.1]
        for _ in range(15):
            text.insert(rng.randrange(len(text)), f"w{rng.randrange(150)}")
        longest = [0] * (len(template) + 1)
        for word in text:
            before = longest[:]
            for j, other in enumerate(template, 1):
                longest[j] = before[j - 1] + 1 if word == other else max(before[j], longest[j - 1])
        pairs = licenses.align(text, template)
        assert all(text[i] == template[j] for i, j in pairs)
        assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
        assert 0.9 * longest[-1] <= len(pairs) <= longest[-1]


def test_patience_keeps_order():
    assert licenses.align("x a b c y".split(), "a c b".split()) in ([(1, 0), (2, 2)], [(1, 0), (3, 1)])
