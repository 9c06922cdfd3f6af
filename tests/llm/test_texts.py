"""Language, quality, licences, personal data, benchmarks, mixing, archives and the pipeline."""

import collections
import datetime
import hashlib
import os
import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logweave.llm import decontamination, jobs, language_id, licenses, mixing, pii, quality, warc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_held_out_languages(spark, tables):
    found = jobs.document_languages(spark, tables).join(
        spark.read.parquet(f"{tables}/documents.parquet"), "doc_id").where("held_out").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.97
    assert found.score.between(0, 1).all()


def test_languages_of_odd_texts(spark):
    model = language_id.fit(spark.createDataFrame(
        [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "de"), ("x", None)],
        "text string, lang string"))
    texts = spark.createDataFrame([(None,), ("",), ("12 !?",), ("the dog",), ("die Katze",)], "text string")
    assert [r[0] for r in texts.select(language_id.identify(F.col("text"), model)["lang"]).collect()] == [
        "und", "und", "und", "en", "de"]
    nothing = language_id.fit(texts.limit(0).withColumn("lang", F.lit("en")))
    assert texts.select(language_id.identify(F.col("text"), nothing)["lang"]).collect()[3][0] is None


@pytest.mark.parametrize("n", [1, 2, 4, 9, 30])
def test_codewords_differ(n):
    codes = language_id.codewords(n)
    assert len({tuple(c) for c in codes}) == n


def test_held_out_quality(spark, tables):
    scored = jobs.document_quality(spark, tables).join(
        spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.95


def test_rules_score_like_their_columns(spark):
    rules = quality.RuleModel(-1.0, (quality.Rule((("words", True, 2.0), ("upper_share", False, 0.5)), 3.0),))
    docs = spark.createDataFrame([(1, "one two three"), (2, "ONE TWO THREE"), (3, None), (4, "")], "doc_id long, text string")
    got = {r.doc_id: round(r.score, 4) for r in quality.score_quality(docs, rules).collect()}
    assert got == {1: 0.8808, 2: 0.2689, 3: 0.2689, 4: 0.2689}


def test_licences(spark):
    texts = ["Intro.\nReleased under the MIT License.\nMore text", "licensed  UNDER cc by-nc 4.0", "under the sea", None,
             "x " * 50_000 + "Licensed under the Apache License, Version 2.0."]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", licenses.find_licenses(F.col("text")).alias("n")).collect()
    assert [[x.license for x in r.n] for r in found] == [["MIT"], ["CC-BY-NC-4.0"], [], [], ["Apache-2.0"]]
    assert found[0].text[found[0].n[0].start:][:found[0].n[0].length] == "Released under the MIT License"


def _licences(text):
    return [n[0] for n in licenses.scan_text(text, licenses._Index(licenses.TEMPLATES), 0.8)]


def test_neighbouring_licence_notices():
    mit, apache = "Released under the MIT License. ", "Licensed under the Apache License, Version 2.0. "
    assert _licences(mit + apache) == ["MIT", "Apache-2.0"]
    assert _licences(mit * 2) == ["MIT"] * 2
    assert _licences(apache * 3 + mit) == ["Apache-2.0"] * 3 + ["MIT"]


@pytest.mark.parametrize("kind,name,version,licence", [
    ("program", "GNU General", "2", "GPL-2.0"), ("program", "GNU General", "3", "GPL-3.0"),
    ("library", "GNU Lesser General", "2.1", "LGPL-2.1"), ("library", "GNU Lesser General", "3", "LGPL-3.0"),
    ("program", "GNU Affero General", "3", "AGPL-3.0")])
def test_gnu_file_headers(kind, name, version, licence):
    assert _licences(f"This {kind} is free software; you can redistribute it and/or modify it under the terms of the {name} "
                     f"Public License as published by the Free Software Foundation; either version {version} of the "
                     "License, or (at your option) any later version.") == [licence]


def test_licences_with_like_wordings():
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met:\n* Redistributions of source code must retain the above copyright notice, this "
           "list of conditions and the following disclaimer.\n* Redistributions in binary form must reproduce the above "
           "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
           "materials provided with the distribution.\n")
    names = ("* Neither the name of Example Ltd. nor the names of its contributors may be used to endorse or promote products "
             "derived from this software without specific prior written permission.\n")
    end = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"
    assert _licences(bsd + end) == ["BSD-2-Clause"]
    assert _licences(bsd + names + end) == ["BSD-3-Clause"]
    assert _licences("Licensed under CC BY-NC-SA 4.0") == ["CC-BY-NC-SA-4.0"]
    assert _licences("This project is licensed under the Example License. Licensed under the Apache License, Version 1.1") == []


@pytest.mark.parametrize("text,names", [
    ("Licensed under the Apache License 2.0", ["Apache-2.0"]),
    ("This software is licensed under the GNU GPL v3", ["GPL-3.0"]), ("Licensed under the GPLv2.", ["GPL-2.0"]),
    ("Dual licensed under the MIT and GPL licenses.", ["MIT OR LicenseRef-GPL"]),
    ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
     "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, "
     "and transmit the Software, and to prepare derivative works of the Software", ["BSL-1.0"]),
    ("Licensed under the Apache License 1.1", []), ("The GPL and the MIT license differ.", [])])
def test_short_licence_notices(text, names):
    assert _licences(text) == names


def test_licence_tags(spark):
    texts = {"// SPDX-License-Identifier: MIT\nReleased under the MIT License.": ["MIT", "MIT"],
             "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-3-Clause */": ["GPL-2.0", "BSD-3-Clause"],
             "# SPDX-License-Identifier: LGPL-2.1+\nthis AND that": ["LGPL-2.1"], "SPDX-License-Identifier: Apache-2.0.": ["Apache-2.0"],
             "SPDX-License-Identifier:": []}
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", licenses.find_licenses(F.col("text")).alias("n"))
    assert {r.text: [n.license for n in r.n] for r in found.collect()} == texts


def test_licences_against_all_windows():
    made = random.Random(3)
    known = {"A": ["use of *this thing* is free for all"], "B": ["use of that thing is free", "free for all people"], "C": ["is free"]}
    index, least = licenses._Index(known), 0.8
    for _ in range(300):
        words = made.choices("use of this that thing is free for all people x".split(), k=made.randrange(25))
        for _ in range(made.randrange(3)):
            at = made.randrange(len(words) + 1)
            words[at:at] = made.choice([w for v in known.values() for w in v]).replace("*", "").split()
        alike = set()
        for name, _, pairs, marked in index.known:
            for a in range(len(words)):
                for b in range(a + 1, len(words)):
                    own = collections.Counter(zip(words[a:b], words[a + 1:b + 1], strict=True))
                    dice = 2 * (own & pairs).total() / (own.total() + pairs.total())
                    if dice >= least and all(m in licenses._flat(words[a:b + 1]) for m in marked):
                        alike.add((name, round(dice, 9), a, b))
        text, taken = " ".join(words), set()
        for name, dice, start, length in licenses.scan_text(text, index, least):
            a, b = text[:start].count(" "), text[:start + length].count(" ")
            assert (name, round(dice, 9), a, b) in alike and taken.isdisjoint(range(a, b + 1))
            taken |= set(range(a, b + 1))
        # No notice is left beside those found.
        assert all(taken & set(range(a, b + 1)) for _, _, a, b in alike)


def test_pseudonyms_keep_format_and_link_documents(spark):
    # Invented values: a test card number, documentation addresses and made-up people.
    text = ("Jo: jo.doe7@example.org, +1 (017) 555-7713, 4111 1111 1111 1111, 192.0.2.44, 2024-02-29, 29.02.2024; "
            "not 4111111111111112, 999.1.1.1, 31.06.2020")
    rows = spark.createDataFrame([(text,), (None,), ("",), ("mail jo.doe7@example.org",)], "text string")
    once = rows.select(pii.pseudonymise(F.col("text"), "key").alias("p")).select("p.*")
    new, *_, other = once.collect()
    assert [f.kind for f in new.found] == ["email", "phone", "card", "ip", "date", "date"]
    assert re.fullmatch(r"Jo: \w\w\.\w{3}\d@example\.org, \+1 \(\d{3}\) \d{3}-\d{4}, 4\d{3} \d{4} \d{4} \d{4}, .*"
                        r"; not 4111111111111112, 999\.1\.1\.1, 31\.06\.2020", new.text)
    assert new.text.split()[1].rstrip(",") == other.text.split()[1]
    assert pii._card(new.text.split(", ")[2], b"k", False)
    back = once.select(pii.pseudonymise(F.col("text"), "key", back=True)["text"]).collect()
    assert [r[0] for r in back] == [text, None, "", "mail jo.doe7@example.org"]


@pytest.mark.parametrize("number", ["+49 30 123 456 78", "+45 12 34 56 78", "(030) 123 456", "+33 1 23 45 67 89"])
def test_lone_phone_numbers(number):
    # Invented numbers.
    alone, found = pii.pseudonymise_text(f"Call {number}, please", b"key")
    assert found == [("phone", 5, len(number))] and number not in alone
    assert pii.pseudonymise_text(f"In 2024: {number}", b"key")[0] == f"In 2024: {alone[5:-8]}"
    assert pii.pseudonymise_text(alone, b"key", back=True)[0] == f"Call {number}, please"


@pytest.mark.parametrize("kind,value,form", [
    # Invented values, or ones from examples in standards.
    ("phone", "555-123-4567", r"5\d\d-\d{3}-\d{4}"), ("phone", "030 12345678", r"03\d \d{8}"), ("phone", "06 12 34 56 78", r"06( \d\d){4}"),
    ("iban", "DE89 3704 0044 0532 0130 00", r"DE\d\d( \d{4}){4} \d\d"), ("iban", "GB29NWBK60161331926819", r"GB\d\d[A-Z]{4}\d{14}"),
    ("ssn", "078-05-1120", r"\d{3}-\d\d-\d{4}"), ("ip", "2001:db8::1", r"2001:[0-9a-f:]+"),
    ("date", "12 March 1990", r"\d{1,2} [A-Z][a-z]+ \d{4}"), ("date", "March 12, 1990", r"[A-Z][a-z]+ \d{1,2}, \d{4}")])
def test_common_personal_data(kind, value, form):
    new, found = pii.pseudonymise_text(f"It is {value}, they say", b"key")
    (name, start, length), = found
    assert name == kind and re.fullmatch(form, new[start:start + length]) and value not in new
    assert pii.pseudonymise_text(new, b"key", back=True)[0] == f"It is {value}, they say"


@pytest.mark.parametrize("text", [
    "version 1.2.3.4567", "costs 1,299.00 or 12 345 678", "at 12:30:45", "std::vector abc::def", "000-12-3456", "31 June 2020",
    "DE00 3704 0044 0532 0130 00", "years 2020 2021 2022", "part 0123-45", "fe80::1::2", "pages 100-200"])
def test_numbers_that_are_no_personal_data(text):
    assert pii.pseudonymise_text(text, b"key") == (text, [])


def test_dates_stay_linked_in_any_form():
    forms = "1990-03-12", "12 March 1990", "March 12, 1990"
    new = [pii.pseudonymise_text(t, b"key")[0] for t in forms]
    at = datetime.date.fromisoformat(new[0])
    month = pii.MONTHS[at.month - 1]
    assert new[1:] == [f"{at.day} {month} {at.year}", f"{month} {at.day}, {at.year}"]


def test_numbers_of_social_security_are_permuted_one_to_one():
    made = {pii._ssn(f"{area:03}-{group:02}-0001", b"k", False) for area in (1, 665, 667, 899) for group in range(1, 100)}
    assert len(made) == 4 * 99 and all(pii._ssn(m, b"k", True) for m in made)


def test_pseudonyms_of_the_tables_turn_back(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    new = docs.select("doc_id", F.col("text").alias("old"), pii.pseudonymise(F.col("text"), "made-up key").alias("p"))
    back = new.select("old", "p.found", pii.pseudonymise(F.col("p.text"), "made-up key", back=True)["text"].alias("back"))
    # Dates in digits come back day first, with two digits each.
    plain = lambda c: F.regexp_replace(c, r"\b\d{1,2}([./])\d{1,2}[./](\d{4})\b", "$2")
    assert back.where(F.size("found") > 0).count() > 0
    assert back.where(~plain(F.col("old")).eqNullSafe(plain(F.col("back")))).count() == 0


def test_permutation_is_one_to_one():
    for size in (1, 2, 10, 777):
        made = [pii.permute(v, size, b"k", "t") for v in range(size)]
        assert sorted(made) == list(range(size))
        assert [pii.permute(v, size, b"k", "t", back=True) for v in made] == list(range(size))


def _contamination(docs, items):
    windows = collections.defaultdict(set)
    for i, text in items:
        words = WORD.findall((text or "").translate(LOWER))
        k = min(10, len(words))
        for a in range(len(words) - k + 1 if words else 0):
            windows[tuple(words[a:a + k])].add(str(i) if i is not None else "")
    for i, text in docs:
        words, hits, found = WORD.findall((text or "").translate(LOWER)), set(), set()
        for k in {len(w) for w in windows}:
            for a in range(len(words) - k + 1):
                if own := windows.get(tuple(words[a:a + k])):
                    hits |= set(range(a, a + k))
                    found |= own
        yield str(i), len(words), sorted(hits), sorted(found)


def test_contamination_of_odd_texts(spark):
    long = " ".join(f"w{k}" for k in range(25))
    items = [(1, long), (2, "the the the the the the the the the the the"), (3, "Solo"), (4, "two words"), (5, None),
             (6, "?!"), (4, "two words"), (None, "no id here")]
    docs = [(1, "W3-w4 " + long[20:70]), (2, long[30:]), (3, "the " * 40), (4, "a solo, two\nwords"), (5, None), (6, ""),
            (7, f"{long} {long}"), (7, "no id here"), (None, "solo")]
    got = decontamination.find_contamination(
        spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, item long, id long"),
        spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_words, r.hits, r.items) for r in got) == sorted(_contamination(docs, items))


def test_contamination_of_the_tables(spark, tables):
    read = lambda t, k: duckdb.sql(f"SELECT {k}, text FROM '{tables}/{t}.parquet'").fetchall()
    want = {i: (n, len(h), len(f), hashlib.sha256(",".join(f).encode()).hexdigest(), bool(h))
            for i, n, h, f in _contamination(read("documents", "doc_id"), read("benchmark", "item_id"))}
    assert {str(r[0]): tuple(r[1:]) for r in jobs.benchmark_contamination(spark, tables).collect()} == want


def test_targets_share_out_what_full_sources_leave(spark):
    sizes = {"a": 10, "b": 1000, "c": 0, "d": 50, None: 500}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    weight = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2], strict=True))
    open_, left, want = set(sizes), float(sum(sizes.values())), {}
    while True:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not full:
            break
        want |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(3.0 * sizes[s] for s in full)
        open_ -= full
    assert got == pytest.approx(want | share)


def test_mix_follows_its_plan(spark):
    rows = [(k, "w " * (k % 9), "en", ["a", "b", None][k % 3], k) for k in range(300)] + [(None, None, None, "a", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    plan = {(r.doc_id, r.source): r.copies for r in mixing.plan_mix(docs).collect()}
    mixed = collections.Counter((r.doc_id, r.source) for r in mixing.mix_sources(docs).collect())
    assert mixed == {k: n for k, n in plan.items() if n}
    assert max(plan.values()) <= 3


def test_archives_round_trip(spark, tmp_path):
    tricky = "ab\r\n\r\nWARC/1.1\r\n" * 200
    pages = [(1, "u\r\nv", tricky), (2, None, None), (3, "x", "é\n" * 1500), (4, "x", tricky), (5, "x", "short"),
             (6, "x", "short"), (None, "n", "\r\n\r\n")]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"), chunk_bytes=700)
    chunks = sorted(warc.read_warc(spark, str(tmp_path / "w"), chunk_bytes=512).collect(), key=lambda r: (r.record_id, r.chunk))
    content = collections.defaultdict(bytes)
    for c in chunks:
        content[c.record_id] += bytes(c.content)
        assert len(c.content) <= 512
    whole = {c.record_id: c for c in chunks if c.last}
    for page, _, html in pages:
        data, record = (html or "").encode(), whole[f"<urn:page:{'null' if page is None else page}>"]
        assert (record.payload_bytes, record.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert content[record.record_id] == (b"" if page == 1 else data)
    assert (whole["<urn:page:1>"].record_type, whole["<urn:page:1>"].refers_to) == ("revisit", "<urn:page:4>")


def test_archives_of_the_tables(spark, tables):
    pages = duckdb.sql(f"SELECT page_id, html FROM '{tables}/pages.parquet'").fetchall()
    last = {}
    for page, html in pages:
        last[html or ""] = max(page, last.get(html or "", page))
    want = []
    for page, html in pages:
        data, first = (html or "").encode(), last[html or ""]
        again = len(data) >= 1000 and page != first
        want.append((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", first if again else None))
    assert sorted(map(tuple, jobs.archived_pages(spark, tables).collect())) == sorted(want)


def test_mix_comes_near_its_targets(spark, tables):
    # Each document has one draw, so a source strays by the root of the summed squares of its sizes, times that of p (1 - p).
    p = F.col("target") / F.col("source_size") % 1
    mixed = jobs.source_mix(spark, tables).groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max(F.expr("taken - 3 * size")).alias("over"),
        F.sqrt(F.sum(F.col("size") ** 2 * p * (1 - p))).alias("spread"))
    for row in mixed.collect():
        assert abs(row.taken - row.target) <= 3 * row.spread + 1e-6 and row.over <= 0


def test_archives_of_repeated_page_ids(spark, tmp_path):
    shared, other, third = "a" * 1500, "b" * 1500, "c" * 1500
    pages = [(1, "u", shared), (1, "u", other), (1, "u", third), (2, "u", shared), (3, "u", third)]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    digest = lambda text: hashlib.sha1(text.encode()).hexdigest()
    got = [(r.record_id[10:-1], r.record_type, r.refers_to, r.payload_digest)
           for r in warc.read_warc(spark, str(tmp_path / "w")).collect()]
    assert sorted(got, key=str) == sorted([
        ("1", "revisit", "<urn:page:2>", digest(shared)), ("1", "response", None, digest(other)),
        ("1", "revisit", "<urn:page:3>", digest(third)), ("2", "response", None, digest(shared)),
        ("3", "response", None, digest(third))], key=str)


def test_pipeline_stages(spark, tables):
    odd = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, "Same text here", "en", "a", 1),
           (4, "same text here", "en", "a", 1), (4, "same text here", "en", "a", 1)]
    docs = spark.createDataFrame(odd, DOCS)
    kept = [sorted(r.doc_id for r in stage(spark, docs, tables).collect()) for _, stage in corpus_pipeline.STAGES]
    assert kept[:4] == [[3, 4, 4], [1, 3], [1, 3], [1, 2, 3, 4]]
    for _, stage in corpus_pipeline.STAGES:
        left = stage(spark, docs.limit(0), tables)
        assert left.count() == 0 and left.columns == docs.columns
    final = corpus_pipeline.run(spark, tables)
    assert 0 < final.count() and final.columns == docs.columns


@pytest.mark.parametrize("shared", [None, 7])
def test_stages_judge_rows_that_share_an_id_by_their_texts(spark, tables, shared):
    item = spark.read.parquet(f"{tables}/benchmark.parquet").orderBy("item_id").first().text
    clean, other = "a clean text about rivers and stones", "quite another text on the weather at sea"
    rows = [(shared, item, "en", "a", 1), (shared, clean, "en", "a", 1), (shared, other, "en", "a", 1),
            (shared, clean.upper(), "en", "b", 1), (shared, clean, "en", "c", 1), (1, other, "en", "a", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    left = lambda stage: sorted(((r.doc_id, r.text.lower()) for r in stage(spark, docs, tables).collect()), key=str)
    once = sorted([(shared, item.lower()), (shared, clean), (1, other)], key=str)
    assert left(corpus_pipeline.drop_exact_copies) == once
    assert left(corpus_pipeline.drop_near_duplicates) == once
    assert left(corpus_pipeline.drop_contaminated) == sorted([(shared, clean)] * 3 + [(shared, other), (1, other)], key=str)


def test_pseudonyms_need_the_key_to_be_made_again(spark, tmp_path):
    # A made-up address.
    spark.createDataFrame([(1, "Write to jane.roe@example.com"), (2, "jane.roe@example.com")], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    made = lambda key=None: [r.text for r in jobs.pseudonymised_documents(spark, str(tmp_path), key).orderBy("doc_id").collect()]
    first, second = made(), made()
    assert first != second and "jane.roe" not in str(first)
    assert first[0].endswith(first[1])
    assert made("made-up key") == made("made-up key")
