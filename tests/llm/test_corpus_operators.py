"""Corpus operators against brute force, exact round trips and odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopmetrics.llm import exact_dedup, licences, mixing, near_dedup, packing, quality, repeats, stages, tables, toxicity, warc, winnowing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def texts() -> list[str | None]:
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdeéñ", k=draw.randint(1, 7))) for _ in range(400)]
    out: list[str | None] = [" ".join(draw.choices(words, k=draw.randint(1, 150))) for _ in range(40)]
    shared = " ".join(draw.choices(words, k=60))
    for base in out[:10]:
        changed = base.split()
        changed[len(changed) // 2] = "other"
        out += [base, " ".join(changed), f"{base}\n{shared} {draw.choice(words)}"]
    return [*out, None, "", "", " \t\n", "one", "One", "x " * 3000, "a" * 5000, "İ Σας 日本語。"]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows in no order, with columns whose names the operators use themselves."""
    rows = [(i * 3, t, None if i % 7 == 0 else f"s{i % 4}", "x", i) for i, t in enumerate(texts())]
    random.Random(2).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, source string, body string, size int").repartition(3)


@pytest.fixture(scope="module")
def known(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


SAMPLE = [("you idiot person", 1), ("what an idiot", 1), ("idiot again here", 1), ("idiot and more", 1), ("a fine day", 0), ("nothing bad here", 0)]


def toxic_sample(spark, *_):
    return spark.createDataFrame(SAMPLE, "text string, label int")


OPERATORS = {
    "exact": exact_dedup.exact_groups,
    "near": near_dedup.near_groups,
    "mixing": mixing.mixture,
    "packing": lambda d: packing.pack(d, TOKENIZER),
    "repeats": repeats.without_repeats,
    "winnowing": winnowing.edit_survival,
    "licences": licences.licence_notices,
    "quality": lambda d: quality.quality_scores(d, SAMPLE),
    "toxicity": lambda d: toxicity.toxicity_scores(d, toxic_sample(d.sparkSession)),
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_empty_table_and_rows_without_ids(spark, name):
    kinds = "doc_id long, text string, source string, body string"
    assert OPERATORS[name](spark.createDataFrame([], kinds)).collect() == []
    odd = [(None, None, None, None), (None, "some words", "a", "b"), (1, "some words", "a", "b"), (1, "some words", "a", "b"), (2, None, None, None)]
    found = OPERATORS[name](spark.createDataFrame(odd, kinds)).collect()
    assert {r.doc_id for r in found} == {None, 1, 2}


@pytest.mark.parametrize("modulus", [exact_dedup.PRIME, 3])
def test_exact_groups(docs, known, modulus):
    keep = {}
    for doc, text in known.items():
        keep[text] = max(doc, keep.get(text, -1))
    for r in exact_dedup.exact_groups(docs, modulus).collect():
        text = known[r.doc_id]
        assert (r.keep_id, r.kept, r.group_size) == (keep[text], r.doc_id == keep[text], list(known.values()).count(text))


@pytest.mark.parametrize("modulus", [exact_dedup.PRIME, 3])
def test_exact_groups_with_repeated_ids(spark, modulus):
    rows = [(9, "same"), (9, "else"), (1, "same"), (2, "same"), (3, "else"), (None, "same"), (None, "lone"), (9, "same")]
    found = exact_dedup.exact_groups(spark.createDataFrame(rows, "doc_id long, text string"), modulus).collect()
    text = {hashlib.sha256(t.encode()).hexdigest(): t for _, t in rows}
    expected = {"same": (9, 5), "else": (9, 2), "lone": (None, 1)}
    assert sorted((r.doc_id or 0, text[r.text_sha256]) for r in found) == sorted((doc or 0, t) for doc, t in rows)
    assert all((r.keep_id, r.group_size) == expected[text[r.text_sha256]] and r.kept == (r.doc_id == r.keep_id) for r in found)


def test_fingerprints_compose():
    data, powers = np.frombuffer(random.Random(3).randbytes(5000), np.uint8), exact_dedup._powers(exact_dedup.PRIME)
    left, right = (exact_dedup.fingerprint(x, powers) for x in (data[:1700], data[1700:]))
    assert (exact_dedup.combine(left, right, 3300) == exact_dedup.fingerprint(data, powers)).all()


@pytest.mark.parametrize("words, percent, most", [(3, 85, near_dedup.SET_BLOCK), (5, 80, near_dedup.SET_BLOCK), (3, 85, 2)])
def test_near_groups(docs, known, words, percent, most, monkeypatch):
    monkeypatch.setattr(near_dedup, "SET_BLOCK", most)
    monkeypatch.setattr(near_dedup, "SIGNATURE_BLOCK", most)
    monkeypatch.setattr(near_dedup, "LEADS", 1)
    sets = {}
    for doc, text in known.items():
        own = text.encode().lower().split()
        sets[doc] = {tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set()
    first = {doc: doc for doc in known}
    for _ in known:
        for a in known:
            for b in known:
                if first[b] < first[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    first[a] = first[b]
        if all(first[first[a]] == first[a] for a in known):
            break
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_groups(docs, words, percent).collect()}
    assert found == {doc: (len(sets[doc]), first[doc]) for doc in known}


def test_texts_without_a_group_are_left_out_before_the_join(spark, monkeypatch):
    rows = spark.range(-2000, 2000).select(F.col("id").alias("doc_id"), F.lit("text").alias("body"))
    ids = {-1999, -1, 0, 7, 1234}
    wanted = spark.createDataFrame([(i,) for i in ids for _ in range(2)], "doc_id long")
    assert ids <= {r.doc_id for r in near_dedup.among(rows, wanted).collect()}
    assert near_dedup.among(rows, wanted).count() < 20
    assert near_dedup.among(rows, wanted.limit(0)).count() == 0
    monkeypatch.setattr(near_dedup, "MARKS", 2)  # every place is taken by many
    many = rows.where("doc_id % 3 = 0")
    assert many.join(near_dedup.among(rows, many), "doc_id").count() == many.count()


def test_links_between_parts_of_a_large_group(spark):
    """Chains of numbers, in which only neighbours are alike, are cut into parts that tear every link."""
    rows = [(group, 60, group * 100 + i) for group in range(3) for i in range(60) if group < 2 or i % 3]
    groups = spark.createDataFrame(rows, "group long, size long, doc_id long")

    def likeness(payloads):
        values = payloads.to_numpy()
        return lambda item, others: abs(values[others] - values[item]) == 1

    found = near_dedup.connected(groups, 7, lambda r: r.withColumn("payload", r.doc_id), likeness).collect()
    assert {r.node: r.component for r in found} == {d: g * 100 if g < 2 else d - (d % 100 % 3 == 2) for g, _, d in rows}


def test_near_copies_cost_as_much_as_they_are_many(spark, monkeypatch):
    """Four times the copies are compared in about four times the rows."""
    sent = []
    links = near_dedup._links
    monkeypatch.setattr(near_dedup, "_links", lambda members, likeness: sent.append(members.selectExpr("sum(size(blocks))").first()[0]) or links(members, likeness))
    monkeypatch.setattr(near_dedup, "SET_BLOCK", 50)
    words = [f"w{i}" for i in range(300)]
    totals = []
    for copies in (300, 1200):
        rows = [(i, " ".join([*words[: i % 290], f"x{i}", *words[i % 290 + 1 :]])) for i in range(copies)]
        assert {r.component_id for r in near_dedup.near_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == {0}
        totals.append(sent[-1])
        sent.clear()
    assert totals[1] < 5 * totals[0]


@pytest.mark.parametrize("together", [repeats.TOGETHER, 2])
def test_repeats(docs, known, together):
    seen, expected = set(), {}
    for doc in sorted(known):
        text = known[doc].encode()
        gone = bytearray(len(text))
        for i in range(len(text) - 99):
            if text[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(text[i : i + 100])
        expected[doc] = bytes(c for c, g in zip(text, gone) if not g)
    assert {r.doc_id: bytes(r.kept) for r in repeats.without_repeats(docs, together).collect()} == expected


@pytest.mark.parametrize("together", [repeats.TOGETHER, 1])
def test_repeats_with_repeated_ids(spark, together):
    long, other = (" ".join(f"{w}{i}" for i in range(80)) for w in ("word", "else"))
    rows = [(3, long), (3, "short"), (3, long), (5, f"new {long}"), (5, other), (7, f"{other} end"), (None, long)]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), together).collect()
    kept = [(3, long), (3, "short"), (3, long), (5, "new "), (5, other), (7, " end"), (None, long)]
    assert sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in found) == sorted((doc or 0, text) for doc, text in kept)


def test_mixture_reaches_its_targets(docs, known):
    taken, target, sizes = {}, {}, {}
    source = {r.doc_id: r.source for r in docs.collect()}
    for r in mixing.mixture(docs).collect():
        taken[r.doc_id] = taken.get(r.doc_id, 0) + r.words
        target[source[r.doc_id]], sizes[r.doc_id] = r.target, r.size
    assert sizes == {doc: len(text.encode().split()) for doc, text in known.items()}
    assert all(taken[doc] <= 2 * sizes[doc] for doc in sizes)
    for name, aim in target.items():
        assert abs(sum(taken[d] for d in taken if source[d] == name) - aim) <= 5


def test_small_source_beside_a_huge_one_keeps_its_share(spark):
    huge = spark.range(4).selectExpr("id as doc_id", "repeat('w ', 2000000) as text", "'huge' as source")
    small = spark.createDataFrame([(10, "one two three", "small"), (11, "four", "small"), (12, "five six", None)], "doc_id long, text string, source string")
    taken = mixing.mixture(huge.union(small)).groupBy("source_size", "target").agg({"words": "sum"}).collect()
    assert {r.source_size: r["sum(words)"] for r in taken} == {8_000_000: round(max(r.target for r in taken)), 4: 8, 2: 4}


def test_schedule_gives_each_block_one_slot(spark):
    targets = {"a": 5000, "b": 1, "c": 333, None: 70}
    rows = mixing.schedule(spark.createDataFrame(list(targets.items()), "source string, target long"), sum(targets.values()), slot=10, together=64).collect()
    assert len({r.slot for r in rows}) == len(rows)
    for name, words in targets.items():
        own = sorted((r.slot, r.block) for r in rows if r.source == name)
        assert [block for _, block in own] == list(range(-(-words // 10)))


@pytest.fixture(scope="module")
def unclear_ids(spark):
    """A written table in which ids are missing or stand for several texts."""
    long = " ".join(f"word{i}" for i in range(60))
    rows = [(None, "a fine day"), (None, "you idiot person"), (None, "a fine day"), (7, "nothing bad here"), (7, "what an idiot"), (7, "nothing bad here"), (8, long), (8, f"{long} more"), (None, f"{long} end")]
    return tables.stored(spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string"), "unclear-ids")


def test_stages_judge_each_row_by_its_own_text(spark, unclear_ids, monkeypatch):
    monkeypatch.setattr(stages, "read", lambda *_: None)
    monkeypatch.setattr(stages, "labelled_rows", lambda *_: toxic_sample(spark))
    rows = [(r.doc_id, r.text) for r in unclear_ids.collect()]
    clean = stages.drop_toxic(spark, unclear_ids, "").collect()
    assert sorted(r.text for r in clean) == sorted(text for _, text in rows if "idiot" not in text)
    once = stages.drop_exact_copies(spark, unclear_ids, "").collect()
    assert sorted(r.text for r in once) == sorted({text for _, text in rows})
    near = stages.drop_near_copies(spark, unclear_ids, "").collect()
    assert len(near) == 5 and [r.doc_id for r in near if "word1" in r.text] == [8]


def test_stages_do_not_depend_on_how_files_are_cut(spark, monkeypatch):
    """The number of splits changes at every write within a stage, as it does when executors come and go."""
    rows = [(i % 500, f"text {i % 700} of some {i % 700 * 31} words", "s", i) for i in range(2000)]
    docs = tables.stored(spark.createDataFrame(rows, "doc_id long, text string, source string, row int").repartition(16), "many-files")
    write, before = tables.stored, spark.conf.get("spark.sql.files.maxPartitionBytes")
    sizes = ["1k", "100m"] * 50

    def changed(df, label):
        out = write(df, label)
        spark.conf.set("spark.sql.files.maxPartitionBytes", sizes.pop())
        spark.conf.set("spark.sql.files.minPartitionNum", 1 if len(sizes) % 2 else 40)
        return out

    for module in (exact_dedup, near_dedup, mixing):
        monkeypatch.setattr(module, "stored", changed)
    try:
        once = stages.drop_exact_copies(spark, docs, "").collect()
        near = stages.drop_near_copies(spark, docs, "").collect()
        mixed = stages.mix_sources(spark, docs, "").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert sorted(r.text for r in once) == sorted({text for _, text, *_ in rows})
    assert sorted(r.text for r in near) == sorted({text for _, text, *_ in rows})
    assert {r.row for r in mixed} <= set(range(2000)) and abs(sum(len(r.text.split()) for r in mixed) - 1.5 * 2000 * 6) <= 200


def test_mixing_stage_reads_each_row_twice_at_most(spark, unclear_ids):
    mixed = [r.text for r in stages.mix_sources(spark, unclear_ids, "").collect()]
    rows = [r.text for r in unclear_ids.collect()]
    assert mixed and all(mixed.count(text) <= 2 * rows.count(text) for text in rows)
    assert abs(sum(len(t.split()) for t in mixed) - 1.5 * sum(len(t.split()) for t in rows)) <= 31


def test_packing_keeps_every_token(docs, known):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = packing.pack(docs, TOKENIZER, sequence=64).collect()
    for doc, text in known.items():
        own = sorted((r for r in pieces if r.doc_id == doc), key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    places = sorted((r.sequence_id * 64 + r.offset, r.length) for r in pieces)
    assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))


def test_hilbert_curve_visits_neighbours():
    cells = np.array([(x, y) for x in range(8) for y in range(8)])
    keys = packing.hilbert_key(cells, 3)
    assert sorted(keys) == list(range(64))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_archives_round_trip(spark, scratch_dir):
    large = "<p>é</p>" * 200
    rows = [(1, "http://a", large), (2, None, large), (3, "http://c d", "small"), (4, "x", "small"), (5, "y", None), (None, "z", "no id")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.read_records(warc.archive(pages, scratch_dir)).collect()}
    for page, _, html in rows:
        payload = (html or "").encode()
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert [(p, r.refers_to) for p, r in found.items() if r.record_type == "revisit"] == [(1, 2)]
    assert warc.archive(pages.limit(0), scratch_dir).count() == 0


def test_normaliser_rejects_a_cut_archive(tmp_path):
    record = warc.record(1, "u", b"text", "00" * 20, None)
    (tmp_path / "a.warc.gz").write_bytes(zlib.compress(record[:-20], wbits=31))
    with pytest.raises(ValueError):
        warc.normalise(str(tmp_path / "a.warc.gz"), str(tmp_path / "b.warc.gz"))


def test_winnowing_survives_edits(docs, known):
    order = sorted(known)
    found = {r.doc_id: r for r in winnowing.edit_survival(docs).collect()}
    for at, doc in enumerate(order):
        text, after = known[doc], known[order[(at + 1) % len(order)]]
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        assert found[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (found[doc].fingerprint == "") == (not text.split())
        if len(text.split()) > 60 and len(set(text.split())) > 30:
            assert found[doc].near_edited > 0.3
    assert len({found[d].fingerprint for d in order if known[d] == ""}) == 1


def test_licences_despite_changed_words(spark):
    mit = licences.NOTICES["MIT text"].replace("free of charge", "at no charge").upper()
    rows = [(1, f"Some code. {mit} More."), (2, "Released under the MIT License. Released under the MIT License."), (3, "The license of the work.")]
    found = {(r.doc_id, r.licence) for r in licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(1, "MIT text"), (2, "MIT"), (3, None)}


def test_short_forms_of_licences(spark):
    texts = {
        "// SPDX-License-Identifier: MIT": "MIT", "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0", "SPDX-License-Identifier: BSD-3-Clause */": "BSD-3-Clause",
        "Licensed under the GPL v3.": "GPL-3.0", "It is released under GPLv2.": "GPL-2.0", "Released under the LGPL v2.1": "LGPL-2.1",
        "Released under the Apache 2.0 license.": "Apache-2.0", "Available under Apache-2.0.": "Apache-2.0", "She taught under MIT rules.": None, "Made under GPL.": None,
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {}
    for r in licences.licence_notices(rows).collect():
        found.setdefault(r.doc_id, set()).add(r.licence and r.licence.split()[0])
    assert found == {i: {name} for i, name in enumerate(texts.values())}


def test_similar_licences_are_told_apart(spark):
    texts = {name: f"Some words before. {text} And after." for name, text in licences.NOTICES.items()}
    texts |= {"GPL-3.0 ": "Licensed under the GNU General Public License, version 3.0", "BSD ": "Licensed under the BSD License.", "": "Released under the Other License."}
    kinds = (" header", " text", " name", " short", " tag", " id", " only", " later", " brief", " joined", " ")
    numbers = dict(enumerate(texts))
    rows = spark.createDataFrame([(i, texts[name]) for i, name in numbers.items()], "doc_id long, text string").repartition(4)
    found = {}
    for r in licences.licence_notices(rows).collect():
        found.setdefault(numbers[r.doc_id], set()).add(r.licence)

    def plain(name):
        for kind in kinds:
            name = (name or "").removesuffix(kind)
        return name

    # Full texts may quote the notices of their own and of other licences.
    wrong = {name: own for name, own in found.items() if {plain(n) for n in own if len(texts[name]) < 3000 or n and n.endswith(" text")} != {plain(name)}}
    assert wrong == {}


def test_disguised_words_are_read(docs):
    reader = toxicity.Restorer(toxicity.character_model(docs.sparkSession.createDataFrame([(1, "what an idiot said to that idiot in a silly tale " * 50)], "doc_id long, text string")))
    assert all("idiot" in reader.words(f"so {word} it is") for word in ("1d10t", "i d i o t", "idiooooot", "i.d.i.o.t", "iidiioott", "IiDdiot"))
    # Words across the 64th character of a run, and longer than that.
    spaced = [" ".join("whatasillytaleinasillytale"[:n] + "toanidiot") for n in range(20, 27)]
    assert all("idiot" in reader.restore(run).split() for run in spaced)
    assert "idiot" in reader.words(f"so {'i' * 50}{'d' * 50}{'i' * 50}ot it is") and "silly" in reader.restore("silly")


@pytest.mark.parametrize("score, label, parts, held", [(quality.document_quality, "quality", 5, 0), (toxicity.document_toxicity, "toxic", 4, 2)])
def test_held_out_accuracy(spark, sf001, score, label, parts, held):
    labels = {r.doc_id: r[label] for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = [r for r in score(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    assert all(zlib.crc32(str(r.doc_id).encode()) % parts == held for r in rows)
    assert sum(r.predicted == labels[r.doc_id] for r in rows) >= 0.85 * len(rows)
