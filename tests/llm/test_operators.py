"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest

from vecloom.llm import chains, cover_tree, jobs, langid, packing, partenum, pieces, pii, quality, shards, suffixes

DOCS = "doc_id long, text string, lang string"
WORD = re.compile("[^\x20\x09-\x0d]+")
random = np.random.default_rng(5)


def prose(n: int) -> str:
    return " ".join(random.choice(["the", "river", "ran", "past", "old", "mills", "and", "over", "seven", "stones", "Then", "rain."], n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Texts made up for the tests: prose, copies, near copies, empty, null and odd ones."""
    base = [prose(int(n)) for n in random.integers(1, 300, 25)]
    near = [t.replace("river", "stream", 1) for t in base[:12]]
    odd = [None, "", " ", "\n\t", "é" * 150, "ab" * 200, "one two", "a b İ ΣΑΣ", "x" * 100, "x" * 99]
    return base + near + base[:5] + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], DOCS)


def test_measures_match_plain_counts(docs):
    for r in quality.cascade(quality.measure(docs)).collect():
        text = r.text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i: i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        twice = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(twice))
        assert (r.rejected_by is not None) or (len(words) >= 10 and 5 * len(twice) <= len(words))


def test_rule_order_does_not_change_the_verdict(docs):
    kept = [{r.doc_id for r in quality.cascade(docs, rules).where("rejected_by IS NULL").collect()} for rules in (quality.RULES, quality.RULES[::-1])]
    assert kept[0] == kept[1]


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_near_documents_match_all_pairs(docs, texts, width, percent):
    sets = []
    for t in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i: i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in partenum.link_groups(docs, width, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_common_elements_counts_shared_ones():
    sets = [np.unique(random.integers(0, 50, n)).astype(np.uint64) for n in (5, 20, 40, 1)]
    assert partenum.common_elements(sets, columns=7)[0, 1] == len(np.intersect1d(sets[0], sets[1]))


def test_marked_rows_hold_all_wanted_and_few_others(spark):
    rows, wanted = spark.range(20000).selectExpr("id", "CAST(id AS STRING) AS name"), spark.range(0, 20000, 40)
    kept = {r.id: r.name for r in partenum._marked(rows, "id", wanted).collect()}
    assert set(range(0, 20000, 40)) <= kept.keys() and len(kept) < 600 and all(str(i) == n for i, n in kept.items())
    assert not partenum._marked(rows, "id", wanted.where("id < 0")).count()


def test_sketches_rule_out_no_similar_sets():
    for size, keep in ((5, 0.9), (300, 0.85), (300, 0.2), (9000, 0.9)):
        a = np.unique(random.integers(0, 1 << 63, size).astype(np.uint64) * np.uint64(2))
        b = np.unique(np.concatenate((a[random.random(len(a)) < keep], random.integers(0, 1 << 63, size // 20).astype(np.uint64))))
        common, rows = len(np.intersect1d(a, b)), [np.frombuffer(partenum.sketch(s), np.uint8)[None] for s in (a, b)]
        found = partenum.may_be_similar(*rows, 80)[0]
        assert found or 100 * common < 80 * (len(a) + len(b) - common)
        assert not (found and size == 300 and keep == 0.2)


@pytest.mark.parametrize("hot_rows", [suffixes.HOT_ROWS, 1])
def test_repeated_bytes_match_a_scan(docs, texts, monkeypatch, hot_rows):
    monkeypatch.setattr(suffixes, "HOT_ROWS", hot_rows)
    seen: set[bytes] = set()
    got = {r.doc_id: r for r in suffixes.remove_repeats(docs).collect()}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at: at + 100] in seen:
                gone[at: at + 100] = True
            seen.add(data[at: at + 100])
        assert got[i].kept == bytes(np.frombuffer(data, np.uint8)[~gone]) and got[i].n_removed == gone.sum()


def test_no_merge_holds_all_regions_of_a_common_passage(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "HOT_ROWS", 50)
    sizes, merged = [], suffixes._merged
    monkeypatch.setattr(suffixes, "_merged", lambda runs: sizes.extend(r.n for r in runs.selectExpr("size(doc_id) AS n").collect()) or merged(runs))
    word = lambda n: " ".join(f"w{x}" for x in random.integers(0, 10**6, n))
    passage = word(40)
    # The letters around the passage differ between texts, in one of their three bytes at least.
    rows = [(i, f"{word(20)}{chr(0x4e00 + i)}{passage}{chr(0x4e00 + i)}{word(20)}", None) for i in range(200)]
    removed = {r.doc_id: r.n_removed for r in suffixes.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    assert removed[0] == 0 and all(len(passage) <= removed[i] <= len(passage) + 6 for i in range(1, 200))
    assert sum(sizes) <= 50


def test_merge_keeps_order_and_prefixes():
    runs = [sorted(bytes(random.integers(97, 99, int(n)).astype(np.uint8)) for n in random.integers(0, 9, 30)) for _ in range(5)]
    merged = list(suffixes.merge_runs([suffixes.front_code(r) for r in runs]))
    out = [runs[run][row] for run, row, _ in merged]
    assert out == sorted(sum(runs, []))
    assert [p for *_, p in merged][1:] == [len(os.path.commonprefix([a, b])) for a, b in zip(out, out[1:])]


def test_fuzzy_passages_are_found(spark):
    word = lambda n: [f"w{x}" for x in random.integers(0, 10**6, n)]
    passage = word(70)
    fuzzy = [w if i % 12 else "other" for i, w in enumerate(passage)]
    rows = [(1, " ".join(word(30) + passage + word(9)), None), (2, " ".join(word(50) + passage), None), (3, " ".join(fuzzy + word(40)), None), (4, None, None), (5, "", None), (6, " ".join(word(90)), None)]
    found = chains.shared_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r.doc_id, r.source_id) for r in found} == {(2, 1), (3, 1)}
    assert {(r.start, r.end, r.source_start) for r in found if r.doc_id == 2} == {(50, 120, 30)}


def test_passages_are_found_whose_parts_stand_in_other_texts(spark):
    word = lambda n: [f"w{x}" for x in random.integers(0, 10**6, n)]
    rows, copies = [], {}
    for i in range(0, 200, 5):
        copy = word(50 + i % 4 * 5)
        third = len(copy) // 3
        parts = [copy[:third + 3], copy[third - 3: 2 * third + 3], copy[2 * third - 3:]]
        rows += [(i + j, " ".join(word(20) + part + word(20)), None) for j, part in enumerate(parts)]
        rows += [(i + 3, " ".join(word(30) + copy + word(30)), None), (i + 4, " ".join(word(40) + copy + word(9)), None)]
        copies[i + 4] = i + 3
    found = chains.shared_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.source_id for r in found} == copies


def test_passages_grow_over_changed_words_and_end_at_wide_gaps():
    a, b = np.arange(300), np.arange(300) + 1000
    b[100:160] = a[100:160]
    b[[110, 150]] = 0
    assert chains.align(a, b, [120], [120], [20]) == (100, 160, 100, 160, 58)
    b[200:260] = a[200:260]
    found = list(chains.passages(a, b, [120, 200], [120, 200], [20, 60], 50, 80))
    assert [f[:2] for f in found] == [(100, 160), (200, 260)]


def test_vector_links_match_all_pairs(spark):
    base = random.normal(size=(40, 8))
    rows = np.concatenate((base, base[:20] + random.normal(size=(20, 8)) * 0.05, base[:3]))
    data = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(rows)]
    data += [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, [1.0] * 8, None), (904, [1.0], 1)]
    got = {r.vec_id: r.n_links for r in cover_tree.link_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")).collect()}
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (np.arange(len(rows))[:, None] % 2 == np.arange(len(rows)) % 2)
    assert got == {i: int(near[i].sum()) - 1 for i in range(len(rows))} | {i: 0 for i in range(900, 905)}


def test_large_cells_keep_vector_lengths_apart(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "CELL_ROWS", 20)
    rows = [(i, [float(x) for x in random.normal(size=8 if i % 2 else 5)], 1) for i in range(60)]
    rows += [(100 + i, [2.0 * x for x in v], 1) for i, v, _ in rows]
    got = {r.vec_id: (r.n_links, r.component_id) for r in cover_tree.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    assert {i: n for i, (n, _) in got.items()} == {i: sum(len(u) == len(v) and u @ v >= 0.98 for v in unit.values()) - 1 for i, u in unit.items()}


def test_pieces_match_the_library_and_cover_the_text(docs, texts):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    encoded = pieces.encode(docs).collect()
    assert {r.doc_id: r.ids for r in encoded} == {i: library.encode(t or "") for i, t in enumerate(texts)}
    assert all((r.ends or [0])[-1] == len((texts[r.doc_id] or "").encode()) for r in encoded)
    assert {r.doc_id: r.text for r in pieces.decode(pieces.encode(docs)).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_packing_places_every_token_once(docs, texts):
    rows = packing.pack(packing.cut(docs, length=64), length=64).collect()
    total = Counter()
    for r in rows:
        total[r.doc_id] += r.length
    assert total == {r.doc_id: r.doc_tokens for r in rows} and len(total) == len(texts)
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


def test_disguised_identifiers_keep_their_place():
    # Addresses and numbers made up for the test.
    for text, found in {"write to jo.doe [at] example [dot] com now": "jo.doe [at] example [dot] com", "card ４１１１ 1111 1111 1111.": "４１１１ 1111 1111 1111",
                        "at 10[.]0[.]0[.]7 today": "10[.]0[.]0[.]7", "mail a@b.org!": "a@b.org", "they met at noon, dot": None}.items():
        assert [text[s:e] for _, s, e, _ in pii.spans(text)] == ([found] if found else [])


def test_partly_disguised_identifiers_are_masked_whole(spark):
    # Addresses made up for the test; some letters are Cyrillic.
    hidden = ["john dot smith@example.com", "m\u0430ria@example.com", "anna@mail.ex\u0430mple.com"]
    rows = spark.createDataFrame([(i, f"ask {t} or a@b.org today", None) for i, t in enumerate(hidden)], DOCS)
    assert {r.text for r in pii.redact(rows).collect()} == {"ask [email] or [email] today"}
    assert [s for s in pii.spans(hidden[0]) if s[3]] == [("email", 9, 26, True)]


def test_spelled_identifiers_need_no_other_disguise():
    # Addresses and numbers made up for the test.
    for hidden in ("one nine two dot one six eight dot one dot one", "+1 415 555 one two three four", "john at example.com", "jo at example dot cz", "ann at mail dot example dot co dot nz"):
        text = f"(so: {hidden}) one more"
        assert [text[s:e] for _, s, e, _ in pii.spans(text)] == [hidden]
    assert [s[3] for s in pii.spans("call +1 415 555 0100 one day")] == [True]
    for plain in ("They met at noon.Then one of two left.", "It opens at 5.30 or at seven.", "one, two, three dots"):
        assert pii.spans(plain) == []


def test_language_of_unseen_texts(spark):
    letters = {"aa": list("abcde"), "bb": list("eafgh")}
    make = lambda lang: " ".join("".join(random.choice(letters[lang], 5)) for _ in range(30))
    train = spark.createDataFrame([(i, make(x), x) for i, x in enumerate(["aa", "bb"] * 10)] + [(99, None, "aa"), (98, "abc", None)], DOCS)
    test = spark.createDataFrame([(i, make(x), x) for i, x in enumerate(["aa", "bb"] * 10)] + [(99, None, "und"), (98, "12 3", "und")], DOCS)
    rows = langid.predict(test, langid.prototypes(train), "lang").collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in rows) and len(rows) == 22


def test_shards_are_even_and_keep_groups(spark):
    rows = [(i, i, None if i % 3 else i // 12) for i in range(803)]
    placed = shards.assign(spark.createDataFrame(rows, "doc_id long, _row long, link long"), 8).collect()
    sizes = Counter(r.shard for r in placed)
    assert len(placed) == 803 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(len({r.shard for r in placed if r.link == g}) == 1 for g in range(60))


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    for found in (partenum.link_groups(none), suffixes.remove_repeats(none), chains.shared_passages(none), pieces.encode(none), pii.find(none), quality.cascade(none), packing.pack(packing.cut(none))):
        assert found.count() == 0


def test_piece_digests_of_texts_without_pieces(spark, tmp_path):
    spark.createDataFrame([(1, None), (2, ""), (3, "two words")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in jobs.piece_encoding(spark, str(tmp_path)).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert [tuple(got[i])[1:] for i in (1, 2)] == [(0, nothing, nothing, 0)] * 2
    assert got[3].n_tokens > 0 and got[3].n_bytes == 9
    assert got[3].decoded_sha256 == hashlib.sha256(b"two words").hexdigest()
