"""The corpus operators on small documents, against plain versions of what they compute."""

import hashlib
import math
import os
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from emporia.llm import bpe, exact_dedup, language, packing, personal_data, ppm, simhash, substrings, token_files, tokens
from tests.llm.texts import rows, table

WHITE = r"[\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark).cache()


def by_id(df):
    out = {r.doc_id: r for r in df.collect()}
    assert len(out) == len(rows())
    return out


def reference_ids(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokens.default_tokenizer()).encode(text or "", add_special_tokens=False).ids


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_exact_groups_equal_brute_force(docs):
    got = by_id(exact_dedup.exact_groups(docs))
    groups = {}
    for i, t, _ in rows():
        groups.setdefault(re.sub(WHITE, "", t or ""), []).append((-len(t or ""), i))
    for i, t, _ in rows():
        bare = re.sub(WHITE, "", t or "")
        keep = min(groups[bare])[1]
        r = got[i]
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (
            keep, len(groups[bare]), keep == i, hashlib.sha256(bare.encode()).hexdigest())


def test_clashing_identifiers_fall_back_to_digests(docs, monkeypatch):
    normal = sorted(exact_dedup.exact_groups(docs).collect())
    monkeypatch.setattr(exact_dedup, "identifiers_are_unique", lambda recipes: False)
    assert sorted(exact_dedup.exact_groups(docs).collect()) == normal


def test_repeated_rows_keep_one(spark):
    df = table(spark, [(1, "same text", "en")] * 4)
    got = exact_dedup.exact_groups(df).collect()
    assert sum(r.kept for r in got) == 1 and {r.group_size for r in got} == {4} and {r.keep_id for r in got} == {1}


def test_filter_keeps_one_of_repeated_rows_and_shared_ids(spark):
    some = [(1, "same text", "en")] * 3 + [(1, "sametext", "en"), (1, "other", "en"), (2, "other", "en"), (None, "no id", "en"), (None, "no id", "en"),
            (3, None, None), (3, "", None), (4, "alone", None)]
    left = [(r.doc_id, r.text or "") for r in exact_dedup.drop_exact_copies(table(spark, some)).collect()]
    assert sorted(left, key=str) == sorted([(1, "same text"), (1, "other"), (None, "no id"), (3, ""), (4, "alone")], key=str)


def plain_fingerprint(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    s = [" ".join(w[i:i + 4]) for i in range(len(w) - 3)] or ([" ".join(w)] if w else [])
    h = [xxhash.xxh64_intdigest(x.encode(), 42) for x in s]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_near_groups_equal_brute_force(docs):
    got = by_id(simhash.near_groups(docs))
    prints = {i: plain_fingerprint(t) for i, t, _ in rows()}
    root = {i: i for i in prints}
    for _ in range(len(prints)):
        for a in prints:
            root[a] = min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    for i in prints:
        assert (got[i].fingerprint, got[i].component_id) == (f"{prints[i]:016x}", root[i])


def test_near_copies_go_by_row(spark):
    some = [(1, "one text", None), (2, "one text", None), (2, "a clean one", None), (3, "copies under one id", None), (3, "copies  under one id", None),
            (None, "no id at all", None), (None, "no id  at all", None)]
    left = [(r.doc_id, " ".join(r.text.split())) for r in simhash.drop_near_copies(table(spark, some)).collect()]
    assert sorted(left, key=str) == sorted([(1, "one text"), (2, "a clean one"), (3, "copies under one id"), (None, "no id at all")], key=str)


@pytest.mark.parametrize("distance", [1, 3, 4, 7])
def test_near_prints_find_every_pair(spark, distance):
    rng = np.random.default_rng(distance)
    base = rng.integers(-2**63, 2**63 - 1, 20, np.int64)
    some = {int(b) for b in base} | {0, -1}
    for b in base:
        for flips in range(1, 9):
            v = int(b)
            for bit in rng.choice(64, flips, replace=False):
                v ^= -(1 << 63) if bit == 63 else 1 << int(bit)
            some.add(v)
    some = sorted(some)
    got = {tuple(r) for r in simhash.near_prints(spark.createDataFrame([(x,) for x in some], "print long"), distance).collect()}
    assert got == {(a, b) for a in some for b in some if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance}


def test_components_of_long_chains(spark):
    from emporia.llm.components import smallest_reachable

    chain = [(i, i + 1) for i in range(10, 60)] + [(100, 5), (5, 7), (7, 100), (200, 200)]
    got = dict(smallest_reachable(spark.createDataFrame(chain, "a long, b long")).collect())
    assert got == {i: 10 for i in range(11, 61)} | {7: 5, 100: 5}


def test_language_of_held_out_texts(docs):
    got = by_id(language.identify(docs, docs.filter(~language.held_out())))
    for i, t, lang in rows():
        if lang and len(t) > 40:
            assert got[i].lang_pred == lang
        if not any(c.isalpha() for c in t or ""):
            assert (got[i].lang_pred, got[i].score) == ("und", 0)
        assert 0 <= got[i].score <= 1


def test_nothing_labelled_gives_no_language(docs):
    assert {r.lang_pred for r in language.identify(docs, docs.filter("lang = 'none'")).collect()} == {"und"}


def test_unlabelled_documents_stay(spark):
    some = [(1, "no label here", None), (2, "nor here", None), (2, "12 --", None), (None, "no id", None), (4, None, None)]
    assert sorted(r.text for r in language.keep_identified(table(spark, some)).collect()) == ["no id", "no label here", "nor here"]


def test_the_stage_names_languages(docs):
    some = docs.withColumn("lang", F.when(F.col("doc_id") % 4 != 0, F.col("lang")))
    got = {r.doc_id: r.lang for r in language.keep_identified(some).collect()}
    assert all(got[i] == lang for i, t, lang in rows() if lang and len(t) > 40)


def test_shared_ids_do_not_fill_the_sample(spark):
    # Made-up texts without an id; half of them are equal.
    df = spark.range(20_000).select(F.lit(None).cast("long").alias("doc_id"), F.concat(F.lit("text "), F.when(F.col("id") % 2 == 0, F.col("id")).otherwise(1)).alias("text"),
                                    F.lit("en").alias("lang"))
    assert len(language.labelled_sample(df)[0]) < 400


def test_many_and_rare_languages_are_learned(spark):
    import random

    # Made-up languages: 220 with syllables of their own, and one of few texts in its own script.
    rng = random.Random(8)
    some = []
    for k in range(220):
        syllables = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(12)]
        some += [(len(some) + i, " ".join("".join(rng.choices(syllables, k=2)) for _ in range(40)), f"l{k:03}") for i in range(60 if k < 4 else 6)]
    some += [(len(some) + i, " ".join("".join(rng.choices("აბგდევზთ", k=4)) for _ in range(40)), "rare") for i in range(6)]
    # The last text of each language is kept from training.
    held = {i: lang for (i, _, lang), after in zip(some, [*some[1:], (0, "", "")], strict=True) if lang != after[2]}
    df = table(spark, some)
    got = {r.doc_id: r.lang_pred for r in language.identify(df.filter(df.doc_id.isin(list(held))), df.filter(~df.doc_id.isin(list(held)))).collect()}
    assert got[some[-1][0]] == "rare" and sum(got[i] == lang for i, lang in held.items()) >= 0.97 * len(held)


BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    out = []
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            twice = [d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
            if {"email": True, "ip": kind == "ip" and max(int(p) for p in m[0].split(".")) <= 255,
                    "card": 16 <= len(digits) <= 19 and sum(twice) % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]:
                out.append((kind, *m.span()))
    return out


def test_personal_data_equals_patterns(docs):
    import random

    rng = random.Random(1)
    made_up = ["".join(rng.choices("0123459.@+- ()ab%", k=60)) for _ in range(20_000)] + ["1.2.3.4.5.6.7.8", "a@b.c@d.e", "@a.b", "a" * 500 + "@b.cd"]
    for text in [*made_up, *(t or "" for _, t, _ in rows())]:
        assert [s for s in personal_data.find_spans(text) if s[0] in personal_data.BASE_KINDS] == plain_spans(text)
    got = by_id(personal_data.personal_data(docs))
    for i, t, _ in rows():
        spans = plain_spans(t or "")
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert got[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and got[i].n_email == sum(s[0] == "email" for s in spans)


def test_named_secrets_and_masking(docs):
    # The values are made up.
    text = 'token = "a1b2c3d4e5f6a7b8" iban: GB82 WEST 1234 5698 7654 32, https://me:pw@host.example/x a@b.cd'
    assert personal_data.masked(text) == 'token = "[SECRET]" iban: [IBAN], https://[LOGIN]/x [EMAIL]'
    before, after = by_id(docs), by_id(personal_data.mask_personal_data(docs))
    for i, t, _ in rows():
        assert after[i].text == (t if t is None or not personal_data.find_spans(t) else personal_data.masked(t))
        assert after[i].n_chars == (None if t is None else len(after[i].text)) and after[i].row == before[i].row


def test_encoding_equals_the_library_and_decodes(docs):
    got = by_id(bpe.encode_and_decode(docs))
    for i, t, _ in rows():
        ids = reference_ids(t)
        assert (got[i].n_tokens, got[i].ids_sha256) == (len(ids), hashlib.sha256(packed(ids)).hexdigest())
        assert got[i].decoded_sha256 == hashlib.sha256((t or "").encode()).hexdigest()


def test_packing_is_gapless_and_tight(docs):
    got = packing.pack_documents(docs).collect()
    pieces, sequences = {}, {}
    for r in got:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, t, _ in rows():
        ids, at = [*reference_ids(t), 0], 0
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and len(own) == -(-len(ids) // 2048)
        for r in own:
            assert r.start == at and r.ids_crc32 == zlib.crc32(packed(ids[at:at + r.length]))
            assert r.piece == 0 or r.length == 2048
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        assert at <= 2048
    assert len(sequences) <= 1 + sum(r.length for r in got) / 2048 * 1.02


def test_token_files_give_ids_in_order(docs):
    from emporia.session import scratch_path

    path = scratch_path(docs.sparkSession, "test-tokens")
    token_files.write_tokens(docs, path, tokens.default_tokenizer())
    got, at = by_id(token_files.read_tokens(docs.sparkSession, path)), 0
    for i, t, _ in sorted(rows()):
        ids = [*reference_ids(t), 2]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (at, len(ids), zlib.crc32(packed(ids)))
        at += len(ids)


def test_any_range_of_tokens_is_readable():
    rng = np.random.default_rng(2)
    ids = (rng.integers(0, 2**32, 5_000, np.uint64) >> rng.integers(0, 33, 5_000, np.uint64)).astype(np.uint32)
    levels = token_files.encode_levels(ids)
    for a, b in [(0, 0), (0, 5_000), (5_000, 5_000), *np.sort(rng.integers(0, 5_001, (300, 2)), axis=1).tolist()]:
        assert (token_files.read_range(levels, a, b) == ids[a:b]).all()


@pytest.mark.parametrize("share", [2_000_000, 300])
def test_scores(docs, monkeypatch, share):
    monkeypatch.setattr(ppm, "WORD_SHARE", share)
    got = by_id(ppm.score_texts(docs, docs.filter("doc_id % 7 <> 2")))
    words = {i: [*(t or "").encode().lower().split(), b"\n"] for i, t, _ in rows()}
    c = Counter(w for i, ws in words.items() if i % 7 != 2 for w in ws)
    n, v = sum(c.values()), len(c)
    for i, ws in words.items():
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(c[w] > 0 for w in ws), n)
        assert math.isclose(r.base_score, sum(math.log10((c[w] + 1) / (n + v + 1)) for w in ws), rel_tol=1e-9)
        assert r.score < 0


def test_scores_are_those_of_the_whole_trie(docs, monkeypatch):
    training = docs.filter("doc_id % 7 <> 2")
    whole = by_id(ppm.score_texts(docs, training))
    monkeypatch.setattr(ppm, "TRIE_ENTRIES", 500)
    monkeypatch.setattr(ppm, "PART_ENTRIES", 3_000)
    for i, r in by_id(ppm.score_texts(docs, training)).items():
        assert r[:-1] == pytest.approx(whole[i][:-1]) and math.isclose(r.score, whole[i].score, rel_tol=1e-6)


@pytest.mark.parametrize("entries", [2_000_000, 2_000])
def test_predictions_of_a_context_sum_to_one(docs, entries):
    trie = ppm.Trie(ppm.most_frequent(ppm.gram_counts(docs), entries).toArrow())
    for context in (b"\n\n\n\n\n", b"n the", b"qqqqq", b" ansc"):
        codes = (int.from_bytes(context, "big") << 8) + np.arange(256)
        assert math.isclose((10 ** trie.log10(codes)).sum(), 1, rel_tol=1e-6)
        assert np.allclose(ppm.Scorer(trie).score(codes), trie.log10(codes), atol=1e-5)


def test_scorer_remembers_right_values(docs, monkeypatch):
    monkeypatch.setattr(ppm, "RECENT", 64)
    trie = ppm.Trie(ppm.gram_counts(docs).toArrow())
    scorer = ppm.Scorer(trie)
    codes, _ = ppm.laid_out([ppm.words_of((t or "").encode()) for _, t, _ in rows()[:20]])
    for part in np.array_split(codes, 50):
        assert np.allclose(scorer.score(part), trie.log10(part), atol=1e-5)


def test_repeated_passages_go(spark):
    import random

    from tests.llm.texts import prose

    rng = random.Random(9)
    shared = [prose(rng, "en", 80), prose(rng, "de", 80)]
    docs = [(i, prose(rng, "de", 100) + " " + (shared[i % 2] + " " if i < 12 else "") + prose(rng, "en", 100), None) for i in range(30)]
    docs += [(40, docs[20][1], None), (41, None, None), (42, "", None), (43, "ü" * 20_000, None), (44, docs[13][1] + " " + docs[13][1], None)]
    got = {r.doc_id: r for r in substrings.drop_repeated_passages(table(spark, docs)).collect()}
    assert len(got) == len(docs)
    for i, text, _ in docs:
        r, left, at = got[i], "", 0
        for a, b in (map(int, s.split(":")) for s in r.spans.split(",") if s):
            left, at = left + text[at:a], b
        assert r.text == left + (text or "")[at:] and r.removed_chars == len(text or "") - len(r.text)
        if 2 <= i < 12:
            assert len(shared[i % 2]) * 0.4 < r.removed_chars <= len(shared[i % 2]) + 2
        elif i < 40 or i == 41:
            assert r.removed_chars == 0
    assert got[40].text == "" and len(got[44].text) < 300


def test_repeats_in_texts_that_share_an_id(spark):
    import random

    from tests.llm.texts import prose

    rng = random.Random(2)
    shared, own = prose(rng, "de", 300), [prose(rng, "de", 50) for _ in range(3)]
    docs = [(1, shared, None), *[(2, f"{o} {shared}", None) for o in own], (2, f"{own[0]} {shared}", None), (2, "ü" * 3_000, None)]
    got = [r for r in substrings.drop_repeated_passages(table(spark, docs)).collect() if r.doc_id == 2]
    assert len(got) == 5
    for r in got:
        assert r.text == "ü" * 3_000 or (r.removed_chars > len(shared) * 0.8 and any(r.text.startswith(o[:-200]) for o in own))


def test_short_passages_go_whole(spark):
    import random

    from tests.llm.texts import prose

    rng = random.Random(5)
    shared = [prose(rng, "en", 51) for _ in range(300)]
    docs = [(i + 1000 * again, f"{prose(rng, 'de', 30)} {s} {prose(rng, 'de', 30)}", None) for again in (0, 1) for i, s in enumerate(shared)]
    got = {r.doc_id: r for r in substrings.drop_repeated_passages(table(spark, docs)).collect()}
    for i, text, _ in docs:
        assert got[i].text == text if i < 1000 else shared[i - 1000] not in got[i].text and len(shared[i - 1000]) <= got[i].removed_chars < len(shared[i - 1000]) + 40


def test_passages_without_spaces_go(spark):
    import random

    # Made-up strings of Chinese, Japanese and Thai characters.
    rng = random.Random(6)
    for low, high in ((0x4E00, 0x9FA5), (0x3041, 0x3096), (0x0E01, 0x0E2E)):
        text = lambda n: "".join(chr(rng.randint(low, high)) for _ in range(n))
        shared, own = text(100), text(300)
        docs = [(1, text(200) + shared + text(200), None), (2, text(90) + shared + text(90), None), (3, own, None), (4, own, None), (5, text(80) + own[:40] + text(80), None)]
        got = {r.doc_id: r for r in substrings.drop_repeated_passages(table(spark, docs)).collect()}
        assert 100 <= got[2].removed_chars <= 102 and shared not in got[2].text
        assert got[4].text == "" and [got[i].removed_chars for i in (1, 3, 5)] == [0, 0, 0]


def test_chunks_resist_insertions():
    rng = np.random.default_rng(3)
    text = b" ".join(bytes(rng.integers(97, 123, 5, np.uint8)) for _ in range(3_400))
    cut = lambda t: {t[a:b] for a, b in zip(*substrings.chunks(np.frombuffer(t, np.uint8)), strict=True)}
    assert len(cut(text) - cut(b"inserted" + text[:9_000] + b"!" + text[9_000:])) <= 4


def longest_repeats(docs, least):
    """Bytes of each text in runs of ``least`` words that stand in one earlier text, by comparing all runs."""
    seen, out = set(), {}
    for i, text, _ in docs:
        words = text.split(" ")
        out[i] = {j + k for j in range(len(words) - least + 1) if tuple(words[j:j + least]) in seen for k in range(least)}
        seen |= {tuple(words[j:j + least]) for j in range(len(words) - least + 1)}
    return out


def test_passages_equal_brute_force(spark):
    import random

    from tests.llm.texts import prose

    # Made-up documents put together from phrases of others: long ones go, short ones side by side stay.
    rng = random.Random(11)
    docs = [(i, prose(rng, "en", 150), None) for i in range(100)]
    pick = lambda n: (lambda w, a: w[a:a + n])(docs[rng.randrange(100)][1].split(" "), rng.randrange(151 - n))
    for i in range(100, 300):
        words = prose(rng, "de", 30).split(" ") + pick(19) + pick(19) + prose(rng, "de", 30).split(" ") + (pick(rng.randint(60, 100)) if i % 2 else []) + prose(rng, "de", 9).split(" ")
        docs.append((i, " ".join(words), None))
    want = longest_repeats(docs, 20)
    for r in substrings.drop_repeated_passages(table(spark, docs)).collect():
        text, gone = docs[r.doc_id][1], set()
        for a, b in (map(int, s.split(":")) for s in r.spans.split(",") if s):
            first = text[:a].count(" ") + (0 if a == 0 or text[a - 1] == " " else 1)
            gone |= set(range(first, first + len(text[a:b].split())))
        # An end is compared with one earlier text; by chance another may share a word more.
        assert gone <= want[r.doc_id] and len(want[r.doc_id] - gone) <= 1, (r.doc_id, r.spans)


@pytest.mark.parametrize("character", [" ", "\n", "7", "x"])
def test_very_long_runs_of_one_character(spark, character):
    texts = [character * 2_000_000, "a " + character * 1_200_000 + "b", character * 60_000 + "<|endoftext|>"]
    df = table(spark, [(i, t, "en") for i, t in enumerate(texts, 1)])
    ids = [reference_ids(t) for t in texts[2:]]
    assert [r.n_tokens for r in bpe.encode_and_decode(df.filter("doc_id = 3")).collect()] == [len(i) for i in ids]
    assert {r.n_personal for r in personal_data.personal_data(df).selectExpr("n_email + n_ip + n_card + n_phone as n_personal").collect()} == {0}
    packs = packing.pack_documents(df).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    assert {r.doc_id: r.n for r in packs}[3] == len(ids[0]) + 1 and len(packs) == 3
    stages = [exact_dedup.drop_exact_copies, simhash.drop_near_copies, personal_data.mask_personal_data, language.keep_identified, simhash.near_groups,
              exact_dedup.exact_groups, lambda d: language.identify(d, d), substrings.drop_repeated_passages, lambda d: ppm.score_texts(d, d)]
    for stage in stages:
        stage(df).write.format("noop").mode("overwrite").save()


@pytest.mark.parametrize("operator", [
    exact_dedup.exact_groups, exact_dedup.drop_exact_copies, simhash.near_groups, simhash.drop_near_copies, language.keep_identified,
    personal_data.personal_data, personal_data.mask_personal_data, bpe.encode_and_decode, packing.pack_documents,
    substrings.drop_repeated_passages, lambda d: ppm.score_texts(d, d), lambda d: language.identify(d, d)])
def test_empty_table_gives_empty_result(spark, operator):
    assert operator(table(spark, [])).count() == 0


def test_pipeline(spark):
    import corpus_pipeline

    df = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert df.count() > 100 and {"doc_id", "sequence_id", "offset"} <= set(df.columns)


def test_filters_keep_clean_documents(docs):
    ids = {i for i, _, _ in rows()}
    lettered = {i for i, t, _ in rows() if any(c.isalpha() for c in t or "")}
    left = language.keep_identified(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == lettered
    exact = exact_dedup.exact_groups(docs).filter("not kept").collect()
    assert {r.doc_id for r in exact_dedup.drop_exact_copies(docs).collect()} == ids - {r.doc_id for r in exact}
    near = simhash.near_groups(docs).filter("component_id = doc_id").collect()
    assert {r.doc_id for r in simhash.drop_near_copies(docs).collect()} == {r.doc_id for r in near}
