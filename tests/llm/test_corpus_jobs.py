"""Each operator against a brute-force version on small made-up rows, odd ones among them."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from bytefam.llm import byte_bpe, chat, exact_dedup, exact_substrings, neighbours, packing, passages, ppm, simhash, text_groups, toxicity
from bytefam.llm.text_groups import write_groups
from bytefam.session import run_folder

DOCS = "doc_id long, text string, row long, part string"
WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "té", "ru") for b in ("na", "se", "vo") for c in ("", "r", "st")]


def prose(seed, count):
    return " ".join(random.Random(seed).choices(WORDS, k=count))


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies, a shared passage, odd rows, and columns named like internal ones."""
    shared = prose("shared", 80)
    texts = [prose(i, 60 + i) for i in range(12)]
    texts += [texts[0], texts[0].upper().replace("É", "é"), texts[1], None, "", " \t\n", "a", "ÀÉ x", prose(20, 20_000)]
    texts += [f"{prose(30 + i, 40)} {shared} {prose(40 + i, 40)}" for i in range(3)]
    out = [(i, x, 5, "p") for i, x in enumerate(texts)]
    return [*out, out[2], (None, "no id here", 1, None), (3, "same id, other text", None, "q")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def lower(text):
    return (text or "").encode().lower()


def test_exact_copies_share_the_largest_id(spark, rows, docs):
    folder = run_folder(spark, "test")
    found = exact_dedup.exact_duplicates(docs, exact_dedup.DigestIndex(spark, f"{folder}/i"), f"{folder}/n").collect()
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[hashlib.sha256(lower(text)).hexdigest()].append(doc_id)
    expected = sorted((str(i), max((x for x in ids if x is not None), default=None), len(ids), digest) for digest, ids in groups.items() for i in ids)
    assert sorted((str(r.doc_id), r.keep_id, r.group_size, r.text_sha256) for r in found) == expected


def test_a_later_batch_keeps_only_new_texts(spark, docs):
    folder = run_folder(spark, "test")
    index = exact_dedup.DigestIndex(spark, f"{folder}/i", buckets=4)
    first = exact_dedup.keep_one_of_each(docs, index, f"{folder}/1").collect()
    assert len(first) == len({lower(r.text) for r in docs.collect()}) == len({lower(r.text) for r in first})
    more = docs.union(spark.createDataFrame([(99, "new", 0, "")], DOCS))
    again = exact_dedup.keep_one_of_each(more, exact_dedup.DigestIndex(spark, f"{folder}/i"), f"{folder}/2")
    assert [tuple(r) for r in again.collect()] == [(99, "new", 0, "")]


def test_indexes_at_similar_paths_are_apart(spark, docs):
    folder = run_folder(spark, "test")
    sizes = []
    for name in ("en-us", "en_us", "EN_US"):
        sizes.append(len(exact_dedup.keep_one_of_each(docs, exact_dedup.DigestIndex(spark, f"{folder}/{name}", buckets=2), f"{folder}/new-{len(sizes)}").collect()))
    assert sizes[0] > 0 and len(set(sizes)) == 1


@pytest.mark.parametrize("offset", [0, 4])
def test_neighbours_reach_brute_force_recall(spark, offset):
    """Also where all vectors lie on the same side of the origin."""
    random_rows = np.random.default_rng(1).standard_normal((1500, 16)).astype(np.float32) + np.float32(offset)
    table = [(i, x.tolist()) for i, x in enumerate(random_rows)]
    table += [(2000 + i, table[7][1]) for i in range(30)]
    # One huge component must not blur all other vectors.
    table.append((2050, [1e8, *table[8][1][1:]]))
    odd = [(3000, None), (3001, [0.0] * 16), (3002, [None] + [1.0] * 15), (3003, [float("nan")] * 16), (3004, [1.0])]
    found = neighbours.nearest_neighbours(spark.createDataFrame(table + odd, "vec_id long, embedding array<float>"), neighbours.F.col("vec_id") % 50 == 0).toPandas()
    ids, x = np.array([i for i, _ in table]), np.array([v for _, v in table])
    hits = 0
    queries = ids[ids % 50 == 0]
    for q in queries:
        apart = np.sqrt(((x - x[ids == q]) ** 2).sum(1))
        best = [i for i in np.lexsort((ids, apart)) if ids[i] != q][:10]
        own = found[found["query_id"] == q].sort_values("rank")
        hits += len(set(own["vec_id"]) & set(ids[best]))
        assert own["rank"].tolist() == list(range(1, 11)) and own["score"].is_monotonic_increasing
        assert np.allclose(own["score"], [apart[ids == i][0] for i in own["vec_id"]])
    assert set(found["query_id"]) == set(queries) and hits >= 0.9 * 10 * len(queries)


def test_few_vectors_find_all_others(spark):
    table = spark.createDataFrame([(i, [1.0 + i, 2.0]) for i in range(4)], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, neighbours.F.lit(True)).collect()
    assert Counter(r.query_id for r in found) == dict.fromkeys(range(4), 3)
    assert neighbours.nearest_neighbours(table.limit(0), neighbours.F.lit(True)).collect() == []


def test_packed_pieces_fill_windows_without_gaps(rows, docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.pack_documents(docs, ranks, window=64, keep_ids=True).collect()
    encoding = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    windows, ids = defaultdict(list), defaultdict(Counter)
    for p in pieces:
        windows[p.sequence_id].append((p.offset, p.length))
        ids[p.doc_id].update(p.ids)
        assert len(p.ids) == p.length and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
    for spans in windows.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 64
    expected = defaultdict(Counter)
    for doc_id, text, *_ in rows:
        expected[doc_id].update([*encoding.encode(text or "", add_special_tokens=False).ids, 0])
    assert ids == expected
    assert sum(p.length for p in pieces) > 0.97 * 64 * len(windows)


@pytest.mark.parametrize("sizes", [{}, {"COMMON": 1, "SENT_BYTES": 900, "BLOCK": 500, "PART_BYTES": 3000}])
def test_repeated_strings_go_from_later_documents(spark, rows, docs, monkeypatch, sizes):
    """With small sizes, texts cross blocks and parts, and nearly all shared strings count as common."""
    for module in (text_groups, exact_substrings):
        for name, size in sizes.items():
            monkeypatch.setattr(module, name, size, raising=False)
    unique = {r[0]: r for r in rows if r[0] is not None and len(r[1] or "") < 5000}
    small = spark.createDataFrame(list(unique.values()), DOCS)
    found = exact_substrings.remove_repeats(small, run_folder(spark, "test")).collect()
    seen, expected = {}, {}
    for doc_id in sorted(unique):
        data = (unique[doc_id][1] or "").encode()
        covered = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if seen.setdefault(data[i : i + 50], doc_id) < doc_id:
                covered[i : i + 50] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~covered])
        runs = int((np.diff(np.append(0, covered.astype(int))) == 1).sum())
        expected[doc_id] = (len(data), int(covered.sum()), runs, hashlib.sha256(kept).hexdigest())
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == expected


def brute_force_score(text, trained):
    """Partial matching for one text, straight from the counts of what followed each context."""
    line, score = b"\xfe" * ppm.ORDER + lower(text) + b"\xff", 0.0
    for i in range(ppm.ORDER, len(line)):
        ruled = set()
        for length in range(ppm.ORDER, -1, -1):
            after = {s: c for s, c in trained[line[i - length : i]].items() if s not in ruled}
            if not after:
                continue
            # Counts of the shorter context, whatever the longer one has ruled out left aside.
            total = 2 * sum(after.values())
            if line[i] in after:
                score += np.log10((2 * after[line[i]] - 1) / total)
                break
            score += np.log10(len(after) / total)
            ruled |= set(after)
        else:
            score -= np.log10(ppm.SYMBOLS - len(ruled))
    return score


def test_language_scores_equal_a_plain_trie(spark, rows, docs):
    short = [r for r in rows if len(r[1] or "") < 5000]
    learn = lambda doc_id: doc_id is not None and doc_id % 3 != 1
    table = spark.createDataFrame([(i, x, learn(i)) for i, x, *_ in short], "doc_id long, text string, learn boolean")
    found = ppm.score_texts(table, run_folder(spark, "test")).collect()
    trained, words, ends = defaultdict(Counter), Counter(), 0
    for doc_id, text, *_ in short:
        if learn(doc_id):
            line = b"\xfe" * ppm.ORDER + lower(text) + b"\xff"
            for i in range(ppm.ORDER, len(line)):
                for length in range(ppm.ORDER + 1):
                    trained[line[i - length : i]][line[i]] += 1
            words.update(lower(text).split())
            ends += 1
    total, kinds = sum(words.values()) + ends, len(words) + 1
    expected = []
    for doc_id, text, *_ in short:
        counts = [*(words[w] for w in lower(text).split()), ends]
        base = sum(np.log10((c + 1) / (total + kinds + 1)) for c in counts)
        expected.append((str(doc_id), len(counts), sum(c > 0 for c in counts), total, base, brute_force_score(text, trained)))
    got = sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in found)
    for a, b in zip(got, sorted(expected), strict=True):
        assert a[:4] == b[:4] and a[4:] == pytest.approx(b[4:], abs=1e-3)


def test_nothing_learnt_and_nothing_to_score(spark):
    table = spark.createDataFrame([(1, "ab", False)], "doc_id long, text string, learn boolean")
    (row,) = ppm.score_texts(table, run_folder(spark, "test")).collect()
    assert row.n_known == 0 and row.score == pytest.approx(-3 * np.log10(ppm.SYMBOLS))
    assert ppm.score_texts(table.limit(0), run_folder(spark, "test")).collect() == []


def test_fingerprint_groups_equal_all_pairs(rows, docs):
    from xxhash import xxh64_intdigest

    def fingerprint(text):
        words = lower(text).split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    known = [(i, fingerprint(x)) for i, x, *_ in rows if i is not None]
    group = {f: i for i, f in reversed(sorted(known))}
    for _ in known:
        group = {f: min(group[g] for g in group if (f ^ g).bit_count() <= 2) for f in group}
    found = simhash.near_duplicate_groups(docs).where("doc_id IS NOT NULL").collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in found) == sorted((i, f"{f:016x}", group[f]) for i, f in known)


@pytest.mark.parametrize(("tile", "guests"), [(4096, 16), (8, 1), (5, 3)])
def test_fingerprint_links_connect_the_same_in_small_tiles(spark, monkeypatch, tile, guests):
    """Crowded cells are cut into many tiles and shares, and every link still counts."""
    monkeypatch.setattr(simhash, "GUEST_TILES", guests)
    draw = random.Random(3)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        start = draw.getrandbits(64)
        prints |= {start ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for _ in range(12)} | {start}
    # Far apart from each other, with the same counts in all quarters.
    prints |= {sum(0x00FF << (16 * q + draw.randrange(9)) for q in range(4)) for _ in range(60)}
    known = sorted(prints)
    signed = [(i, x - (1 << 64) if x >> 63 else x) for i, x in enumerate(known)]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "node long, fingerprint long"), tile=tile).collect()

    def classes(pairs):
        group = list(range(len(known)))
        for a, b in pairs:
            group = [group[a] if g == group[b] else g for g in group]
        return {frozenset(i for i, g in enumerate(group) if g == name) for name in group}

    near = [(a, b) for b in range(len(known)) for a in range(b) if (known[a] ^ known[b]).bit_count() <= 2]
    assert all((known[r.a] ^ known[r.b]).bit_count() <= 2 for r in links)
    assert classes((r.a, r.b) for r in links) == classes(near)


def test_one_row_of_each_near_group_stays(spark, docs):
    kept = simhash.keep_one_of_each(docs, run_folder(spark, "test"))
    assert kept.columns == docs.columns
    prints = [r.fingerprint for r in simhash.document_fingerprints(kept).collect()]
    assert len(prints) == len(set(prints)) == simhash.near_duplicate_groups(docs.withColumn("doc_id", simhash.F.monotonically_increasing_id())).select("component_id").distinct().count()


def test_held_out_toxic_texts_are_found(spark):
    # Made up: a few invented slurs stand for toxic words.
    texts = [(i, f"{prose(i, 30)} {'blargh you zonk' if i % 5 == 0 else ''} {prose(-i, 10)}") for i in range(1500)]
    table = spark.createDataFrame([*texts, (9000, None), (9001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 1000, 2)] + [(1, None)], "doc_id long, toxic int")
    model = toxicity.train(table.where("doc_id < 1000"), labels)
    found = {r.doc_id: r.predicted for r in toxicity.score_documents(table, model).collect()}
    assert len(found) == 1502 and found[9000] == found[9001] == 0
    assert np.mean([found[i] == (i % 5 == 0) for i in range(1000, 1500)]) > 0.98
    assert toxicity.train(table, labels.where("toxic = 0")) is None
    # Half of these labels say toxic, but the texts don't differ: nothing may be rejected for that.
    assert toxicity.train(table.where("doc_id % 5 > 0"), spark.range(1, 200).selectExpr("id AS doc_id", "int(id % 2) AS toxic")) is None


def test_classifiers_reach_the_least_corrected_risk():
    """The risk, written out plainly, is lower at the fitted weights than at others around them."""
    draw, prior = np.random.default_rng(5), 0.3
    toxic = np.arange(900) < 300
    # Features 0 to 2 mark toxic texts; 30 % of the unlabelled texts are toxic as well.
    speaks = toxic | (draw.random(900) < 0.3)
    texts = [np.flatnonzero(draw.random(12) < np.where(np.arange(12) < 3, 0.7 if x else 0.1, 0.4)) for x in speaks]
    names, weights, bias = toxicity.fit_classifier(texts, toxic, prior, steps=3000)
    x = np.array([np.isin(names, t) for t in texts], float)

    def risk(weights, bias):
        f = x @ weights + bias
        loss = lambda z: np.log1p(np.exp(-z)).mean()
        return prior * loss(f[toxic]) + max(0, loss(-f[~toxic]) - prior * loss(-f[toxic])) + 5e-5 * weights @ weights

    least = risk(weights, bias)
    assert names.tolist() == [0, 1, 2] and least < risk(0 * weights, np.log(prior / (1 - prior))) - 0.01
    for _ in range(200):
        step = draw.normal(0, 0.3, 4)
        assert risk(weights + step[:3], bias + step[3]) > least - 1e-4


def test_only_rows_found_toxic_go(spark, docs):
    hashed = toxicity.text_features(np.frombuffer(b"kana", np.uint8), np.array([0, 4]))[1]
    model = toxicity.ToxicityModel(np.sort(hashed), np.full(len(hashed), 5.0), -3.0)
    kept = toxicity.keep_civil(docs, model)
    assert kept.schema == docs.schema
    civil = [r for r in docs.collect() if "kana" not in (r.text or "").lower().split()]
    assert 0 < len(civil) < docs.count() and sorted(map(str, kept.collect())) == sorted(map(str, civil))
    assert toxicity.keep_civil(docs, None).count() == docs.count()


def test_byte_pairs_equal_the_public_encoder(spark, rows):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    public, expected = packing.load_encoding(ranks), []
    texts = [*((i, x) for i, x, *_ in rows), (500, "We'll  see:\t12345 naïve café's\r\n\n  中文 и ещё \u00a0\u2003x ٣٤ 🙂👍🏽 don'T"), (501, " " * 9 + "\n \n"), (502, "<|endoftext|>")]
    for doc_id, text in texts:
        ids = public.encode_ordinary(text or "")
        expected.append((str(doc_id), len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    found = byte_bpe.round_trip_digests(spark.createDataFrame(texts, "doc_id long, text string"), ranks).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in found) == sorted(expected)


def test_any_span_of_an_encoded_text_is_decoded(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = ["", "It's 12 o'clock, naïve reader: don't  wait!", "short"]
    encoded = byte_bpe.encode_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), ranks).cache()
    for start, end in ((0, None), (3, 21), (19, None), (7, 7), (9, 4), (60, 70)):
        found = {r.doc_id: bytes(r.decoded) for r in byte_bpe.decode_documents(encoded, ranks, start, end).collect()}
        assert found == {i: text.encode()[start:end] for i, text in enumerate(texts)}


def test_shared_passage_is_cut_from_later_documents(spark, rows, docs):
    texts = write_groups(docs.where("doc_id >= 21"), run_folder(spark, "test"))
    found = passages.find_passages(texts)
    assert sorted({r.doc_id for r in found.collect()}) == [22, 23]
    cut = {r.doc_id: r.text for r in passages.cut_passages(texts, found).collect()}
    shared = prose("shared", 80)
    assert shared in cut[21] and all(len(cut[i].split()) in range(76, 85) for i in (22, 23))


def repeated(spark, *texts):
    """Which words of each text are repeated from a text before it."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = defaultdict(set)
    for r in passages.find_passages(write_groups(docs, run_folder(spark, "test"))).collect():
        spans[r.doc_id] |= set(range(r.first_word, r.last_word))
    return spans


def test_passages_far_apart_in_the_same_two_texts_are_all_found(spark):
    a, b = prose("a", 3000), prose("b", 2000)
    for own in (60, 1000):
        found = repeated(spark, f"{a} {prose('x', own)} {b}", f"{a} {prose('y', own)} {b}")[1]
        assert len(found & set(range(3000))) >= 2990 and len(found & set(range(3000 + own, 5000 + own))) >= 1990
        assert len(found) <= 5010


def test_passages_around_other_words_are_found_without_them(spark):
    head, foot = prose("head", 60), prose("foot", 60)
    found = repeated(spark, f"{head} {prose('x', 40)} {foot}", f"{head} {prose('y', 40)} {foot}")[1]
    assert found >= {*range(60), *range(100, 160)} and len(found) <= 126


def test_passages_with_changed_words_are_found(spark):
    texts, changed = [], {}
    for share, least in ((0.05, 20), (0.1, 20), (0.15, 19), (0.2, 16)):
        for k in range(20):
            passage, pick = [f"{share}-{k}-{i}" for i in range(60)], random.Random(k)
            copy = list(passage)
            for i in pick.sample(range(60), round(share * 60)):
                copy[i] = f"new-{i}"
            changed[len(texts) + 1] = share, least
            texts += [" ".join(passage), " ".join(copy)]
    found = repeated(spark, *texts)
    counts = Counter(changed[i][0] for i in found)
    assert all(counts[share] >= least for share, least in changed.values()), counts


def test_a_passage_is_found_though_smaller_documents_hold_its_halves(spark):
    passage = prose("whole", 80).split()
    texts = [f"{prose('a', 30)} {' '.join(passage[:45])}", f"{' '.join(passage[45:])} {prose('b', 30)}", " ".join(passage), f"{prose('c', 30)} {' '.join(passage)} {prose('d', 30)}"]
    assert repeated(spark, *texts)[3] >= set(range(30, 110))


def test_a_changed_copy_is_found_though_smaller_documents_hold_its_phrases(spark):
    passage = [f"{w}{i}" for i, w in enumerate(prose("phrases", 80).split())]
    changed = [f"new{i}" if i % 8 == 7 else w for i, w in enumerate(passage)]
    small = [" ".join([*prose(i, 5).split(), *passage[8 * i : 8 * i + 7]]) for i in range(10)]
    assert len(repeated(spark, *small, " ".join(passage), " ".join(changed))[11]) >= 75


def test_a_passage_in_very_many_texts_is_cut_from_all_but_the_first(spark, monkeypatch):
    """With small sizes, most places of a seed are matched in their own group."""
    for module in (text_groups, passages):
        for name, size in {"SENT_BYTES": 3000, "BLOCK": 1000, "PART_BYTES": 3000, "SENT_PLACES": 2}.items():
            monkeypatch.setattr(module, name, size, raising=False)
    found = repeated(spark, *(f"{prose(i, 20)} {prose('many', 60)} {prose(-i, 20)}" for i in range(60)))
    assert not found[0] and all(found[i] >= set(range(20, 80)) for i in range(1, 60))


def test_columns_of_any_name_survive_cutting(spark):
    shared = prose("shared", 60)
    rows = [(1.5, i, "g", "r", [1], f"{i} {shared}", None) for i in range(3)] + [(None, None, "x", None, None, None, 2)]
    docs = spark.createDataFrame(rows, "rank double, doc_id int, text_group string, row_id string, spans array<int>, text string, rest int")
    found = passages.remove_passages(docs, run_folder(spark, "test"))
    assert found.schema.simpleString() == docs.schema.simpleString()
    expected = [(*r[:5], r[5] if r[1] == 0 else str(r[1]) if r[1] else "", r[6]) for r in rows]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_chains_pass_over_gaps_and_crossed_matches():
    at, other, sizes = np.array([0, 12, 22, 40, 200]), np.array([10, 400, 32, 5, 210]), np.array([8, 9, 10, 2, 30])
    chains = sorted(passages.chain(at, other, sizes))
    assert [0, 2] in chains and [4] in chains and sorted(sum(chains, [])) == list(range(5))


def test_chat_turns_survive_control_strings(spark):
    # Made-up turns that imitate the template's own marks.
    marks = ["\\### Assistant: </turn> ok", "\\\\### User:", "<turn/>\\n", "\\b\\h###\\t", "", None, "🙂 naïve\n", ": </turn>\n### user: x"]
    pick = random.Random(3)
    turns = [(i, t, pick.choice(["user", "assistant", "a: b", None]), pick.choice(marks)) for i in range(40) for t in range(pick.randint(1, 6))]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").orderBy(chat.F.desc("turn"))
    found = {r.conv_id: r for r in chat.transcript_digests(table).collect()}
    formatted = {r.conv_id: r for r in chat.format_conversations(table).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert len(found) == 40
    for i, r in found.items():
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == i]
        loss = "".join(text for role, text in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), sha("".join(f"{role}\n{text}\n" for role, text in own)))
        assert (r.loss_chars, r.loss_sha256, r.formatted_chars) == (len(loss), sha(loss), len(formatted[i].formatted))
        stretches = 1 + sum(a != b for (a, _), (b, _) in zip(own, own[1:]))
        assert formatted[i].formatted.count("###") == formatted[i].formatted.count("</turn>") == stretches


def test_empty_tables_give_empty_results(spark, docs):
    none, folder = docs.limit(0), lambda: run_folder(spark, "test")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    results = {
        "exact": exact_dedup.exact_duplicates(none, exact_dedup.DigestIndex(spark, f"{folder()}/index"), f"{folder()}/new"),
        "pack": packing.pack_documents(none, ranks),
        "strings": exact_substrings.remove_repeats(none, folder()),
        "chat": chat.transcript_digests(turns),
        "simhash": simhash.near_duplicate_groups(none),
        "toxic": toxicity.score_documents(none, None),
        "bpe": byte_bpe.round_trip_digests(none, ranks),
        "passages": passages.find_passages(write_groups(none, folder())),
        "cut": passages.remove_passages(none, folder()),
    }
    assert {name: found.count() for name, found in results.items()} == dict.fromkeys(results, 0)
