"""Training-data operators against brute force, round trips and odd rows. All texts are made up for the tests."""

import hashlib
import itertools
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from segmenta.llm import (contamination, lines, packing, pages, passages, quality, queries, secrets, similar,
                          simple8b, toxicity)
from segmenta.llm.text import shingle_sets, utf8
from segmenta.llm.tokens import PieceEncoder, tokenizer_path

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, score string, spans string"


def prose(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(n))


def documents(spark, texts):
    """Rows with the texts in order, and columns whose names clash with results."""
    return spark.createDataFrame([(i, t, None, None, None, "x", None) for i, t in enumerate(texts)], DOCUMENT)


@pytest.fixture(scope="module")
def texts():
    base, passage = prose(1, 300), prose(2, 60)
    near = base.split()
    near[10], near[200] = "other", "words"
    return [base, base, " ".join(near), None, "", "  \n ", "one two", "one two", prose(3, 90) + " " + passage,
            passage + "\n" + prose(4, 90), prose(5, 30000), "x" * 50000]


def test_simple8b_round_trip():
    r = np.random.RandomState(0)
    for ids in (np.zeros(0), np.zeros(5000), r.randint(0, 50257, 70000), np.full(3000, 32767), np.array([2**32 - 1, 0, 1])):
        ids = ids.astype(np.uint32)
        assert (simple8b.decode(*simple8b.encode(ids), len(ids)) == ids).all()


def test_narrow_ids_share_a_word():
    for bits, ids_per_word in ((1, 60), (2, 30), (3, 20), (4, 15), (5, 12), (6, 10), (7, 8), (8, 7), (10, 6), (12, 5), (14, 4)):
        words, *_ = simple8b.encode(np.full(60 * 17, (1 << bits) - 1, np.uint32))
        assert len(words) == -(-60 * 17 // ids_per_word)


def test_added_tokens_in_texts_have_their_own_ids():
    texts = ["<|endoftext|>", "a<|endoftext|><|endoftext|> b", "", "x <|endof", "text|> y", "<|<|endoftext|>|> é<|endoftext|>é", "<|endoftext"]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    ids, firsts = PieceEncoder(tokenizer_path()).encode(*utf8(pa.array(texts)))
    assert [ids[a:b - 1].tolist() for a, b in zip(firsts, firsts[1:])] == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_token_files_and_packing_hold_every_id(spark, texts, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    texts = [*texts, "one <|endoftext|> two<|endoftext|>three"]
    ids = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for t in texts]
    docs = documents(spark, texts)
    simple8b.write_tokens(docs, str(tmp_path / "tokens"))
    rows = simple8b.read_tokens(spark, str(tmp_path / "tokens")).orderBy("doc_id").collect()
    starts = [0, *itertools.accumulate(map(len, ids))][:-1]
    assert [tuple(r) for r in rows] == [(i, s, len(x), zlib.crc32(x.tobytes())) for i, (s, x) in enumerate(zip(starts, ids))]
    sequences = {}
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    digests = {(p.doc_id, p.piece): p.ids_crc32 for p in queries.packed_sequences(spark, str(tmp_path)).collect()}
    for p in packing.packed_documents(docs).collect():
        assert p.ids == ids[p.doc_id][p.start:p.start + p.length].tolist()
        assert digests[p.doc_id, p.piece] == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert sum(n for s in sequences.values() for _, n in s) == sum(map(len, ids))
    for pieces in sequences.values():
        ends = [0, *itertools.accumulate(n for _, n in sorted(pieces))]
        assert [at for at, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= packing.SEQUENCE_TOKENS


def test_sequences_are_nearly_all_full(spark):
    docs = documents(spark, [prose(k, 5 + k * k % 700) for k in range(1500)])
    rows = packing.packed_documents(docs.repartition(3), size=512).select("sequence_id", "length").collect()
    assert len({r.sequence_id for r in rows}) <= 1.01 * sum(r.length for r in rows) / 512 + 1


def test_fillings_replace_the_shortest_piece_by_a_tighter_pair():
    # 6 + 3 leaves one free; 2 + 2 in place of 3 leaves none.
    assert packing.plan_fillings({6: 1, 3: 1, 2: 2}, 10) == [((6, 2, 2), 1), ((3,), 1)]


def test_similar_documents_match_all_pairs(spark, texts):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()

    sets = [shingles(t) for t in texts]
    label = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            label = [min(label[a], label[b]) if x in (label[a], label[b]) else x for x in label]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.link_components(documents(spark, texts)).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_versions_of_one_text_are_not_compared_in_all_pairs(spark, monkeypatch):
    # Up to seven changed places: with about three, two versions stop linking.
    r, base = random.Random(7), prose(900, 140).split()
    texts = []
    for k in range(300):
        words = list(base)
        for _ in range(k % 8):
            at = r.randrange(len(words))
            words[at:at + 1] = r.choice([[f"new{r.random()}"], [], [words[at], f"more{r.random()}"]])
        texts.append(" ".join(words))
    sets = shingle_sets(*utf8(pa.array(texts)))
    label = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if label[a] != label[b] and similar.links(sets[a], sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    counts, group_pairs = [], similar._group_pairs

    def counted(*args):
        pairs = group_pairs(*args)
        counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(similar, "_group_pairs", counted)
    got = {r.doc_id: r.component_id for r in similar.link_components(documents(spark, texts)).collect()}
    assert got == dict(enumerate(label)) and len(set(label)) > 50
    monkeypatch.setattr(similar, "FAMILY_GROUPS", 1 << 30)
    assert similar.link_components(documents(spark, texts)).count() == len(texts)
    assert 4 * counts[0] < counts[1]


def test_tokens_of_single_versions_are_not_counted():
    # Made-up versions of one text: each has three words of its own, too many to link with the others.
    base = prose(901, 100).split()
    texts = [" ".join(f"own{k}x{at}" if at % 33 == 16 else w for at, w in enumerate(base)) for k in range(400)]
    batch = pa.record_batch({"family": pa.array([7] * 300 + [8] * 100, pa.int64()), "text": texts})
    found = pa.Table.from_batches(similar._mostly_shared(iter([batch]))).to_pylist()
    shared = set.intersection(*[set(x.view(np.int64).tolist()) for x in shingle_sets(*utf8(pa.array(texts)))])
    assert sorted((r["family"], r["token"], r["n"]) for r in found) == sorted(
        (family, token, n) for family, n in ((7, 300), (8, 100)) for token in shared)


def test_texts_are_shuffled_once_for_grouping(spark, texts):
    docs = documents(spark, texts)
    frequent, shared, crowded = similar._frequencies(docs)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")   # as if many buckets were counted
    try:
        plan = similar._grouped(docs, frequent, shared, crowded)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 1


def test_document_after_a_full_group_links_to_other_roots(spark):
    smallest = lambda texts: np.array([x[0] for x in shingle_sets(*utf8(pa.array(texts)))])
    # Six words whose two shingles have small hashes bring all documents into one bucket.
    starts = [prose(k, 5) for k in range(20000)]
    start = starts[int(smallest(starts).argmin())].split()
    words = prose(1, 20000).split()
    start.append(words[int(smallest([" ".join([*start[1:], w]) for w in words]).argmin())])
    other = lambda seed: " ".join([*start, *prose(seed, 100).split()])
    copy = other(200).split()
    bridge = copy[:-12] + prose(300, 12).split()
    end = bridge[:40] + prose(301, 8).split() + bridge[48:]
    texts = [other(100), " ".join(copy), *[other(101 + k) for k in range(7)], *[" ".join(copy)] * 255,
             " ".join(bridge), " ".join(end)]
    assert len({similar._bucket_key(s) for s in shingle_sets(*utf8(pa.array(texts)))}) == 1
    got = {r.doc_id: r.component_id for r in similar.link_components(documents(spark, texts)).collect()}
    assert got == {k: k if k == 0 or 2 <= k < 9 else 1 for k in range(len(texts))}


def test_repeated_passage_is_found_in_both_documents(spark, texts):
    found = {(r.doc_id, r.other_id) for r in passages.repeated_passages(documents(spark, texts)).collect()}
    assert {(8, 9), (9, 8), (0, 1), (1, 0), (2, 0)} <= found
    assert not {d for d, _ in found} & {3, 4, 5, 6, 7, 10, 11}


@pytest.mark.parametrize("words", [50, 60, 80])
def test_every_passage_with_an_edited_word_is_found(spark, words):
    texts = []
    for k in range(100):
        passage = prose(1000 + k, words).split()
        at = k % (words - 2) + 1
        edited = passage[:at] + [["changed"], [], ["added", passage[at]]][k % 3] + passage[at + 1:]
        texts += [" ".join([prose(2 * k, 30), *passage, prose(2 * k + 1, 30)]),
                  " ".join([prose(5000 + k, 20), *edited, "end", prose(6000 + k, 40)])]
    # A word less leaves 49 of 50 words: those passages reach the length with a word of their surroundings.
    found = {(r.doc_id, r.other_id) for r in passages.repeated_passages(documents(spark, texts)).collect()}
    assert found >= {pair for k in range(100) for pair in ((2 * k, 2 * k + 1), (2 * k + 1, 2 * k))}


def test_passages_are_found_though_the_first_document_has_only_a_part(spark):
    texts, pairs = [], set()
    for k in range(60):
        passage = prose(1000 + k, 50).split()
        near = [*passage[:44], "changed", *passage[45:]]
        n = len(texts)
        for j, part in enumerate((passage[:40], passage, passage, near)):
            texts.append(" ".join([prose(10 * k + j, 30), *part, prose(7000 + 10 * k + j, 30)]))
        pairs |= {(n + 1, n + 2), (n + 2, n + 1), (n + 3, n + 1)}
    found = {(r.doc_id, r.other_id) for r in passages.repeated_passages(documents(spark, texts)).collect()}
    assert found >= pairs and not {k % 4 for pair in found for k in pair} & {0}


def test_benchmark_passage_with_edits_is_found(spark):
    item = prose(7, 40)
    edited = item.replace(item[60:62], "zz", 1).upper()
    docs = documents(spark, [prose(8, 50) + " " + edited + "! " + prose(9, 50), prose(10, 200), None])
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, "short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.find_passages(docs, benchmark).collect()} == {(0, 5)}
    assert [r.doc_id for r in contamination.drop_contaminated(docs, benchmark).orderBy("doc_id").collect()] == [1, 2]


def test_short_benchmark_passages_are_found_word_for_word(spark):
    docs = documents(spark, ["He said: forty-two, of course.", "forty twofold", "so forty two", "Yes", "yesterday", None, prose(1, 9)])
    benchmark = spark.createDataFrame([(1, "Forty two"), (2, "yes!"), (3, "  "), (4, prose(2, 40))], "item_id long, text string")
    assert {tuple(r) for r in contamination.find_passages(docs, benchmark).collect()} == {(0, 1, 0), (2, 1, 0), (3, 2, 0)}
    assert [r.doc_id for r in contamination.drop_contaminated(docs, benchmark).orderBy("doc_id").collect()] == [1, 4, 5, 6]


def edits_inside(item, text):
    """Fewest edits that turn `item` into any part of `text`."""
    cost = [0] * (len(text) + 1)
    for j, c in enumerate(item, 1):
        last, cost = cost, [j]
        for k, d in enumerate(text, 1):
            cost.append(min(last[k - 1] + (c != d), last[k] + 1, cost[k - 1] + 1))
    return min(cost)


def test_benchmark_passages_with_edits_like_brute_force(spark):
    r = random.Random(9)
    items = [prose(300 + k, 12) for k in range(12)]
    texts = []
    for k in range(60):
        part = list(items[k % 12])
        for _ in range(r.randint(0, 9)):
            at = r.randrange(len(part))
            part[at:at + 1] = r.choice([[], ["z"], [part[at], "y"]])
        texts.append(f"{prose(400 + k, 10)} {''.join(part)} {prose(500 + k, 10)}")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in contamination.find_passages(documents(spark, texts), benchmark).collect()}
    expected = {(d, i): e for d, text in enumerate(texts) for i, item in enumerate(items)
                if (e := edits_inside(item, text)) <= min(int(len(item) * contamination.EDIT_SHARE), (len(item) - contamination.Q) // contamination.Q)}
    assert 20 < len(expected) < 60 and found == expected


def test_weak_candidates_count_only_beside_an_identifier():
    # Made-up credentials.
    key, secret = "AKIA" + "A1B2C3D4E5F6G7H8", "aB3" * 13 + "x"
    kinds = lambda text: [secrets.KINDS[s.kind] for s in secrets.find(text)[1]]
    assert kinds(f"id {key} with {secret} at https://store.example/x") == ["access", "linked", "endpoint"]
    assert kinds(f"{secret} at https://store.example/x") == []
    assert kinds(f"{key} {'w ' * 400}{secret}") == ["access"]
    assert kinds("secret: token: abcdefghij") == []
    assert secrets.redact(f"a {key} b") == "a [access] b" and secrets.redact(None) is None


def test_line_rules_drop_documents_of_common_lines(spark):
    common = "\n".join(prose(100 + k, 12) for k in range(6))
    rows = documents(spark, [common + "\n" + prose(k, 10) for k in range(30)] + [prose(50, 80), "a b c " * 30, None])
    got = {r.doc_id: r for r in lines.judge(lines.without_common_lines(rows)).collect()}
    assert not any(got[k].kept for k in range(30)) and got[30].kept
    assert (got[31].n_repeat_words, got[31].base_failed, got[32].n_words) == (90, True, 0)


def test_a_repeated_row_is_judged_like_a_single_one(spark):
    once = documents(spark, [prose(k, 60) for k in range(15)])
    again = once.unionByName(once.where("doc_id = 3").crossJoin(spark.range(11)).drop("id"))
    verdicts = lambda rows: {tuple(r) for r in lines.judge(lines.without_common_lines(rows)).collect()}
    assert verdicts(again) == verdicts(once) and all(v[-1] for v in verdicts(once))


def brute_force_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    visible = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(visible) - len(set(visible)),
            len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_line_rules_count_like_brute_force(spark, tmp_path):
    r = random.Random(4)
    draw = lambda n: "".join(r.choice(["a", "b", "cé", "#", "x|y"]) + r.choice([" ", " ", "\n", "\t ", "\u00a0", "\n\n"]) for _ in range(n))
    texts = [draw(r.choice([0, 3, 40, 200])) for _ in range(60)] + [None, "", "\n \n", "a a a a"]
    documents(spark, texts).withColumn("common", F.lit(1)).withColumn("clean_text", F.lit("x")).write.parquet(str(tmp_path / "documents.parquet"))
    got = {row[0]: tuple(row)[1:7] for row in queries.line_rules(spark, str(tmp_path)).collect()}
    assert got == {k: brute_force_counts(t) for k, t in enumerate(texts)}


def test_secrets_of_a_query_like_brute_force(spark, tmp_path):
    # Made-up credentials.
    r = random.Random(5)
    parts = ["password: hunter22x", "TOKEN=abc", 'api_key": "A1b2C3d4E5"', "AKIA" + "Z" * 12, "AKIAshort", "0f" * 16, "ab12" * 7, "é", "secret =x/y+z_.=-9"]
    texts = [" ".join(r.choice([*parts, "word"]) for _ in range(r.choice([1, 5, 60]))) for _ in range(50)] + [None, ""]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    got = {row.doc_id: (row.n_assign, row.n_access, row.n_hex, row.base_sha256) for row in queries.secret_spans(spark, str(tmp_path)).collect()}
    for k, text in enumerate(texts):
        text, found = text or "", []
        assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        found += [(m.start(), 0, m.end(), "assign") for m in re.finditer(assign, text) if len(m[2]) >= 8]
        found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        digest = hashlib.sha256(",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found)).encode()).hexdigest()
        assert got[k] == (*(sum(x[3] == kind for x in found) for kind in ("assign", "access", "hex")), digest), text


def test_common_lines_are_taken_out_of_the_texts(spark):
    menu = "Home | News  |\tContact"
    texts = [f"{menu.upper() if k % 2 else menu}\n{prose(k, 9)}\n\n {prose(k + 50, 9)}\n{menu}" for k in range(12)]
    rows = lines.without_common_lines(documents(spark, [*texts, "one\n\ntwo", None, ""])).orderBy("doc_id").collect()
    assert [r.clean_text for r in rows] == [f"{prose(k, 9)}\n\n {prose(k + 50, 9)}" for k in range(12)] + ["one\n\ntwo", None, ""]
    assert [r.text for r in rows[:12]] == texts


def test_main_text_of_pages():
    page = ("<html><head><title>t</title></head><body><nav><a href=x>Home</a></nav><div class='ad'>Buy now</div>"
            "<article><h1>Head</h1><p>One &amp; <b>t</b>wo.<p>Of.</p><div class=comments><p>Nice post</p></div></article>"
            "<footer>&copy; me</footer>")
    assert pages.main_text(page) == "Head One & two. Of."
    assert pages.main_text(None) == pages.main_text("") == ""


@pytest.mark.parametrize("after", ["", "<nav><a href=x>Home</a></nav>", "<ul><li><a href=x>Home</a><li><a href=y>News</a></ul>"])
@pytest.mark.parametrize("words", [2, 12, 80])
def test_main_text_keeps_an_articles_last_and_only_paragraph(after, words):
    one, two = prose(1, words), prose(2, words)
    link = "<p><a href=z>More of this</a></p>"
    assert pages.main_text(f"<article><p>{one}</p></article>{after}") == one
    assert pages.main_text(f"<article><p>{one}</p><p>{two}</p></article>{after}") == f"{one} {two}"
    assert pages.main_text(f"<article><p>{one}</p>{link}<p>{two}</p></article>{after}") == f"{one} More of this {two}"


@pytest.mark.parametrize("start", ["<div class='has-sidebar'>", "<div class='page menu-open'>", "<html><head><title>t</title><body>",
                                   "<html><head><meta charset=utf-8><title>t</title>"])
def test_an_article_is_found_whatever_stands_around_it(start):
    one, two = prose(1, 40), prose(2, 40)
    assert pages.main_text(f"{start}<article><p>{one}<p>{two}</article></div>") == f"{one} {two}"


def test_marked_paragraphs_items_and_spans_are_left_out():
    one, two = prose(1, 40), prose(2, 40)
    page = (f"<article><p>{one} <span class='ad'>Buy <span>this</span> now</span></p><p class='advert'>Cheap things<p>{two}"
            f"<ul><li class='comment'>So true<ul><li>Yes</li></ul> indeed<li>Item</ul>"
            f"<article class='comment'><p>{prose(3, 50)}</p></article></article>")
    assert pages.main_text(page) == f"{one} {two} Item"


def test_main_text_of_pages_without_an_article_element():
    one, two = prose(1, 60), prose(2, 60)
    menu = "<ul><li><a href=x>Home</a><li><a href=y>News</a></ul>"
    assert pages.main_text(f"<p>{one}</p>") == one
    assert pages.main_text(f"{menu}<p>{one}</p><p>{two}</p>{menu}") == f"{one} {two}"


@pytest.mark.parametrize("module, label", [(toxicity, "toxic"), (quality, "quality")])
def test_classifiers_learn_and_score_odd_rows(spark, module, label):
    marked = [prose(k, 40) + (" vile wretch vile wretch" if k % 2 else "") for k in range(300)]
    docs = documents(spark, [*marked, None, ""])
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)], f"doc_id long, {label} long")
    score = {r.doc_id: r.score for r in module.score(docs, module.train(docs, labels)).collect()}
    assert sum((score[k] >= 0.5) == bool(k % 2) for k in range(200, 300)) >= 95 and len(score) == 302
    untrained = module.train(docs, labels.limit(0))
    assert all(0 <= r.score <= 1 for r in module.score(docs, untrained).collect())


def test_empty_tables(spark):
    docs = documents(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (similar.link_components(docs), passages.repeated_passages(docs), packing.packed_documents(docs),
                   secrets.scan(docs), lines.judge(lines.without_common_lines(docs)), contamination.find_passages(docs, benchmark)):
        assert result.count() == 0


def test_bit_maps_never_count_too_many_differing_shingles():
    rng = np.random.default_rng(5)
    for small, large in ((1, 3), (40, 60), (900, 5000)):
        pool = rng.integers(0, 2**63, 2 * large).astype(np.uint64)
        a, b = np.unique(pool[:large]), np.unique(pool[small:small + large])
        found = similar.surely_apart(similar.bit_map(a, 64), similar.bit_map(b, 1024))
        assert 0 <= found <= len(np.setdiff1d(a, b))
    assert similar.surely_apart(similar.bit_map(a, 4096), similar.bit_map(pool[-small:], 4096)) > len(a) // 2
