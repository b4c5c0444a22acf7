"""Corpus operators against brute force, round trips and held-out labels, with odd rows among the input.

All texts, credentials and labels here are made up for the tests."""

import hashlib
import itertools
import os
import random
import re
import time
from collections import Counter
from re import _parser

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tremorflow.llm import (bpe, decontaminate, license_scan, quality, repeated_text, secret_scan, simhash, token_rollup, topk_search,
                            toxicity)
from tremorflow.llm.blocks import utf8
from tremorflow.llm.tables import small_batches
from tremorflow.session import work_path

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = str.maketrans(license_scan.CAPITALS, license_scan.SMALL)
# Columns whose names also occur inside the operators.
CLASHING = ("key", "start", "score", "fp", "spans")


def folder(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(text):
    return WORD.findall((text or "").translate(SMALL))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    vocabulary = ["stone", "river", "Écho", "light", "ground", "wave", "tower", "seven", "the", "of"]
    body = [" ".join(draw.choice(vocabulary) for _ in range(draw.randint(1, 120))) for _ in range(40)]
    body += [body[0], body[1] + " end", "x " + body[2], body[3][:60] + "é" + body[3][60:], "", None, " \n\t", "a", "日本 " * 40, "ab" * 60_000]
    body += ["Under the MIT License, CC BY 4.0 and the GNU General Public License v3; MIT license.", 'password = "hunter2hunter2"']
    return list(enumerate(body))


@pytest.fixture(scope="module")
def docs(spark, texts):
    small_batches(spark)
    return with_clashing(spark.createDataFrame(texts, "doc_id bigint, text string"))


def with_clashing(df):
    return df.withColumns({name: F.lit("x") for name in CLASHING})


def rows(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert simhash.near_duplicates(none).count() == 0
    assert repeated_text.remove_repeats(none).count() == 0
    assert decontaminate.benchmark_hits(none, benchmark).count() == 0
    assert quality.score_quality(none).count() == 0
    assert license_scan.scan_licenses(none).count() == 0
    assert topk_search.top_k(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), F.lit(True)).count() == 0


def test_near_duplicates_are_components_of_close_fingerprints(texts, docs):
    got = rows(simhash.near_duplicates(docs))
    prints = {k: simhash.fingerprint(t) for k, t in texts}
    label = {k: k for k in prints}
    for _ in texts:
        label = {a: min(label[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4) for a in prints}
    assert got == {k: (f"{prints[k]:016x}", label[k]) for k in prints}


def test_one_row_of_each_group_stays(spark):
    small_batches(spark)
    body = "stone river light ground wave tower"
    rows = [(1, body), (1, body), (2, body), (3, "something else entirely stands here"), (3, "and here a third text"), (None, body), (4, None), (5, "")]
    docs = with_clashing(spark.createDataFrame(rows, "doc_id bigint, text string"))
    kept = simhash.keep_first_of_groups(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 3, 4]


def test_poor_texts_go_and_shared_keys_count_as_one(spark):
    small_batches(spark)
    good = "The river runs past the old tower, and people walk there in the evening. Nobody knows who built it."
    poor = "@@## $$%% ^^&& ~~ || \\\\ <> {} [] @@## $$%% ^^&& ~~ ||"
    rows = [(i, good + f" Then came number {i}.") for i in range(40)] + [(i, poor * 3) for i in range(39, 80)] + [(None, poor), (90, good)]
    kept = quality.keep_good(with_clashing(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == sorted([*range(40), 39, 90])


def test_a_labeller_that_others_contradict_loses_its_weight():
    pattern = lambda *names: sum(1 << quality.LABELLERS.index(name) for name in names)
    counts = np.zeros(1 << len(quality.LABELLERS))
    counts[pattern("varied", "sentences")], counts[pattern("marks", "mark_ends")], counts[pattern("repeats")] = 5_000, 500, 300
    counts[pattern("bare_marks", "varied", "sentences")], counts[pattern("bare_marks")] = 900, 100
    bad = quality.pattern_likelihoods(counts)
    assert bad[pattern("bare_marks")] < 0.6 and bad[pattern("repeats")] > 0.85 and bad[pattern("marks", "mark_ends")] > 0.99


def test_full_table_entries_are_split_without_losing_links(spark):
    prints = spark.createDataFrame([(i, i) for i in range(64)], "fp bigint, rep bigint")
    entries = simhash.split_full_entries(simhash.table_entries(prints, 4), piece=8)
    cells = entries.groupBy("entry", "cell").agg(F.collect_set("rep").alias("reps")).collect()
    met = {(a, b) for r in cells for a in r["reps"] for b in r["reps"]}
    assert all((a, b) in met for a in range(64) for b in range(64) if (a ^ b).bit_count() <= 4)


def assert_repeats_removed(texts, docs):
    first = {}
    for key, text in texts:
        body = (text or "").encode()
        for i in range(len(body) - 49):
            first.setdefault(body[i:i + 50], key)
    for key, (size, removed, kept) in rows(repeated_text.remove_repeats(docs)).items():
        body = (texts[key][1] or "").encode()
        gone = np.zeros(len(body), bool)
        for i in range(len(body) - 49):
            if first[body[i:i + 50]] < key:
                gone[i:i + 50] = True
        assert (size, kept) == (len(body), np.frombuffer(body, np.uint8)[~gone].tobytes())
        assert sum(r["end"] - r["start"] for r in removed) == gone.sum()


def test_repeated_passages_match_brute_force(texts, docs):
    assert_repeats_removed(texts, docs)


def test_phrases_in_ever_new_surroundings_crowd_no_group(spark):
    small_batches(spark)
    draw = random.Random(5)
    noise = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    phrase = "share this page with all of your friends"
    texts = [(i, noise(30) + phrase + noise(30)) for i in range(900)]
    # Some surroundings do repeat, near and far, also in the few texts of a block that the phrase doesn't crowd.
    for i in range(0, 900, 7):
        texts[i] = (i, noise(9) + texts[i // 2][1][12:-12] + noise(9))
    parts = [spark.createDataFrame(part, "doc_id bigint, text string").coalesce(1) for part in (texts[:500], texts[500:520], texts[520:])]
    assert_repeats_removed(texts, parts[0].unionByName(parts[1]).unionByName(parts[2]))

    body = np.frombuffer("".join(t for _, t in texts).encode(), np.uint8)
    cuts = np.cumsum([0] + [len(t) for _, t in texts])
    digit, starts, count, text = repeated_text.suffix_runs(body, cuts)
    keys = np.arange(900)[text]
    records = repeated_text.make_records(body, keys, keys * 0, starts, count, starts - cuts[text], 50, digit)
    assert np.unique(records["digit"], return_counts=True)[1].max() > repeated_text.CROWD
    sent = [repeated_text.unpack(m) for _, opened, m in repeated_text.messages(records, 8) if opened is None]
    assert max(np.unique(np.concatenate(sent)["digit"], return_counts=True)[1]) <= repeated_text.CROWD


def test_rows_that_share_a_key_lose_only_their_own_repeats(spark):
    small_batches(spark)
    draw = random.Random(8)
    parts = ["".join(draw.choice("abcdefgh ") for _ in range(200)) for _ in range(4)]
    texts = [(1, parts[0]), (2, parts[1] + parts[0]), (2, parts[2] + parts[3]), (2, "short"), (2, parts[3] + parts[0][:90]), (2, "short"), (3, parts[3])]
    got = repeated_text.remove_repeats(spark.createDataFrame(texts, "doc_id bigint, text string"))
    want = [(1, parts[0]), (2, parts[1]), (2, parts[2] + parts[3]), (2, "short"), (2, parts[3]), (2, "short"), (3, "")]
    assert sorted((r["doc_id"], r["kept"].decode()) for r in got.collect()) == sorted(want)


def test_long_texts_are_read_in_pieces_without_losing_a_suffix():
    body = np.random.default_rng(2).integers(97, 123, 5_000).astype(np.uint8)
    found = []
    for longest in (1 << 26, 700):
        digits = [(s + i, d) for digit, start, count, _ in repeated_text.block_runs(body, np.array([0, len(body)]), 50, longest)
                  for d, s, c in zip(digit.tolist(), start.tolist(), count.tolist()) for i in range(c)]
        found.append(digits)
    assert found[0] == found[1] and [at for at, _ in found[0]] == list(range(4_951))


def test_benchmark_windows_match_brute_force(spark, texts, docs):
    items = [(1, texts[5][1]), (2, "stone river"), (3, None), (None, texts[7][1]), (2, "stone river"), (5, "")]
    got = rows(decontaminate.contamination(decontaminate.benchmark_hits(docs, spark.createDataFrame(items, "item_id bigint, text string"))))
    for key, text in texts:
        body, hit, found = words(text), set(), set()
        for item, other in items:
            other = words(other)
            size = min(13, len(other))
            for i in range(len(other) - size + 1 if size else 0):
                for j in range(len(body) - size + 1):
                    if body[j:j + size] == other[i:i + size]:
                        hit.update(range(j, j + size))
                        found |= {item} - {None}
        ids = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        assert got[key] == (len(body), len(hit), len(found), ids, bool(hit) and 20 * len(hit) >= len(body))


def test_encoding_equals_the_tokenizer_and_decodes(texts, docs):
    reference = Tokenizer.from_file(folder("word_bpe_49k.json"))
    for key, (ids, decoded) in rows(bpe.encode_texts(docs, folder("word_bpe_49k.json"))).items():
        want = reference.encode(texts[key][1] or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert decoded == reference.decode(want, skip_special_tokens=False)


def test_phrases_and_licences(texts, docs):
    got = rows(license_scan.license_summary(license_scan.scan_licenses(docs)))
    for key, text in texts:
        body = words(text)
        places = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(body)) if body[i:i + len(p := phrase.split())] == p]
        starts = [i for i, _ in places]
        assert got[key][:5] == (len(body), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
    assert got[len(texts) - 2][5] == "cc-by,cc-by-4.0,gpl,gpl-3.0,mit"
    assert len(license_scan.signatures()) > 200


def possible_matches(parts):
    """What an expression matches; open-ended repeats are taken at their least count, other signs as x."""
    found = [""]
    for kind, value in parts:
        name = str(kind)
        if name == "LITERAL":
            options = [chr(value)]
        elif name == "IN":
            options = [chr(v) if str(k) == "LITERAL" else "x" for k, v in value]
        elif name == "SUBPATTERN":
            options = possible_matches(value[-1])
        elif name == "BRANCH":
            options = [m for branch in value[1] for m in possible_matches(branch)]
        elif name.endswith("REPEAT"):
            low, high, inner = value
            options = ["".join(m) for n in range(low, (high if high < 4 else low) + 1) for m in itertools.product(possible_matches(inner), repeat=n)]
        else:
            options = ["x"]
        found = [a + b for a in found for b in options]
    return found


def test_every_licence_match_holds_its_gate_word(spark):
    for rule in license_scan.signatures():
        assert all(rule.gate in match.split() for match in possible_matches(_parser.parse(rule.pattern))), rule
    names = {"GPL2": "gpl-2.0", "GPL3": "gpl-3.0", "LGPL3": "lgpl-3.0", "AGPL3": "agpl-3.0", "MPL2": "mpl-2.0", "Apache2": "apache-2.0",
             "LGPL2.1": "lgpl-2.1", "GPLv version 2": "gpl-2.0", "GPL v3": "gpl-3.0", "Apache License, Version 2.0": "apache-2.0"}
    docs = spark.createDataFrame([(i, f"License: {name}") for i, name in enumerate(names)], "doc_id bigint, text string")
    found = rows(license_scan.scan_licenses(docs))
    for i, (name, label) in enumerate(names.items()):
        assert label in {f["label"] for f in found[i][2]}, name


def test_long_dependency_lists_take_seconds(spark, tmp_path):
    """100,000 licences in one text, read from a file; each line also holds a bare name inside the full one."""
    entry = "package under the Apache License, Version 2.0 and MIT License\n"
    spark.createDataFrame([(1, entry * 50_000), (2, entry)], "doc_id bigint, text string").write.parquet(str(tmp_path / "lists"))
    begun = time.time()
    found = rows(license_scan.license_summary(license_scan.scan_licenses(spark.read.parquet(str(tmp_path / "lists")))))
    assert time.time() - begun < 60
    assert found[1][1] == 50_000 * found[2][1] and found[1][4:] == found[2][4:] and found[1][5] == "apache,apache-2.0,mit"


def contained(found):
    """Findings (start, end, priority) inside another one that comes first and has at least the same priority."""
    order = sorted(found, key=lambda f: (f[0], -f[1], -f[2]))
    return [f for i, f in enumerate(order) if any(g[1] >= f[1] and g[2] >= f[2] for g in order[:i])]


def test_findings_inside_others_are_dropped(spark):
    draw = random.Random(6)
    lists = [[(a := draw.randint(0, 20), a + draw.randint(1, 6), draw.randint(1, 3)) for _ in range(draw.randint(0, 40))] for _ in range(60)]
    given = [(i, sorted((a, -b, -p, "x", False) for a, b, p in found)) for i, found in enumerate(lists)]
    schema = "id int, found array<struct<start:int,minus_end:int,minus_priority:int,label:string,phrase:boolean>>"
    got = rows(spark.createDataFrame(given, schema).select("id", license_scan.outermost(F.col("found"))))
    for i, found in enumerate(lists):
        assert sorted((d[0], -d[1], -d[2]) for d in got[i][0]) == sorted((Counter(found) - Counter(contained(found))).elements())


def test_secrets_are_found_and_masked(spark):
    noise = "q7Zx9Kp2vL4mN8rT1wY6bH3j"
    lines = ['api_key: "abc123def"; AKIA' + "A1B2" * 4, noise, "d41d8cd98f00b204e9800998ecf8427e".upper(), "secret: token: abcdefgh", "plain words", None]
    small_batches(spark)
    docs = with_clashing(spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string"))
    found = {k: [(s["kind"], s["start"], s["end"]) for s in v[0]] for k, v in rows(secret_scan.find_secrets(docs, folder("byte_bpe_50k.tiktoken"))).items()}
    assert found == {0: [("assign", 0, 19), ("access", 22, 42)], 1: [("random", 0, 24)], 2: [], 3: [], 4: [], 5: []}
    masked = {r["doc_id"]: r["text"] for r in secret_scan.redact(docs, folder("byte_bpe_50k.tiktoken")).collect()}
    assert masked[1] == "[secret]" and masked[4] == "plain words" and masked[5] is None


def test_random_strings_beside_known_secrets_in_long_texts():
    """Many made-up secrets in one text take time in proportion to its length."""
    encoding = secret_scan.load_encoding(open(folder("byte_bpe_50k.tiktoken"), "rb").read())
    part = "d41d8cd98f00b204e9800998ecf8427e q7Zx9Kp2vL4mN8rT1wY6bH3j token=q7Zx9Kp2vL4mN8rT1wY6bH3j "
    found = secret_scan.secret_spans(part * 20_000, encoding)
    assert [(s, k, e) for s, k, e in found[:3]] == [(0, 2, 32), (33, 3, 57), (58, 0, 88)]
    assert len(found) == 60_000


def test_random_strings_are_found_in_paths_and_beside_words():
    """All keys are made up for the test."""
    encoding = secret_scan.load_encoding(open(folder("byte_bpe_50k.tiktoken"), "rb").read())
    cut = lambda text: [text[s:e] for s, k, e in secret_scan.secret_spans(text, encoding) if k == 3]
    draw, signs = random.Random(5), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["".join(draw.choice(signs) for _ in range(size)) for size in (40, 88) for _ in range(500)]
    assert sum(key.count("/") > 1 for key in keys) > 200
    assert sum(cut(key) == [key] for key in keys) >= 0.99 * len(keys)
    noise = "q7Zx9Kp2vL4mN8rT1wY6bH3j"
    for around in ("https://hooks.example/services/incoming/messages/{}", "production_database_connection_{}", "session-identifier-value={}"):
        assert noise in "".join(cut(around.format(noise)))
    assert cut("qZxKpvLmNrTwYbHjGdRcXsQf") == ["qZxKpvLmNrTwYbHjGdRcXsQf"]
    for plain in ("/images/2023/01/12/03/04/05", "/usr/share/doc/packages/readme", "getElementByIdAndUpdateParent", "two_words_and_some_more_words",
                  "id=550e8400-e29b-41d4-a716-446655440000", "sha256-" + noise + "/" + noise + "=", "https://news.example/2023/01/12/top-10-towns-by-the-river"):
        assert cut(plain) == [], plain


def test_top_k_matches_brute_force_with_ties_and_unusable_vectors(spark):
    draw = np.random.default_rng(1)
    vectors = [(i, draw.integers(-3, 4, 6).astype(float).tolist()) for i in range(120)]
    vectors += [(200, None), (201, [1.0, None]), (202, [float("nan")] * 6), (203, [1.0, 2.0]), (204, [])]
    df = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>")
    usable = {i: np.floor(256 * np.array((v + [0.0] * 6)[:6])) for i, v in vectors if i not in (200, 201, 202)}
    want = [(q, n + 1, i, s) for q in usable if q % 50 == 0 for n, (s, i) in enumerate(
        (-m, i) for m, i in sorted((-int(usable[q] @ usable[i]), i) for i in usable if i != q)[:5])]
    assert sorted(map(tuple, topk_search.top_k(df, F.col("vec_id") % 50 == 0).collect())) == sorted(want)


def test_token_totals_follow_inserts_revisions_and_deletions(spark):
    """Totals equal a full recount after every batch, also when batches are committed again."""
    draw, ledger, held = random.Random(1), work_path(spark, "test-ledger"), {}
    small_batches(spark)
    encoding = tiktoken_encoding()
    for batch in range(4):
        new = {i: (draw.choice(["a b c", "", None, "longer text here", "é" * 9]), draw.choice(["x", None]), "en") for i in draw.sample(range(20), 9)}
        gone = draw.sample(range(20), 4) if batch else []
        gone = [i for i in gone if i not in new]
        docs = spark.createDataFrame([(i, *row) for i, row in new.items()], "doc_id bigint, text string, source string, lang string")
        counts = token_rollup.count_tokens(docs, folder("byte_bpe_50k.tiktoken"))
        held = {i: row for i, row in (held | new).items() if i not in gone}
        want = Counter()
        for text, source, lang in held.values():
            want[source, lang, "docs"] += 1
            want[source, lang, "tokens"] += len(encoding.encode_ordinary(text or ""))
        for again in (counts, counts.limit(1)):
            token_rollup.commit(spark, ledger, str(batch), again, spark.createDataFrame([(i,) for i in gone], "key bigint"))
            got = {(r["source"], r["lang"]): (r["docs"], r["tokens"]) for r in token_rollup.totals(spark, ledger).collect()}
            assert got == {(s, g): (want[s, g, "docs"], want[s, g, "tokens"]) for s, g, _ in want}
    token_rollup.commit(spark, f"{ledger}-empty", "1", counts.limit(0))
    assert token_rollup.totals(spark, f"{ledger}-empty").count() == 0


def tiktoken_encoding():
    return secret_scan.load_encoding(open(folder("byte_bpe_50k.tiktoken"), "rb").read())


def test_toxic_words_are_known_behind_prefixes_and_in_compounds():
    """Made-up words stand for toxic ones; "смерзок" shows that letters count, not bytes."""
    draw = random.Random(4)
    plain = ["stone", "river", "light", "ground", "wave", "tower", "seven", "вода", "город"]
    sentence = lambda *more: " ".join(draw.sample([*(draw.choice(plain) for _ in range(12)), *more], 12 + len(more)))
    bad = ["grumblefink", "смерзок"]
    texts = [sentence(bad[i // 2 % 2]) if i % 2 else sentence() for i in range(1_200)]
    block = lambda found: toxicity.spell(*utf8(pa.array(found)))
    network = toxicity.train_network(*block(texts), np.arange(1_200) % 2)
    model = toxicity.fit_weights(toxicity.text_features(network, *block(texts)), np.arange(1_200) % 2)
    unseen = [sentence(word) for word in ("megagrumblefink", "xrumblefink", "stonegrumblefinks", "присмерзок", "несмерзока") for _ in range(20)]
    score = lambda found: toxicity.sigmoid(toxicity.text_features(network, *block(found)) @ model[:2] + model[2])
    assert (score(unseen) >= 0.5).mean() > 0.9
    assert (score([sentence() for _ in range(50)]) < 0.5).mean() > 0.9


def test_models_agree_with_labels_they_did_not_see(spark, data_root):
    small_batches(spark)
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
    labels = read("labels")
    judged = quality.score_quality(read("documents")).select("doc_id", "keep").join(labels, "doc_id")
    assert judged.filter(F.col("keep") == (F.col("quality") == 1)).count() > 0.97 * judged.count()
    apart = toxicity.score_toxicity(read("documents"), labels).join(labels, "doc_id").filter("held_out")
    assert apart.filter("predicted = toxic").count() > 0.95 * apart.count()
    # Toxic texts are about a tenth, so they are looked at on their own as well.
    toxic = apart.filter("toxic = 1")
    assert toxic.filter("predicted = 1").count() > 0.8 * toxic.count() and apart.filter("predicted = 1 and toxic = 0").count() < 0.05 * apart.count()


def test_toxicity_without_labels_or_texts(spark, docs):
    """Without labels of both kinds nothing is toxic; an empty table gives an empty result."""
    small_batches(spark)
    for labels in ([], [(i, 1, "x") for i in range(30)], [(1, None, "x"), (None, 1, "x"), (2, 7, "x")]):
        scored = toxicity.score_toxicity(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int, key string")).collect()
        assert len(scored) == docs.count() and {(r["score"], r["predicted"]) for r in scored} == {(0.0, 0)}
    assert toxicity.score_toxicity(docs.limit(0), spark.createDataFrame([(1, 1)], "doc_id bigint, toxic int")).count() == 0
