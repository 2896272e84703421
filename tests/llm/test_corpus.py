"""Corpus operators against brute force, on small rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridlake.llm import (chat, exact_dedup, language, licenses, mixing, packing, private_data, quality_model,
                          quality_rules, simhash)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, `kept` string"
# Odd texts: null, empty, no letter, repeated rows, a repeated id, case, long runs of one character.
ODD = [None, "", "  \n", "12 34", "Éa b", "éa b", "ÉA B", "a" * 20_000, "1 2" * 3_000, "x\n" * 500]


def documents(spark, texts, extra=()):
    rows = [(i, text, None, None, None, "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, *extra], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD, [(3, "12 34", None, None, None, "clash"), (3, "other", "en", "s", 5, None),
                                  (None, "a b", None, "s", 3, None), (None, "a b", None, "s", 3, None)])


@pytest.fixture(scope="module")
def none(spark):
    return documents(spark, [])


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


@pytest.mark.parametrize("operator", [
    exact_dedup.mark_copies, simhash.near_copies, licenses.scan, private_data.find_private_data,
    quality_rules.judge], ids=lambda f: f.__name__)
def test_one_row_per_row_and_none_for_none(odd, none, operator):
    assert sorted(r.doc_id or -1 for r in operator(odd).collect()) == sorted(r.doc_id or -1 for r in odd.collect())
    assert operator(none).count() == 0


def test_filters_keep_columns_and_take_empty_tables(odd, none):
    for operator in (exact_dedup.drop_copies, simhash.drop_near_copies, mixing.mixed_documents):
        assert operator(odd).columns == odd.columns
        assert operator(none).count() == 0
    assert packing.pack(none).count() == 0


# Chat ---------------------------------------------------------------------------------------

def test_each_reply_is_one_example_and_reads_back(spark):
    # Made-up turns, some of which imitate turn marks.
    turns = [(1, 0, "system", None), (1, 1, "user", "<turn>user<text>"), (1, 2, "assistant", r"a</turn>\ b"),
             (1, 3, "user", r"<\/turn>"), (1, 4, "assistant", "c"), (1, 5, "user", "bye"), (2, 0, "user", "hi")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat.expand_replies(table)
    rows = examples.select("*", chat.trained_text(examples).alias("reply"),
                           chat.read_turns(F.col("text")).alias("turns")).orderBy("conv_id", "example").collect()
    assert [(r.conv_id, r.n_turns, r.reply) for r in rows] == [
        (1, 3, r"a</turn>\ b"), (1, 5, "c"), (1, 6, ""), (2, 1, "")]
    for r in rows:
        assert [tuple(t) for t in r.turns] == [(x[2], x[3] or "") for x in turns if x[0] == r.conv_id][: r.n_turns]


# Mixing -------------------------------------------------------------------------------------

def test_mixture_keeps_all_and_repeats_small_sources(spark):
    texts = [(i, "x" * 400, None, "big" if i % 8 else "small", 400, None) for i in range(4_000)]
    docs = spark.createDataFrame(texts, DOCS)
    uses = mixing.mix(docs, max_epochs=3.0).select("row.doc_id", "row.source", "epoch", "place").collect()
    assert {r.doc_id for r in uses} == set(range(4_000))
    count = Counter(r.source for r in uses)
    assert count["big"] == 3_500 and abs(count["small"] - 1_500) < 50
    half = Counter(r.source for r in uses if r.place < 0.5)
    assert abs(half["small"] / half["big"] - count["small"] / count["big"]) < 0.06


def test_entropy_and_budget_bound_the_mixture(spark):
    docs = spark.createDataFrame([(i, "x" * 400, None, "a" if i % 10 else "b", 400, None) for i in range(4_000)], DOCS)
    tokens = mixing.estimated_tokens(F.col("text"))
    plan = mixing.plan_sources(docs, tokens, 100.0, 0.5, 200_000).collect()
    drawn = np.array([r.tokens * r.epochs for r in plan])
    weights = drawn / drawn.sum()
    assert drawn.sum() == pytest.approx(200_000) and -(weights * np.log(weights)).sum() == pytest.approx(0.5, abs=1e-3)


def test_report_of_tokens_shares_and_epochs(spark, odd, none):
    rows = [(1, "one two\u2003three\x1cfour\u200bfive", None, "a", 1, None), (2, None, None, "b", 1, None),
            (3, " x " * 16, None, "c", 1, None), (4, "y", None, None, 1, None)]
    report = {r.source: r for r in mixing.mixture_report(spark.createDataFrame(rows, DOCS)).collect()}
    tokens = {"a": 3, "b": 0, "c": 16, None: 1}
    whole = sum(n ** 0.5 for n in tokens.values())
    assert {k: r.tokens for k, r in report.items()} == tokens
    for k, n in tokens.items():
        assert report[k].share == pytest.approx(n ** 0.5 / whole)
        assert report[k].epochs == (pytest.approx(n ** 0.5 / whole * 20 / n) if n else None)
    assert mixing.mixture_report(none).count() == 0 and mixing.mixture_report(odd).count() == 2


# Packing ------------------------------------------------------------------------------------

def test_pieces_rebuild_documents_and_fill_sequences(odd):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS), "rb") as f:
        encoding = packing.encoder(f.read())
    rows = packing.pack(odd, capacity=64).collect()
    lengths = Counter((r.doc_id, len(encoding.encode_ordinary(r.text or "")) + 1) for r in odd.collect())
    assert Counter((r.doc_id, r.start + r.length) for r in rows)[7, max(n for i, n in lengths if i == 7)] == 1
    assert sum(r.length for r in rows) == sum(n * k for (_, n), k in lengths.items())
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == np.cumsum([0, *[n for _, n in places]])[:-1].tolist()
        assert sum(n for _, n in places) <= 64


def test_ordered_packing_keeps_texts_and_parts_copies(spark, odd, none, tmp_path):
    ranks = packing.read_ranks(None)
    table = odd.union(documents(spark, [f"text {i % 40} " * (i % 9) for i in range(300)])).withColumn(
        "doc_id", F.col("doc_id") % 150)
    table.repartition(3).write.parquet(str(tmp_path / "docs"))
    for docs in (table, spark.read.parquet(str(tmp_path / "docs"))):
        rows = packing.pack_in_order(docs, capacity=64, stretch=50).orderBy("sequence_id", "offset").collect()
        sequences = defaultdict(list)
        for r in rows:
            assert len(r.ids) == r.length
            sequences[r.sequence_id].append(r)
        for held in sequences.values():
            assert [r.offset for r in held] == np.cumsum([0, *[r.length for r in held]])[:-1].tolist()
            assert held[-1].offset + held[-1].length <= 64
            assert max(Counter((r.doc_id, r.piece) for r in held if r.doc_id is not None).values(), default=1) == 1
        whole = Counter(packing.encoder(ranks).decode(r.ids[:-1]) for r in rows if r.piece == 0 and r.ids[-1] == 0)
        assert whole == Counter(t for t in ((r.text or "") for r in docs.collect())
                                if len(packing.encoder(ranks).encode_ordinary(t)) < 64)
    assert packing.pack_in_order(none).count() == 0


def test_pipeline_keeps_the_mixed_order(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = corpus_pipeline.run(spark, folder).join(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source"), "doc_id").toPandas()
    assert rows.groupby(["sequence_id", "doc_id", "piece"]).size().max() == 1
    assert rows["length"].sum() > 0.95 * packing.CAPACITY * rows["sequence_id"].nunique()
    late = rows["sequence_id"] > rows["sequence_id"].median()
    for source, share in rows["source"].value_counts(normalize=True).items():
        assert abs((rows["source"][late] == source).mean() - share) < 0.1


def test_plan_places_every_piece_once_near_the_bound():
    draw = random.Random(3)
    counts = Counter(min(100, int(draw.expovariate(1 / 30)) + 1) for _ in range(5_000))
    plan, used = packing.plan_sequences(counts, 100), Counter()
    for length, _, n, each, sequence, _ in plan:
        for k in range(n):
            used[sequence + k // each] += length
    assert {x: sum(r[2] for r in plan if r[0] == x) for x in counts} == counts
    assert max(used.values()) <= 100
    assert len(used) <= 1.02 * sum(x * n for x, n in counts.items()) / 100 + 1


# Copies -------------------------------------------------------------------------------------

@pytest.mark.parametrize("blocks", [1, exact_dedup.BLOCKS])
def test_copies_match_a_grouping(odd, blocks):
    groups = defaultdict(list)
    for r in odd.collect():
        groups[hashlib.sha256(lowered(r.text).encode()).hexdigest()].append(-1 if r.doc_id is None else r.doc_id)
    found = defaultdict(list)
    for r in exact_dedup.mark_copies(odd, blocks).collect():
        found[r.text_sha256].append(r)
    assert found.keys() == groups.keys()
    for digest, ids in groups.items():
        rows = found[digest]
        assert {r.group_size for r in rows} == {len(ids)} == {len(rows)}
        assert [-1 if r.doc_id is None else r.doc_id for r in rows if r.kept] == [max(ids)]
    assert exact_dedup.drop_copies(odd, blocks).count() == len(groups)


def test_only_repeated_texts_take_the_shuffle(spark):
    rows = spark.range(5_000).select(F.sha2((F.col("id") % 4_900).cast("string"), 256).alias("digest"))
    flagged = exact_dedup.flag_repeats(rows, "digest").filter("repeated")
    assert 200 <= flagged.count() < 210


def test_anchors_find_all_close_fingerprints(spark):
    draw = np.random.default_rng(5)
    base = draw.integers(-2**63, 2**63, 300)
    flips = [np.int64(np.uint64(1) << np.uint64(b)) for b in draw.integers(0, 64, 900)]
    prints = {int(x) for x in base}
    for i, x in enumerate(base):  # copies one, two and three bits away
        for n in (1, 2, 3):
            x = x ^ flips[3 * i + n - 1]
            prints.add(int(x))
    u = np.array(sorted(prints), np.int64)
    want = {(int(u[i]), int(u[j])) for i in range(len(u))
            for j in np.flatnonzero(np.bitwise_count((u[i + 1:] ^ u[i]).view(np.uint64)) <= 2) + i + 1}
    table = spark.createDataFrame([(int(x),) for x in u], "fingerprint long")
    found = [tuple(r) for r in simhash.links(table).collect()]
    assert len(want) > 800 and sorted(found) == sorted(want)


def test_visits_to_anchors_are_never_broadcast(spark, tmp_path):
    # As a stored table, these few fingerprints look small enough to be broadcast with all their visits.
    spark.range(5_000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(str(tmp_path / "prints"))
    pairs = simhash.links(spark.read.parquet(str(tmp_path / "prints")))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_near_copies_form_one_group(spark):
    words = [f"w{i}" for i in range(3_000)]
    changed = " ".join([*words[:1_500], "other", *words[1_501:]])
    docs = documents(spark, [" ".join(words), changed, "nothing like it at all", None, ""])
    groups = {r.doc_id: r.component_id for r in simhash.near_copies(docs).collect()}
    bits = [int(r.fingerprint, 16) for r in simhash.near_copies(docs).orderBy("doc_id").collect()]
    assert groups[1] == (0 if (bits[0] ^ bits[1]).bit_count() <= 2 else 1)
    assert (groups[2], groups[3], groups[4]) == (2, 3, 3)
    assert simhash.drop_near_copies(docs).count() == len(set(groups.values()))


# Words and formats --------------------------------------------------------------------------

def test_license_phrases_and_notices(spark):
    texts = ["Released under the MIT License.", "mit\nLICENSE, apache-license", "the license of mit",
             "This work is licensed under the GNU General Public License, version 3.",
             "Work licensed under the general GNU public license in version 3", "Licensed under CC BY-NC 4.0", None]
    rows = licenses.summarise(licenses.scan(documents(spark, texts))).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in rows] == [
        (1, 3, 3, "mit", "mit,mit-notice"), (2, 0, 2, "apache,mit", "apache,mit"), (0, None, None, "", ""),
        (1, 7, 7, "gpl", "gpl,gpl-3.0"), (0, None, None, "", "gpl-3.0"), (0, None, None, "", "cc-by-nc-4.0"),
        (0, None, None, "", "")]


def test_similar_licenses_are_told_apart(spark):
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
           "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
           "option) any later version.")
    want = {
        "Released under the Apache License": "apache", "Licensed under CC BY 4.0": "cc-by-4.0",
        "Licensed under CC BY-NC 4.0": "cc-by-nc-4.0", "Licensed under CC BY-NC-SA 4.0": "",
        "This work is licensed under the GNU General Public License, version 2.": "gpl,gpl-2.0",
        "This work is licensed under the GNU General Public License, version 3, or the Apache License, Version 2.0":
            "apache,apache-2.0,gpl,gpl-3.0",
        gpl.format("", 3): "gpl,gpl-3.0", gpl.format("", 2): "gpl,gpl-2.0", gpl.format("Lesser ", 3): "gpl"}
    rows = licenses.summarise(licenses.scan(documents(spark, list(want)))).orderBy("doc_id").collect()
    assert dict(zip(want, [r.labels for r in rows], strict=True)) == want


def test_notices_with_added_words_are_found_anywhere(spark):
    notice = "Licensed under one of the following at your option: the Apache License, Version 2.0"
    rows = licenses.summarise(licenses.scan(documents(spark, ["x " * n + notice for n in range(17)]))).collect()
    assert {r.labels for r in rows} == {"apache,apache-2.0"}


# Personal data made up for the test: documentation addresses and card numbers of test suites.
PRIVATE = [
    ("write to a@b.c@d.e or a@b-c.d_e@f.g", ["email:9:14", "email:22:29", "email:29:35"]),
    ("1.2.3.4.5 256.1.1.1 001.2.3.255", ["ip:0:7", "ip:20:31"]),
    ("é 4111 1111 1111 1111, 4111  1111-1111-1111", ["card:2:21"]),
    ("+1 (555) 555-0123) +49", ["phone:0:17"]),
    ("41111111\ue00011111111, 4111111111111111\ue002", ["card:19:35"]),
    (None, []),
]


def test_private_formats(spark):
    rows = private_data.summarise(private_data.find_private_data(documents(spark, [t for t, _ in PRIVATE])))
    assert [r.spans for r in rows.orderBy("doc_id").collect()] == [",".join(s) for _, s in PRIVATE]


def test_trusted_words_introduce_unseen_identifiers(spark):
    # Addresses follow "reach me"; so does a member number, which has no known format.
    texts = [f"please reach me u{i}@example.com now" for i in range(5)]
    docs = documents(spark, [*texts, "please reach me member-40x71 now", "part number-40x72 here"])
    found = {r.doc_id: r.spans for r in private_data.summarise(private_data.find_private_data(docs)).collect()}
    assert found[5] == "context:16:28" and found[6] == ""


def test_secrets_are_found_and_teach_what_introduces_them(spark):
    # Keys made up for the test: three are assigned, one only follows the same words.
    texts = [f'set access phrase = "{i}f3ad9c81b7e64d20a5" here' for i in range(4)]
    texts += ["then access phrase 77ab-40x71 follows", "https://example.org/a1b2c3d4e5f6a7b8c9d0", "x = 12345678901234567890"]
    found = [r.spans for r in private_data.summarise(private_data.find_private_data(
        documents(spark, texts))).orderBy("doc_id").collect()]
    assert found == ["secret:21:40"] * 4 + ["context:19:29", "", ""]


def test_everyday_words_are_never_trusted(spark):
    # Numbers often follow "of", but so does everything else.
    texts = [f"a list of u{i}@example.com and of many things, of all kinds" for i in range(6)] + ["some of part-40x71"]
    found = private_data.summarise(private_data.find_private_data(documents(spark, texts)))
    assert found.filter("doc_id = 6").first().spans == ""


def test_the_words_before_a_find_are_taken_whole(spark):
    text = "one " + "w" * 200 + " - two u@example.com"
    (found,) = spark.createDataFrame([(text,)], "text string").select(
        private_data.finds(F.col("text"), private_data.EMAIL)).first()[0]
    assert found.before == "w" * 200 + " - two "


# Models -------------------------------------------------------------------------------------

EN = "the house and the garden were quiet that evening when they came with what was left"
DE = "das haus und der garten waren an diesem abend ruhig als sie nicht mehr kamen"
RU = "дом и сад были тихими в тот вечер когда они пришли"


def test_mixed_text_is_labelled_in_spans(spark, odd):
    labelled = spark.createDataFrame([(EN, "en"), (DE, "de"), (RU, "ru"), (None, "en"), ("x", None)],
                                     "text string, lang string")
    model = language.learn(labelled)
    docs = documents(spark, [f"{EN}. {DE}! {RU}", RU, "12 34", None])
    rows = language.label(docs, model).select("row.text", "label").orderBy("row.doc_id").collect()
    assert [(rows[0].text[s.start:s.end], s.lang) for s in rows[0].label.spans] == [(EN, "en"), (DE, "de"), (RU, "ru")]
    assert [r.label.lang for r in rows[1:]] == ["ru", "und", "und"]
    assert language.label(odd, language.learn(labelled.limit(0))).select("label.lang").distinct().count() == 1


def test_quotes_and_dashes_never_change_a_language(spark):
    hindi = "घर और बगीचा उस शाम शांत थे जब वे आए"
    model = language.learn(spark.createDataFrame([(EN, "en"), (hindi, "hi")], "text string, lang string"))
    marked = EN.replace("quiet", "“quiet”").replace("when", "— when…").replace("left", "‘left’ 😀left «left»")
    labels = [r.label for r in language.label(documents(spark, [marked, f"“{hindi}”"]), model).collect()]
    assert [[s.lang for s in x.spans] for x in labels] == [["en"], ["hi"]]


@pytest.mark.parametrize("lang", [None, "en"])
def test_only_texts_without_a_letter_are_dropped(spark, lang):
    docs = documents(spark, [EN, "é", "12 34", "", None], [(5, DE, lang, None, None, None)])
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 5]


def test_best_path_matches_trying_all_paths():
    draw = np.random.default_rng(1)
    scores = draw.normal(0, 8, (9, 3)).astype(np.float32)
    for counts in ([4, 0, 5], [2, 7, 0]):
        path, start = language.best_path(scores, np.array(counts)), 0
        for n in counts:
            part = scores[start:start + n]

            def total(labels, part=part):
                switches = np.count_nonzero(np.diff(labels))
                return part[np.arange(len(labels)), labels].sum() - language.SWITCH_PENALTY * switches

            best = max((total(np.array(p, int)) for p in np.ndindex(*[3] * n)), default=0)
            assert not n or total(path[start:start + n]) == pytest.approx(best, abs=1e-3)
            start += n


def test_held_out_languages_and_quality(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.col("doc_id") % 3 == 0
    guess = language.label(docs.filter(held), language.learn(docs.filter(~held))).select("row.lang", "label")
    assert guess.select(F.avg((F.col("lang") == F.col("label.lang")).cast("int"))).first()[0] > 0.97
    model = quality_model.learn(docs, labels.filter(~held))
    scored = docs.join(labels, "doc_id").filter(held).select(
        "quality", quality_model.quality_score(F.col("text"), model).alias("score")).toPandas()
    good, bad = (scored.score[scored.quality == q].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad[None]).mean() > 0.95


def test_quality_model_learns_an_interaction():
    draw = np.random.default_rng(2)
    x = draw.uniform(-1, 1, (4_000, 3))
    good = (x[:, 0] * x[:, 1] > 0).astype(float)
    model = quality_model.fit(x[:3_000], good[:3_000])
    assert ((model.score(x[3_000:]) > 0.5) == good[3_000:]).mean() > 0.93
    assert quality_model.fit(x[:0], good[:0]).score(x[:2]) == pytest.approx(0.5)


def test_rule_counts_match_a_plain_count():
    draw = random.Random(4)
    for _ in range(60):
        text = "".join(draw.choice(["a ", "b ", "c", "\n", "# ", " ", "é\t"]) for _ in range(draw.randrange(120)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen, covered = Counter(windows), set()
        for i, window in enumerate(windows):
            if seen[window] > 1:
                covered.update(range(i, i + 8))
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert quality_rules.count_text(text) == (
            len(words), sum(map(len, words)), text.count("#"), len(lines), len(lines) - len(set(lines)),
            len(covered), len(set(words)), len(re.findall(r"[a-z]|[^\x00-\x7F]", text)),
            sum(bool(re.search(r"[a-z]|[^\x00-\x7F]", w)) for w in words), sum("#" in w for w in words))


def test_texts_full_of_symbols_are_rejected(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    rows = quality_rules.judge(docs).join(labels, "doc_id").select("quality", "kept").toPandas()
    kept = rows.groupby("quality")["kept"].mean()
    assert kept[0] < 0.1 and kept[1] > 0.95


def test_rule_accuracies_come_from_agreement():
    # Four rules follow the hidden class, a fifth votes at random: it must not decide.
    draw = np.random.default_rng(6)
    hidden = draw.random(5_000) < 0.7
    right = draw.random((5_000, 4)) < 0.9
    votes = np.column_stack([np.where(right == hidden[:, None], 1, -1), draw.choice([-1, 1], 5_000)])
    table = pd.DataFrame(votes).value_counts()
    patterns = np.array([list(p) for p in table.index])
    belief = dict(zip(map(tuple, patterns), quality_rules.estimate(patterns, table.to_numpy(float)), strict=True))
    assert np.mean([(belief[tuple(v)] > 0.5) == h for v, h in zip(votes, hidden, strict=True)]) > 0.93
    assert belief[1, 1, 1, 1, -1] > 0.9 > 0.1 > belief[-1, -1, -1, -1, 1]
