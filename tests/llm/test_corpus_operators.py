"""Corpus operators against plain versions over small tables that the tests make up."""

import os
import random
import re
import textwrap
from collections import Counter, defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from encore.llm import (
    byte_bpe,
    decontamination,
    jaccard_join,
    licenses,
    personal_data,
    quality_rules,
    repeats,
    token_count,
    toxicity,
)

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD_TEXTS = [
    None, "", " \n\t ", "one", "One two", "é" * 70 + " ß", "a b c d e f g h i j k l m n",
    "x " * 400, "\n\nsame line\nsame line\nSAME line\n", "word" * 4000, "中文 текст \U0001f600 #1 $2",
    "tab\tand\x0bfeed\x0c it's we'll  two  spaces   end ",
]


def tables_words(text, lower=False):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER if lower else {}))


@pytest.fixture(scope="module")
def texts():
    """Random words with copies, near copies and passages that several texts share."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdeéß", k=pick.randint(1, 8))) for _ in range(400)]
    passage = " ".join(pick.choices(vocabulary, k=30))
    made = list(ODD_TEXTS)
    for i in range(60):
        words = pick.choices(vocabulary, k=pick.randint(3, 120))
        made.append(" ".join(words))
        if i % 3 == 0:
            words[len(words) // 2] = "changed"
            made.append(" ".join(words).upper() if i % 2 else " ".join(words))
        if i % 4 == 0:
            made.append(" ".join(words[:9]) + "\n" + passage + " " + " ".join(words[9:]))
        if i % 5 == 0:
            made.append(made[-1])
    return dict(enumerate(made))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts in several partitions, with columns named like those that operators make."""
    rows = [(i, text, 1, None) for i, text in texts.items()]
    schema = "doc_id long, text string, id int, spans string"
    return spark.createDataFrame(rows, schema).repartition(5).cache()


def test_byte_bpe_equals_the_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks=byte_bpe.parse_ranks(ranks))
    coded = docs.select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    for row in coded.withColumn("back", byte_bpe.decode(F.col("ids"), ranks)).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.back) == text.encode()


def test_token_counts_equal_the_library(spark, docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    vocabulary, library = token_count.read_vocabulary(path), Tokenizer.from_file(path)
    more = {1000: "a <|endoftext|> b<|startoftext|>", 1001: "ΑΣ ΟΔΟΣ İ \x1c x"}
    rows = docs.select("doc_id", "text").unionAll(
        spark.createDataFrame(list(more.items()), "doc_id long, text string"))
    for row in rows.withColumn("n", token_count.count_tokens(F.col("text"), vocabulary)).collect():
        assert row.n == len(library.encode(row.text or "", add_special_tokens=False).ids)


def test_quality_measurements(docs, texts):
    for row in quality_rules.measure(docs).collect():
        text = texts[row.doc_id] or ""
        words = tables_words(text)
        seen = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1
                    for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if tables_words(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_ablation_counts_what_one_rule_removes(docs):
    rows = quality_rules.ledger(docs).cache()
    got = {r.rule: (r.n_failed, r.n_removed_alone) for r in quality_rules.ablation(rows, "web").collect()}
    bits = [row.failed for row in rows.collect()]
    for rule in quality_rules.RULES:
        bit = quality_rules.rule_bit(rule)
        assert got[rule] == (sum(b & bit > 0 for b in bits), sum(b == bit for b in bits))


def test_benchmark_windows(spark, docs, texts):
    items = [("1", texts[12]), ("2", "One TWO"), ("3", None), ("4", "..."), ("5", "one"),
             ("6", texts[12]), ("7", " ".join((texts[20] or "").split()[2:14]))]
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = defaultdict(set)
    for item, text in items:
        found = re.findall(word, (text or "").translate(LOWER))
        for i in range(max(len(found) - 9, 1) if found else 0):
            windows[tuple(found[i:i + 10])].add(item)
    table = spark.createDataFrame(items, "item_id string, text string")
    for row in decontamination.find_items(docs, table).collect():
        found = re.findall(word, (texts[row.doc_id] or "").translate(LOWER))
        hit, held = set(), set()
        for window, owners in windows.items():
            for i in range(len(found) - len(window) + 1):
                if tuple(found[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    held |= owners
        assert (row.n_words, row.n_hit, row.item_ids) == (len(found), len(hit), sorted(held))
    none = decontamination.find_items(docs, table.limit(0))
    assert none.filter("n_hit > 0").count() == 0 and none.count() == len(texts)


def test_benchmark_passage_with_greek_capitals(spark):
    """The lower case of a capital sigma depends on the letters around it."""
    text = "Α.Σ. Ο.Σ. Ε.Σ. Α.Σ. Ο.Σ. Ε.Σ."
    docs = spark.createDataFrame([(1, f"{text} x"), (2, "x")], "doc_id long, text string")
    items = spark.createDataFrame([("1", text)], "item_id string, text string")
    found = {row.doc_id: row.item_ids for row in decontamination.find_items(docs, items).collect()}
    assert found == {1: ["1"], 2: []}


def brute_components(texts):
    """Shingle sets and smallest reachable ids, from comparing every text with every other."""
    sets, component = {}, {}
    for i, text in texts.items():
        words = tables_words(text, lower=True)
        size = min(5, len(words))
        sets[i] = {tuple(words[j:j + size]) for j in range(len(words) - size + 1) if words}
        component[i] = i
    for a in texts:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    return sets, component


def test_near_duplicate_components(docs, texts):
    sets, component = brute_components(texts)
    assert len(set(component.values())) < len(texts) - 10
    for row in jaccard_join.near_duplicates(docs).collect():
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), component[row.doc_id])


def test_texts_around_one_common_passage(spark):
    """Similarities lie just below and above the limit, in texts of many lengths."""
    pick = random.Random(3)
    passage = [f"common{i}" for i in range(60)]
    own = [[f"own{i}x{j}" for j in range(pick.randint(0, 24))] for i in range(90)]
    texts = {i: " ".join(passage[pick.choice([0, 0, 3]):] + words) for i, words in enumerate(own)}
    sets, component = brute_components(texts)
    assert 5 < len(set(component.values())) < 85
    made = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(made).collect()}
    assert found == component


def test_near_copies_of_a_later_text_do_not_all_meet(spark, monkeypatch):
    """Copies that are only similar to their original are joined through it, not pair by pair."""
    pick = random.Random(4)
    original = [f"word{i}" for i in range(200)]
    texts = {120: " ".join(original)}
    for i in range(120):
        changed = {pick.randrange(k, k + 40) for k in range(5, 200, 50)}
        texts[i] = " ".join(f"own{i}x{k}" if k in changed else word for k, word in enumerate(original))
    met = []

    def counted(pairs, sets, percent, linked=jaccard_join.linked):
        pairs = pairs.checkpoint()
        met.append(pairs.count())
        return linked(pairs, sets, percent)

    monkeypatch.setattr(jaccard_join, "linked", counted)
    made = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(made).collect()}
    assert found == dict.fromkeys(texts, 0)
    assert sum(met) < 5 * len(texts)


@pytest.mark.parametrize("unit", [repeats.WORDS, repeats.BYTES], ids=["words", "bytes"])
def test_repeats_go_from_later_documents(docs, texts, unit):
    size, first, units = unit.window, {}, {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        units[i] = tuple(re.findall(rb"[^\x20\x09-\x0D]+", data)) if unit.words else data
        for j in range(len(units[i]) - size + 1):
            first.setdefault(units[i][j:j + size], i)
    removed = 0
    for row in repeats.remove_repeats(docs, unit).collect():
        own = units[row.doc_id]
        gone = {k for j in range(len(own) - size + 1) if first[own[j:j + size]] < row.doc_id
                for k in range(j, j + size)}
        kept = [part for k, part in enumerate(own) if k not in gone]
        assert bytes(row.kept) == (b" ".join(kept) if unit.words else bytes(kept))
        assert (row.n_units, row.n_removed) == (len(own), len(gone))
        assert row.n_spans == sum(k - 1 not in gone for k in gone)
        removed += len(gone)
    assert removed > 0


def test_personal_data_formats_and_redaction(spark):
    # Made-up addresses and numbers, valid and not.
    rows = {
        1: "a@b.c_x@d.e and 1.2.3.4.5.6.7.8, 999.1.1.1 or 01.2.3.4",
        2: "é +1 (555) 010-0123-- x 4111 1111 1111 1111é 4111-1111-1111-1112 +12",
        3: None, 4: "", 5: "1" * 30000 + " a" * 3, 6: "a." * 20000 + "@x.y",
    }
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    found = {row.doc_id: row.fixed for row in personal_data.find_personal_data(docs).collect()}
    shown = {i: [(s.kind, (rows[i] or "")[s.start:s.end]) for s in spans]
             for i, spans in found.items()}
    assert shown[1] == [("email", "a@b.c"), ("email", "_x@d.e"), ("ip", "1.2.3.4"),
                        ("ip", "5.6.7.8"), ("ip", "01.2.3.4")]
    assert shown[2] == [("phone", "+1 (555) 010-0123"), ("card", "4111 1111 1111 1111")]
    assert shown[3] == shown[4] == shown[5] == [] and len(shown[6]) == 1
    spans = F.transform(F.array(F.lit(2), F.lit(3)), lambda i: F.struct(
        i.alias("start"), (i + 2).alias("end"), F.lit("ip").alias("kind")))
    cut = spark.createDataFrame([("é 12345",)], "text string").select(
        personal_data.redact(F.col("text"), spans))
    assert cut.first()[0] == "é [ip]45"  # the second span ends one later


def test_personal_data_that_the_trees_select(spark):
    """Made-up numbers and keys, most with a name before them, among codes that are none."""
    pick = random.Random(4)

    def digits(n):
        return "".join(pick.choices("0123456789", k=n))

    def key():
        return "ghp_" + "".join(pick.choices("abcdefghijkABCDEFGHIJK0123456789", k=36))

    makers = {
        "phone": ("phone: ", lambda: f"({digits(3)}) {digits(3)}-{digits(4)}"),
        "identity": ("SSN: ", lambda: f"{digits(3)}-{digits(2)}-{digits(4)}"),
        "account": ("IBAN: ", lambda: f"DE{digits(2)} {digits(4)} {digits(4)} {digits(4)} {digits(4)} "
                                      f"{digits(2)}"),
        "secret": ("token = ", key)}
    made = [(kind, name if i % 8 else "see ", make()) for kind, (name, make) in makers.items()
            for i in range(80)]
    others = [f"in {digits(2)} {digits(3)} {digits(3)} parts, build{digits(9)}" for _ in range(300)]
    texts = [f"Text, {name}{value} and more" for _, name, value in made] + others
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: {(s.kind, texts[row.doc_id][s.start:s.end]) for s in row.spans}
             for row in personal_data.find_personal_data(docs).collect()}
    for i, (kind, _, value) in enumerate(made):
        assert (kind, value) in found[i], texts[i]
    assert sum(bool(found[i]) for i in range(len(made), len(texts))) <= 0.1 * len(others)


def test_license_notices():
    found = list(licenses.find_notices("Some text. Licensed under the apache license, version 2.0.\n"
                                       "Released under the MIT License.\nNo licence here.", 0.8))
    assert [row[0] for row in found] == ["Apache-2.0", "MIT"]
    assert not list(licenses.find_notices(None, 0.8))


@pytest.mark.parametrize("name, text", [
    ("MIT", licenses.MIT), ("ISC", licenses.ISC), ("GPL-3.0", licenses.gnu_header("3")),
    ("BSD-3-Clause", f"{licenses.BSD_3}\n\n{licenses.AS_IS}"),
    ("BSD-2-Clause", f"{licenses.BSD_2}\n\n{licenses.AS_IS}")])
@pytest.mark.parametrize("width", [40, 72, 10_000])
def test_license_texts_however_wrapped(name, text, width):
    text = text.replace("copyright holder", "Example Company").replace("AUTHORS", "WRITERS")
    file = f"Copyright 2020 Example\n\n{textwrap.fill(text, width)}\n\nimport example\n"
    for copies in (1, 2):
        found = list(licenses.find_notices(file * copies, 0.8))
        assert [row[0] for row in found] == [name] * copies
        assert all(score > 0.9 for _, score, _ in found)


@pytest.mark.parametrize("text, name", [
    *((notice, name) for name, notice in licenses.cc_notices()),
    ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
    ("It is licensed under the GNU Affero General Public License, version 3.", "AGPL-3.0"),
    ("Licensed under the Apache License, Version 1.1.", "Apache-1.1"),
    ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 License.", None),
    ("This project is not licensed under the terms of the MIT license.", None),
    ("This project isn't licensed under the terms of the MIT license.", None),
    ("This project is licensed under the terms of the BSD license.", None),
    ("It is not. This project is licensed under the terms of the MIT license.", "MIT")])
def test_similar_notices_name_their_own_license(text, name):
    found = [row[0] for row in licenses.find_notices(f"Some words before. {text} And after.", 0.8)]
    assert found == ([name] if name else [])


@pytest.mark.parametrize("unit", [repeats.WORDS, repeats.BYTES], ids=["words", "bytes"])
def test_repeats_among_rows_that_share_an_id(spark, unit):
    """Made-up passage; rows of one id keep it, later ids lose it, rows without an id keep all."""
    passage = " ".join(f"passage{i}" for i in range(20))
    texts = [(1, passage), (1, f"{passage} more"), (2, f"start {passage}"), (2, "short"), (2, passage),
             (2, None), (None, passage)]
    docs = spark.createDataFrame([(i, text, 0) for i, text in texts], "doc_id long, text string, id int")
    rows = repeats.remove_repeats(docs, unit).collect()
    kept = sorted((row.doc_id or 0, bytes(row.kept).decode().strip()) for row in rows)
    assert kept == [(0, passage), (1, passage), (1, f"{passage} more"), (2, ""), (2, ""), (2, "short"),
                    (2, "start")]
    assert repeats.remove_repeats(docs.limit(0), unit).count() == 0


def test_toxicity_on_held_out_labels(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").select("doc_id", "toxic")
    rows = docs.join(labels, "doc_id")
    unseen = F.pmod("doc_id", F.lit(3)) == 0
    index = toxicity.fit(docs, labels.filter(~unseen))
    repeated = toxicity.fit(docs.unionAll(docs), labels.unionAll(labels).filter(~unseen))
    assert (list(repeated.ids), repeated.idf) == (list(index.ids), index.idf)
    scored = rows.filter(unseen).select(
        "toxic", toxicity.toxicity(F.col("text"), index)["score"].alias("score")).collect()
    right = sum((row.score >= 0.3) == (row.toxic == 1) for row in scored)
    assert right >= 0.9 * len(scored)
    for vector in index.vectors[:20]:
        every = sorted((round(sum(w * other.get(t, 0) for t, w in vector.items()), 9)
                        for other in index.vectors), reverse=True)[:index.neighbours]
        assert [s for s in every if s > 0] == [s for s, _ in index.nearest(vector)]


def test_toxic_words_of_a_small_language_count(spark):
    """Made-up words: 8 of 308 toxic texts are in the second language."""
    texts = ([(f"one two word{i % 40} badword", 1) for i in range(300)]
             + [(f"one two word{i % 40} fine", 0) for i in range(1200)]
             + [(f"uno dos voz{i % 4} malavoz", 1) for i in range(8)]
             + [(f"uno dos voz{i % 4}", 0) for i in range(60)])
    rows = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)],
                                 "doc_id long, text string, toxic int")
    index = toxicity.fit(rows, rows)
    assert index.score("uno voz9 malavoz")[0] >= 0.3
    assert index.score("uno dos voz1")[0] < 0.3 and index.score("one two fine")[0] < 0.3


def test_pipeline_with_null_and_repeated_ids(spark, scratch):
    """Made-up texts, addresses and labels."""
    passage = " ".join(f"benchmark{i}" for i in range(12))
    copy = " ".join(f"copy{i}" for i in range(30))
    rows = [(None, f"before {passage} after"), (1, f"other {passage} words"), (1, "nothing here"),
            (None, "write to a@b.example"), (None, "or to cc@dd.example now"), (2, "ask e@f.example"),
            (2, "longer text, then g@h.example"), (3, copy), (3, copy), (None, copy), (4, copy),
            (5, None), (None, None)]
    docs = spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("1", passage)], "item_id string, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(5, 0)], "doc_id long, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    done = spark.read.parquet(f"{scratch}/documents.parquet")
    for place, (name, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, done, scratch).write.parquet(f"{scratch}/{place}-{name}")
        done = spark.read.parquet(f"{scratch}/{place}-{name}")
    assert done.columns == docs.columns
    found = Counter((row.doc_id, row.text) for row in done.collect())
    assert found == Counter([
        (1, "nothing here"), (None, "write to [email]"), (None, "or to [email] now"),
        (2, "ask [email]"), (2, "longer text, then [email]"), (3, copy), (5, None), (None, None)])
