"""Operators on documents against plain Python, over rows made up for the tests."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm import cutting_stock, language_id, mixing, near_duplicates, packing, quality_model, quality_rules, token_counts, toxicity
from llm.tokens import encoder

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, toxicity string"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_texts():
    """Random words with repeats, copies, edits and the odd cases."""
    rnd = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "ß%", "a|b", "THE", "the", " x"]
    texts = [None, "", " \n\t ", "one", "One", "a b c d", "A B c d", "x " * 9000, "\n\n", "no line end\n"]
    for _ in range(40):
        base = rnd.choices(vocabulary, k=rnd.randrange(5, 160))
        texts.append(" ".join(base))
        for _ in range(rnd.randrange(4)):
            edited = list(base)
            for _ in range(rnd.randrange(5)):
                edited[rnd.randrange(len(edited))] = rnd.choice(vocabulary)
            texts.append((" " if rnd.random() < 0.8 else "\n").join(edited))
    line = " ".join(rnd.choices(vocabulary, k=12))
    return texts + ["\n".join([line, f"own {i} words", line, ""]) for i in range(9)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, ["b", "a", None][i % 3], None if i % 7 == 0 else 5, "", "") for i, t in enumerate(made_texts())]
    return spark.createDataFrame(rows + rows[:2], SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def counts_by_hand(text):
    words, lines, marked = words_of(text), (text or "").split("\n"), set()
    windows = collections.Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    for i in range(len(words) - 2):
        if windows[tuple(words[i : i + 3])] > 1:
            marked |= {i, i + 1, i + 2}
    full = [x for x in lines if words_of(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(full) - len(set(full)), len(marked))


def test_quality_counts(docs, empty):
    found = quality_rules.check_quality(docs).collect()
    texts = made_texts()
    assert len(found) == len(texts) + 2
    for r in found:
        n = counts_by_hand(texts[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == n, r["doc_id"]
        assert r["base_failed"] == (n[0] < 50 or 100 * n[4] > 50 * n[0])
    assert quality_rules.check_quality(empty).count() == 0


def test_common_lines_leave_all_documents_but_one(spark):
    menu = "Home 12 " + " ".join(f"menu{c}{d}" for c in "abcdef" for d in "abcdef")
    own = [" ".join(f"{'abcdefgh'[i]}x{'y' * k}" for k in range(60)) for i in range(8)]
    rows = [(i, f"{menu.upper().replace('12', '99') if i else menu}\n\n{t}", None, "s", 1, "", "") for i, t in enumerate(own)]
    rows.append((20, menu + "\n" + " ".join(f"zx{'y' * k}" for k in range(15)), None, "s", 1, "", ""))
    kept = quality_rules.keep_good(spark.createDataFrame(rows, SCHEMA), min_documents=3)
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {i: f"{menu}\n\n{t}" if i == 0 else f"\n{t}" for i, t in enumerate(own)}


def test_common_lines_go_whatever_the_size_of_the_host(spark):
    notice = "All rights reserved by the owner of this site"
    rows = [(i, f"{notice}\nown{'x' * i} text", None, "small", 1, "", "") for i in range(10)]
    rows += [(100 + i, f"{notice if i < 10 else ''}\nown{'x' * i} text", None, "large", 1, "", "") for i in range(600)]
    rows += [(1000 + i, f"{notice}\nown{'x' * i} text", None, "rare", 1, "", "") for i in range(9)]
    found = quality_rules.check_quality(spark.createDataFrame(rows, SCHEMA)).where("lost_words > 0").collect()
    assert {r["doc_id"]: (r["common_lines"], r["lost_words"]) for r in found} == {i: ([0], 9) for i in [*range(1, 10), *range(101, 110)]}


def test_near_duplicates(docs, empty):
    texts, sets = made_texts(), {}
    for i, t in enumerate(texts):
        w = words_of("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in range(len(sets)):
        for i in sets:
            for j in sets:
                if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[root[i]] == root[i] for i in root):
            break
    found = near_duplicates.group_near_duplicates(docs).collect()
    assert len(found) == len(texts) + 2
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), root[i]) for i in sets}
    kept = near_duplicates.keep_one_of_each(docs)
    assert sorted(r["doc_id"] for r in kept.select("doc_id").collect()) == sorted(i for i in root if root[i] == i)
    assert kept.columns == docs.columns
    assert near_duplicates.group_near_duplicates(empty).count() == 0


def test_frequent_shingles_are_indexed_in_pairs(docs, monkeypatch, spark):
    """Groups of edited copies around the limit, with nearly every shingle frequent."""
    monkeypatch.setattr(near_duplicates, "FREQUENT", 2)
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    rnd, base, rows = random.Random(3), [f"v{i}" for i in range(120)], []
    for i in range(60):
        text = list(base)
        for _ in range(rnd.randrange(1, 6)):
            text[rnd.randrange(120)] = f"e{rnd.randrange(40)}"
        rows.append((i, " ".join(text), None, "s", 1, "", ""))
    sets = {r[0]: {tuple(r[1].split()[k : k + 5]) for k in range(116)} for r in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == root


def test_targets():
    assert mixing.fill([10, 100, 1000], [5, 2, 1], 3, 1110) == pytest.approx([30, 300, 780])
    assert mixing.fill([0, 0], [1, 1], 3, 0) == [0, 0]


def test_mix(docs, empty):
    mixed = mixing.plan_mix(docs).collect()
    for r in mixed:
        assert r["size"] == len(words_of(r["text"])) and 0 <= r["taken"] <= 3 * r["size"]
    for name in ("a", "b", None):
        rows = [r for r in mixed if r["source"] == name]
        assert abs(sum(r["taken"] for r in rows) - rows[0]["target"]) <= max(r["size"] for r in rows)
    assert sorted(map(str, mixed)) == sorted(map(str, mixing.plan_mix(docs.repartition(5)).collect()))
    out = mixing.mix_sources(docs)
    assert out.columns == docs.columns and out.count() == sum(r["repeats"] for r in mixed)
    assert mixing.plan_mix(empty).count() == 0


def test_chunks_give_the_same_tokens():
    encode, rnd = encoder(tokenizer()), random.Random(1)
    letters = [*"ab éß1!'s  \n\t<|", "the ", "<|endoftext|>", "　", "😀", "don't ", "x" * 30]
    for _ in range(400):
        text = "".join(rnd.choices(letters, k=rnd.randrange(200)))
        parts = encode.encode(text, chunk=rnd.choice([5, 20, 60]), overlap=rnd.choice([2, 5, 9]))
        assert np.concatenate([*parts]).tolist() == encode.library.encode(text, add_special_tokens=False).ids


def test_token_counts(docs, empty):
    library = encoder(tokenizer()).library
    for r in token_counts.count_tokens(docs.select("doc_id", "text", F.col("text").alias("again")), tokenizer()).collect():
        n = len(library.encode(r["again"] or "", add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len((r["again"] or "").encode()), n, n > 1024)
    assert token_counts.count_tokens(empty, tokenizer()).count() == 0


def test_bins_hold_every_item():
    rnd = np.random.default_rng(0)
    for n in (0, 1, 30, 4000):
        demand = rnd.multinomial(n, rnd.dirichlet(np.ones(64)))
        held = np.zeros(64, int)
        for bins, pattern in cutting_stock.fill_bins(demand, 64):
            assert sum(size * k for size, k in pattern.items()) <= 64
            for size, k in pattern.items():
                held[size - 1] += bins * k
        assert (held == demand).all()


def test_packing(docs, empty):
    library, texts = encoder(tokenizer()).library, made_texts()
    pieces = packing.pack(docs, tokenizer()).collect()
    by_sequence, tokens = collections.defaultdict(list), collections.Counter()
    for r in pieces:
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [0]
        part = np.array(ids[r["start"] : r["start"] + r["length"]], "<u4")
        assert (zlib.crc32(part.tobytes()), len(ids), len(part)) == (r["ids_crc32"], r["doc_tokens"], r["length"])
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
        tokens[r["doc_id"]] += r["length"]
    for i, t in enumerate(texts):
        assert tokens[i] == (2 if i < 2 else 1) * (len(library.encode(t or "", add_special_tokens=False).ids) + 1)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert sum(tokens.values()) > 0.9 * 1024 * (len(by_sequence) - 1)
    assert packing.pack(empty, tokenizer()).count() == 0


def test_pair_products_in_linear_time():
    rnd = np.random.default_rng(1)
    x, v, w = rnd.normal(size=(5, 6)), rnd.normal(size=(6, 3)), rnd.normal(size=6)
    model = quality_model.FactorisationMachine(np.zeros(6), np.ones(6), 0.5, w, v)
    by_hand = [0.5 + r @ w + sum(v[i] @ v[j] * r[i] * r[j] for i in range(6) for j in range(i)) for r in np.clip(x, -5, 5)]
    assert model.score(x) == pytest.approx(1 / (1 + np.exp(-np.array(by_hand))))


def test_quality_model_on_held_out_documents(spark, data_dir, empty):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").withColumn("held", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = quality_model.train(docs, labels.where("not held").select("doc_id", F.col("quality").alias("label")))
    rows = quality_model.score(docs, model).join(labels.where("held"), "doc_id").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.93 * len(rows)
    assert quality_model.train(empty, labels.select("doc_id", F.col("quality").alias("label"))) is None
    assert quality_model.score(empty, model).count() == 0


def test_toxicity_on_held_out_documents(spark, data_dir, docs, empty):
    folder = f"{data_dir}/sf0.1"
    tables = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    chain = toxicity.train(tables[0], tables[1].where("doc_id % 4 != 0"))
    rows = toxicity.score(tables[0], chain).join(tables[1].where("doc_id % 4 = 0"), "doc_id").collect()
    toxic = [r["rejected"] for r in rows if r["toxic"]]
    assert sum(toxic) >= 0.75 * len(toxic)
    assert sum(r["rejected"] for r in rows if not r["toxic"]) <= 0.005 * len(rows)
    assert toxicity.keep_civil(docs, chain).columns == docs.columns
    assert toxicity.train(empty, tables[1]) is None and toxicity.score(docs, None).where("rejected").count() == 0


def test_kinds_of_toxic_texts():
    # Made-up texts: two groups that share no term but the last one, and a row without terms.
    x = np.zeros((9, 7))
    x[:4, :3], x[4:8, 3:6], x[:8, 6] = 1, 1, 1
    x[0, 0] = x[5, 4] = 0
    found = toxicity.kinds_of(x, 2)
    assert (found.sum(axis=1) == 1).all() and len({*found[:4, 0]}) == len({*found[4:8, 0]}) == 1 and found[0, 0] != found[4, 0]
    assert toxicity.kinds_of(x[:1], 2).sum() == 1


def test_languages_on_held_out_documents(spark, data_dir, docs, empty):
    known = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = language_id.train(known.where("doc_id % 3 != 1"))
    rows = language_id.identify(known, found).join(known.where("doc_id % 3 = 1"), "doc_id").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in rows) >= 0.97 * len(rows)
    odd = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(docs, found).collect()}
    assert [odd[i] for i in range(3)] == ["und"] * 3 and odd[3] in found.languages
    assert language_id.identify(empty, language_id.train(empty)).count() == 0


def test_more_languages_than_a_mask_has_bits(spark):
    rnd = random.Random(3)
    words = {f"l{i:03}": ["".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(6)] for i in range(130)}
    rows = [(i, " ".join(rnd.choices(w, k=60)), lang, "", 1, "", "") for i, (lang, w) in enumerate(words.items())]
    known = spark.createDataFrame(rows, SCHEMA)
    found = language_id.identify(known, language_id.train(known)).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {r[0]: r[2] for r in rows}


def test_languages_of_short_texts(spark):
    rows = [(i, "aber und der weg " * 5, "aa", "", 1, "", "") for i in range(3)] + [(10 + i, "yes the way " * 5, "bb", "", 1, "", "") for i in range(5)]
    known = spark.createDataFrame(rows, SCHEMA)
    short = spark.createDataFrame([(0, "yes", None, "", 1, "", ""), (1, "der", None, "", 1, "", ""), (2, "q", None, "", 1, "", "")], SCHEMA)
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.identify(short, language_id.train(known)).collect()}
    assert found == {0: ("bb", 1.0), 1: ("aa", 1.0), 2: ("bb", 0.0)}
