"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tripflow.llm import (
    decontamination,
    line_templates,
    packing,
    quality_rules,
    secret_scan,
    simhash,
    text_quality,
    token_counts,
    tokens,
    toxicity,
    url_reputation,
)
from tripflow.llm.components import components
from tripflow.llm.jobs import vocabulary

SYLLABLES = ["ra", "to", "mi", "len", "os", "ka", "dur", "vi", "sen", "pol", "ter", "un"]


def prose(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    """Invented texts: NULL, empty, one word, repeated rows, odd characters, a very long one, and ordinary ones."""
    rng = random.Random(3)
    long = "\n".join(prose(rng, 40) for _ in range(400))
    texts = [None, "", " \n\t ", "word", "Ünïcödé\u2028\x85 ﬀ 🙂 <|endoftext|>", long, long + " end", "a\n\na\na b"]
    rows = [(k, t) for k, t in enumerate(texts + [prose(rng, 80) for _ in range(12)])]
    return rows + [rows[3], (None, prose(rng, 30)), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, odd_rows):
    """Extra columns have names that the operators use themselves."""
    rows = [(*r, "x", 1) for r in odd_rows]
    return spark.createDataFrame(rows, "doc_id long, text string, toxicity string, n_dropped int").repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(k, k % 2, (k // 2) % 2) for k in range(20)] + [(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, None), (2, ""), (3, "two words")], "item_id long, text string")


def operators(docs, labels, benchmark):
    yield "rules", quality_rules.judged(docs, labels)
    yield "fingerprints", simhash.near_duplicates(docs)
    yield "packing", packing.pack(docs, vocabulary())
    yield "leaks", decontamination.contaminated(docs, benchmark)
    yield "secrets", secret_scan.scan(docs, secret_scan.fit(docs))
    yield "lines", line_templates.without_recurring_lines(docs)
    yield "tokens", token_counts.section_tokens(docs, vocabulary())
    yield "quality", text_quality.with_scores(docs, text_quality.fit(docs, labels))
    yield "toxicity", toxicity.with_scores(docs, toxicity.fit(docs, labels))


def test_odd_rows_give_a_row_for_each_document(docs, labels, benchmark, odd_rows):
    ids = Counter(r[0] for r in odd_rows)
    for name, result in operators(docs, labels, benchmark):
        found = Counter(r["doc_id"] for r in result.collect())
        assert (found == ids if name not in ("packing", "leaks", "tokens") else set(found) == (set(ids) if name != "leaks" else set())), name


def test_empty_tables_give_empty_results(docs, labels, benchmark):
    for name, result in operators(docs.limit(0), labels.limit(0), benchmark.limit(0)):
        assert result.count() == 0, name


def test_fingerprints_and_links_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centre = rng.integers(0, 2**63, 6, dtype=np.uint64)
    prints = {int(c) ^ sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(0, 6)))) for c in centre for _ in range(60)}
    values = np.array(sorted(prints), np.uint64)
    rows = spark.createDataFrame([(k, int(v)) for k, v in enumerate(values.view(np.int64))], "node long, print long")
    monkeypatch.setattr(simhash, "TILE", 16)  # so that groups are cut into tiles
    roots = {r["node"]: r["root"] for r in components(simhash.linked(rows, 4)).collect()}
    near = np.bitwise_count(values[:, None] ^ values) <= 4
    expected = np.arange(len(values))
    while (new := np.array([expected[row].min() for row in near])).tolist() != expected.tolist():
        expected = new
    assert [roots.get(k, k) for k in range(len(values))] == expected.tolist()


def test_packing_is_exact_and_tight(docs, odd_rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), vocabulary(), capacity=64).collect()
    for doc_id, text in {r[0]: r[1] for r in odd_rows if r[0] is not None}.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        mine = sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows if r["doc_id"] == doc_id)
        assert [m[1] for m in mine] == np.cumsum([0, *[m[2] for m in mine]])[:-1].tolist() and sum(m[2] for m in mine) == len(ids)
        assert all(m[3] == zlib.crc32(ids[m[1] : m[1] + m[2]].tobytes()) for m in mine)
        assert all(m[2] == 64 for m in mine[1:])
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == np.cumsum([0, *[p[1] for p in parts]])[:-1].tolist() and sum(parts[-1]) <= 64


def test_end_of_text_is_one_token():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = tokens.Encoder(vocabulary())
    for text in ["one<|endoftext|>two", "<|endoftext|>", "one \n <|endoftext|><|endoftext|>  two ", "<|endoftext|", "é<|endoftext|>\n\n"]:
        ids = encoder.ids(text)
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.widths[ids].sum() == len(text.encode())


def test_plan_uses_every_piece_once():
    rng = random.Random(5)
    for _ in range(30):
        counts = {rng.randint(1, 50): rng.randint(1, 30) for _ in range(rng.randint(1, 20))}
        used = Counter()
        patterns = packing.plan(counts, 50)
        for lengths, times in patterns:
            assert sum(lengths) <= 50 and times > 0
            for length in lengths:
                used[length] += times
        assert used == Counter(counts)
        total = sum(length * n for length, n in counts.items())
        assert sum(times for _, times in patterns) <= 1.25 * total / 50 + 2


def test_reordered_benchmark_parts_are_found(spark):
    rng = random.Random(7)
    item = prose(rng, 40).split()
    other = prose(rng, 60)
    texts = [
        f"{other} {' '.join(item)} {other}",
        f"{' '.join(item[20:])}, {other} {' '.join(item[:20]).upper()}",
        f"{other} {' '.join(item[:20])}",
        other,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(9, " ".join(item))], "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]): (r["coverage"], r["n_tiles"]) for r in decontamination.contaminated(docs, items).collect()}
    assert found == {(0, 9): (1.0, 1), (1, 9): (1.0, 2)}


def test_leaks_without_an_id_take_no_clean_documents_along(spark, tmp_path):
    rng = random.Random(8)
    item, clean = prose(rng, 40), [prose(rng, 60) for _ in range(4)]
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leak = f"{prose(rng, 30)} {item}"
    rows = [(None, leak), (None, leak), (None, None), (7, f"{item} {prose(rng, 9)}"), (8, clean[0]), *((None, text) for text in clean)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert Counter(map(tuple, left)) == Counter([(None, None), (8, clean[0]), *((None, text) for text in clean)])


def test_lines_with_variable_fields_share_a_template(spark):
    rng = random.Random(9)
    rows = [(k, f"{prose(rng, 30)}\nPage {k} of the printed yearly report by office {k * 7}\n{prose(rng, 30)}") for k in range(8)]
    copy = "\n".join(prose(rng, 12) for _ in range(4))
    rows += [(100 + k, copy) for k in range(7)]  # copies of one document are no boilerplate
    found = {r["doc_id"]: r for r in line_templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for doc_id, text in rows:
        expected = text if doc_id >= 100 else "\n".join(line for line in text.split("\n") if not line.startswith("Page"))
        assert found[doc_id]["text"] == expected and found[doc_id]["n_dropped"] == (doc_id < 100)


def test_copies_lose_only_what_recurs_far_beyond_them(spark):
    rng = random.Random(10)
    notice = "All rights in this text are reserved by its author"
    rows = [(k, f"{prose(rng, 30)}\n{notice}\n{prose(rng, 30)}") for k in range(30)]
    copy = "\n".join(prose(rng, 12) for _ in range(4))
    rows += [(100 + k, f"{copy}\n{notice}") for k in range(6)]
    found = line_templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"].split("\n") for r in found} == {
        k: [line for line in text.split("\n") if line != notice] + [""] * text.endswith(notice) for k, text in rows
    }


def test_shared_passages_go_from_short_texts_and_from_large_groups_of_copies(spark):
    rng = random.Random(12)
    notice, footer = prose(rng, 60), prose(rng, 12)
    rows = [(k, f"{notice}\n{prose(rng, 50)}") for k in range(12)]
    rows += [(100 + k, f"{prose(rng, 40)}\n{footer}") for k in range(12)]
    copy = [prose(rng, 20).split() for _ in range(4)]
    for k in range(18):  # each copy has other words changed
        changed = [[*line[:k], prose(rng, 1), *line[k + 1 :]] if k % 4 == at else line for at, line in enumerate(copy)]
        rows.append((200 + k, "\n".join([*map(" ".join, changed), footer])))
    found = line_templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"].strip("\n") for r in found} == {
        k: "\n".join(line for line in text.split("\n") if line not in (notice, footer)) for k, text in rows
    }


def test_section_tokens_add_up_and_follow_the_rule(spark, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    total = {r["doc_id"]: r["n"] for r in token_counts.section_tokens(rows, vocabulary(), "most").groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()}
    for r in rows.collect():
        assert total[r["doc_id"]] == len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids)
    begins, widths = np.array([0, 3, 4]), np.array([2, 4, 1])  # the second token has bytes 2 to 5
    assert [token_counts.attribute(begins, widths, rule).tolist() for rule in token_counts.RULES] == [[2, 0, 1], [1, 0, 2], [1, 0, 2]]


def test_statistics_equal_brute_force(docs):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for r in quality_rules.statistics(docs, "text").collect():
        text = r["text"] or ""
        words, lines = word.findall(text), [line for line in text.split("\n") if word.search(line)]
        seen = Counter(zip(words, words[1:], words[2:]))
        covered = {i + j for i in range(len(words) - 2) for j in range(3) if seen[tuple(words[i : i + 3])] > 1}
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


@pytest.fixture(scope="module")
def judged_texts(spark):
    """Invented texts: some are full of signs (low quality), some hold one of three made-up insults (toxic)."""
    rng = random.Random(11)
    rows, marks = [], []
    for k in range(900):
        bad, toxic = rng.random() < 0.3, rng.random() < 0.3
        words = prose(rng, 70).split()
        if toxic:
            words[rng.randrange(70)] = rng.choice(["grumblefink", "snozzler", "blatherpox"])
        rows.append((k, ("*** " if bad else " ").join(words)))
        marks.append((k, int(not bad), int(toxic)))
    schema = "doc_id long, quality int, toxic int"
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(marks, schema)


def accuracy(scored, labels, column, label):
    held = scored.join(labels.withColumnRenamed(label, "truth").select("doc_id", "truth"), "doc_id").where("crc32(cast(doc_id as string)) % 5 = 0")
    return held.agg(F.avg(((F.col(column) >= 0.5).cast("int") == F.col("truth")).cast("int"))).first()[0]


def test_classifiers_are_right_on_held_out_documents(judged_texts):
    docs, labels = judged_texts
    assert accuracy(text_quality.with_scores(docs, text_quality.fit(docs, labels)), labels, "quality", "quality") > 0.97
    assert accuracy(toxicity.with_scores(docs, toxicity.fit(docs, labels)), labels, "toxicity", "toxic") > 0.97
    kept = quality_rules.judged(docs, labels).withColumn("kept", F.col("kept").cast("double"))
    assert accuracy(kept, labels, "kept", "quality") > 0.97


def test_repeated_words_outweigh_a_passing_mention(spark):
    """Made-up texts: clean ones hold the made-up insult once, toxic ones four times with other endings."""
    endings = ["", "er", "ing", "ish"]
    rows = [(k, " ".join(["calm words", *(f"snarglo{e}" for e in endings[: 1 + 3 * (k % 2)]), f"end{k}"])) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k, _ in rows], "doc_id long, toxic int")
    scores = toxicity.with_scores(docs, toxicity.fit(docs, labels)).select("doc_id", "toxicity").collect()
    assert [r["doc_id"] for r in scores if (r["toxicity"] >= 0.5) != r["doc_id"] % 2] == []


def test_nearest_examples_equal_all_cosines():
    rng = np.random.default_rng(2)
    vectors = rng.random((300, 40)) * (rng.random((300, 40)) < 0.1)
    vectors = vectors[vectors.any(axis=1)]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    examples, term = np.nonzero(vectors)
    index = toxicity.Index(np.arange(len(vectors)), np.zeros(len(vectors)), examples, term, vectors[examples, term])
    for query in vectors[:40]:
        terms = np.flatnonzero(query)
        near, cosine = index.nearest(terms, query[terms], 7)
        assert np.allclose(cosine, np.sort(vectors @ query)[::-1][: len(cosine)])
        assert np.allclose(vectors[index.ids[near]] @ query, cosine)


def test_field_finds_values_that_no_pattern_names(spark):
    """The credentials are made up for this test."""
    rng = random.Random(13)
    value = lambda k: hashlib.sha256(str(k).encode()).hexdigest()[:24].upper()
    texts = [f"{prose(rng, 25)} password={value(k)} {prose(rng, 25)}" if k % 3 == 0 else prose(rng, 50) for k in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = secret_scan.fit(docs)
    new = [f"{prose(rng, 25)} passphrase={value(k)} {prose(rng, 25)}" for k in range(1000, 1020)] + [prose(rng, 50) for _ in range(20)]
    found = secret_scan.scan(spark.createDataFrame(list(enumerate(new)), "doc_id long, text string"), model).collect()
    hits = [any(s["kind"] == "field" and value(1000 + r["doc_id"]) in new[r["doc_id"]][s["start"] : s["end"]] for s in r["spans"]) for r in found]
    assert sum(hits) >= 18 and not any(r["spans"] for r in found if r["doc_id"] >= 20)


def test_viterbi_equals_all_taggings():
    rng = np.random.default_rng(4)
    model = secret_scan.Model()
    model.steps += rng.normal(size=(3, 3))
    for _ in range(20):
        scores = rng.normal(size=(5, 3)) * 2
        value = lambda tags: scores[range(5), tags].sum() + sum(model.steps[a, b] for a, b in zip((0, *tags), (*tags, 0)))
        best = max(np.ndindex(*[3] * 5), key=value)
        assert tuple(model.tag(scores)) == best
        if not model._may_start(scores).any():
            assert not any(best)


def test_url_rules_and_reputations(spark):
    urls = ["http://A.example.com/en/1", "https://www.example.com/en/", "http://b.org", "no url", None, "x://bad.site.org/a?b", "http://new.site.org/q#/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = [("bad.site.org", 0)] * 60 + [("b.org", 1)] * 60 + [("c.net", 1)] * 60 + [("new.site.org", None), (None, 1)]
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/")]
    rows = url_reputation.judged(pages, spark.createDataFrame(outcomes, "host string, good int"), rules).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in rows[:4]] == [
        ("a.example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("b.org", "", None, "allow"), ("", "", None, "allow")]
    assert rows[5]["verdict"] == "block" and rows[6]["path"] == "/q"


def test_reputations_equal_a_plain_calculation(spark):
    """Made-up outcomes: all good or all bad within a domain, so hosts follow theirs."""
    outcomes = [(f"{h}.{d}", int(good)) for d, good in (("bad.com", 0), ("fine.com", 1), ("dark.gov.uk", 0), ("ok.gov.uk", 1)) for h in "abc" for _ in range(20)]
    outcomes += [("a.fine.com", 0), ("new.bad.com", None), ("new.fine.com", None), ("new.dark.gov.uk", None), ("new.ok.gov.uk", None), ("1.2.3.4:80", None)]
    frame = spark.createDataFrame(outcomes, "host string, good int")

    def parts(host):
        if host[0] == "1":
            return "1.2.3.4", "1.2.3.4"
        labels = host.split(".")
        size = 2 if host.endswith("gov.uk") else 1
        return ".".join(labels[-size - 1 :]), ".".join(labels[-size:])

    def summed(counts, of):
        sums = {}
        for key, (n, k) in counts.items():
            old = sums.get(of(key), (0, 0))
            sums[of(key)] = old[0] + n, old[1] + k
        return sums

    def strength(counts, of):
        spread = room = 0
        for group, (n, k) in summed(counts, of).items():
            members = [c for key, c in counts.items() if of(key) == group and c[0]]
            if members:
                chance = (k + 1) / (n + 2) * (1 - (k + 1) / (n + 2))
                spread += sum(n_i * (k_i / n_i - k / n) ** 2 for n_i, k_i in members) - (len(members) - 1) * chance
                room += (n - sum(n_i**2 for n_i, _ in members) / n - len(members) + 1) * chance
        return 1 / min(max(spread / room if room > 1e-9 else 0, 1e-3), 0.5) - 1

    hosts = summed(dict(enumerate((int(g is not None), g or 0) for _, g in outcomes)), lambda k: outcomes[k][0])
    domains = summed(hosts, parts)
    ends = summed(domains, lambda d: d[1])
    top, middle, low = strength(ends, lambda _: 0), strength(domains, lambda d: d[1]), strength(hosts, parts)
    n, k = summed(ends, lambda _: 0)[0]
    value = (k + 1) / (n + 2)
    for r in url_reputation.reputations(frame).collect():
        p = value
        for (seen, good), pages in ((ends[parts(r["host"])[1]], top), (domains[parts(r["host"])], middle), (hosts[r["host"]], low)):
            p = (p * pages + good) / (seen + pages)
        assert abs(r["reputation"] - p) < 1e-9
    pages = spark.createDataFrame([(h, f"http://{h}/") for h in ("new.bad.com", "new.fine.com", "new.dark.gov.uk", "new.ok.gov.uk")], "page_id string, url string")
    verdicts = {r["page_id"]: r["verdict"] for r in url_reputation.judged(pages, frame, []).collect()}
    assert verdicts == {"new.bad.com": "block", "new.fine.com": "allow", "new.dark.gov.uk": "block", "new.ok.gov.uk": "allow"}
    assert url_reputation.judged(pages.limit(0), frame.limit(0), []).count() == 0
    assert {r["verdict"] for r in url_reputation.judged(pages, frame.limit(0), []).collect()} == {"allow"}


def test_one_text_full_of_keys_gives_few_examples(spark, monkeypatch):
    """The keys are made up."""
    rng, sizes = random.Random(8), []
    keys = " ".join(f"é token = {rng.getrandbits(64):016x} and more" for _ in range(3000)) + " token: ========"
    docs = spark.createDataFrame([(None, keys), (None, keys), (1, prose(rng, 60)), (2, None)], "doc_id long, text string")
    monkeypatch.setattr(secret_scan, "train", lambda rows, tags: sizes.append((len(tags), (tags == secret_scan.BEGIN).any(1).sum())) or secret_scan.Model())
    secret_scan.fit(docs, each=5)
    assert sizes[0][1] == 5 and sizes[0][0] <= 6


def test_stages_keep_the_columns_and_one_of_each_copy(spark, docs, labels, benchmark, tmp_path):
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    columns, rows = docs.columns, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, str(tmp_path))
        assert rows.columns == columns
    ids = [r["doc_id"] for r in rows.collect()]
    assert len([k for k in ids if k in (5, 6)]) <= 1 and ids.count(3) <= 1
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0

def texts_of(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_copies_keep_what_they_share_in_any_row_order(spark, tmp_path):
    """Made-up texts: 30 copies with three lines of their own each, and a notice of three lines in 20 short texts."""
    rng = random.Random(21)
    shared = [prose(rng, 12) for _ in range(40)]
    notice = [prose(rng, 20) for _ in range(3)]
    rows = []
    for k in range(30):
        lines = list(shared)
        for place in rng.sample(range(40), 3):
            lines[place] = prose(rng, 12)
        rows.append((k, "\n".join(lines)))
    rows += [(100 + k, "\n".join([*notice, prose(rng, 50)])) for k in range(20)]
    results = []
    for _ in range(3):
        rng.shuffle(rows)
        found = line_templates.without_recurring_lines(texts_of(spark, rows).repartition(rng.randint(1, 6))).collect()
        results.append({r["doc_id"]: (r["text"], r["n_dropped"]) for r in found})
    assert results[0] == results[1] == results[2]
    assert {k: n for k, (_, n) in results[0].items()} == {k: 0 if k < 100 else 3 for k, _ in rows}


def test_words_that_begin_alike_are_told_apart(spark):
    """Made-up texts, toxic only with one of two words that begin alike; the last ones are in made-up Chinese."""
    rng = random.Random(22)
    pairs = [("underscore", "understand"), ("подушечка", "подушевой"), ("我们坏人说话", "我们好人说话")]
    rows = [(k, f"{prose(rng, 20)} {pairs[k % 3][k // 3 % 2]} {prose(rng, 20)}") for k in range(900)]
    labels = spark.createDataFrame([(k, k // 3 % 2) for k, _ in rows], "doc_id long, toxic int")
    docs = texts_of(spark, rows)
    assert accuracy(toxicity.with_scores(docs, toxicity.fit(docs, labels)), labels, "toxicity", "toxic") > 0.97


def brute_coverage(text, item, size=5):
    """Share of the item's words in tiles, by trying every pair of places for the longest run again and again."""
    split = lambda t: re.findall(r"[ぁ-鿿]|[^\W_ぁ-鿿]+", t.lower())
    a, b = split(text), split(item)
    if len(b) < size:
        return float(len(b) > 2 and any(a[i : i + len(b)] == b for i in range(len(a))))
    used, covered = set(), set()
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n] and i + n not in used and j + n not in covered:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < size:
            return len(covered) / len(b)
        used.update(range(i, i + n))
        covered.update(range(j, j + n))


def test_leaks_equal_brute_force(spark):
    """Made-up items and texts: curly quotes, Chinese, three words, a stock phrase in all, parts in another order."""
    rng = random.Random(23)
    stock = "which of the following is true"
    items = [f"{stock} {prose(rng, 12)}" for _ in range(6)] + ["it is “said” that the old oak fell", "春天来了花都开了我们去看海", "grey owl café", "two words"]
    texts = [f"{prose(rng, 5)} {stock} {prose(rng, 5)}" for _ in range(8)]
    for item in items:
        words = item.split()
        texts += [f"{prose(rng, 3)} {item} {prose(rng, 3)}", " ".join(words[len(words) // 2 :] + words[: len(words) // 2]), item[: len(item) // 2]]
    texts += ['It is "said" that: the old oak fell!', "他说春天来了，花都开了。我们去看海", f"{items[0]} {items[1]}", None, ""]
    found = decontamination.contaminated(texts_of(spark, list(enumerate(texts))), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    found = {(r["doc_id"], r["item_id"]): round(r["coverage"], 6) for r in found.collect()}
    expected = {(k, i): round(c, 6) for k, t in enumerate(texts) for i, item in enumerate(items) if (c := brute_coverage(t or "", item)) >= 0.8}
    assert len(expected) > 12 and found == expected


def test_stages_keep_clashing_columns_and_different_texts_with_one_id(spark, tmp_path):
    """Made-up texts; ids are missing or used twice, and columns have the names of the stages' own."""
    rng = random.Random(24)
    a, b, c = (prose(rng, 60) for _ in range(3))
    rows = [(1, a), (1, b), (None, c), (None, c), (2, c + " end"), (None, None)]
    kind = "doc_id long, text string, toxicity string, n_dropped int, leak string, row int, id int, component_id int"
    docs = spark.createDataFrame([(*r, "t", 7, "l", 8, 9, k) for k, r in enumerate(rows)], kind)
    spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(rng, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
    assert left.dtypes == docs.dtypes
    left = left.collect()
    assert all(r[2:7] == ("t", 7, "l", 8, 9) for r in left)
    texts = [r["text"] for r in left]
    assert texts.count(a) == texts.count(b) == texts.count(None) == 1 and texts.count(c) + texts.count(c + " end") in (1, 2)
    assert texts.count(c) <= 1
