"""Word pieces, tokenizer alignment and the filter audit against the libraries and brute force. All texts are made up."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import permutations

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tripflow.llm import filter_audit, jobs, token_alignment, word_pieces

FOLDER = os.environ["TOKENIZER_DIR"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """NULL, empty, blank, repeated and very long texts, odd characters, special tokens, one endless word, ids twice or missing."""
    rng = random.Random(11)
    prose = [" ".join(rng.choices(["Oak", "elm", "it's", "1999", "café", "ash#", "YEW", "fir"], k=rng.randint(1, 120))) for _ in range(40)]
    odd = [None, "", "", " \n\t", "word", "ΑΣ ΣΑΣ İI é", "a<|endoftext|>b <|ENDOFTEXT|><|startoftext|>", "🙂 ﬀ  \x85 中文字", "a ▁ b", "<s> <0x41> </s>"]
    odd += ["ab" * 3000 + "c", "x" * 200, "\n".join(prose) * 20, "  two  spaces ", "\x00 nul"]
    texts = odd + prose + prose[:15] + prose[:5] + odd[:8]
    found = [(k, text, rng.choice(["web", "book", "", None])) for k, text in enumerate(texts)]
    rng.shuffle(found)
    return found + [found[0], (None, prose[0], "web"), (None, None, None), (3, prose[1], "web")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Extra columns have names that the operators use themselves."""
    kind = "doc_id long, text string, source string, fails int, digest string, n_tokens string, part string"
    return spark.createDataFrame([(*r, 1, "x", "y", "z") for r in rows], kind).repartition(5)


def test_word_pieces_equal_the_library(docs, rows):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    expected = []
    for doc_id, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, len(ids), digest(" ".join(map(str, ids))), digest(tokenizer.decode(ids, skip_special_tokens=False))))
    found = map(tuple, word_pieces.encoded(docs, jobs.vocabulary("word_bpe_49k.json")).collect())
    assert Counter(found) == Counter(expected)


def test_scanning_and_heap_merge_alike():
    pieces = word_pieces.WordPieces(jobs.vocabulary("word_bpe_49k.json"))
    rng = random.Random(2)
    for size in (1, 2, 3, 50, 300):
        for letters in ("ab", "thesaurus", "x"):
            parts = [pieces._inner[ord(letter)] for letter in rng.choices(letters, k=size)]
            assert pieces._short(list(parts)) == pieces._long(list(parts))


def brute_alignment(texts):
    """Links by comparing every end of a token with every end of a piece."""
    a_model = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    letters = dict(zip(word_pieces._byte_letters(), range(256)))

    def piece(k):
        name = b_model.id_to_piece(k)
        return bytes([int(name[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", name) else name.replace("▁", " ").encode()

    aligned = []
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in a_model.id_to_token(k)) for k in a]
        b_bytes = [piece(k) for k in b]
        if not text or b"".join(a_bytes) != f" {text}".encode() or b"".join(b_bytes) != f" {text}".encode():
            aligned.append(None)
            continue
        a_ends, b_ends = ([sum(map(len, side[: k + 1])) for k in range(len(side))] for side in (a_bytes[:3000], b_bytes[:3000]))
        if len(a) > 3000:  # too slow for whole sums
            a_ends, b_ends = [], []
            for side, ends in ((a_bytes, a_ends), (b_bytes, b_ends)):
                for token in side:
                    ends.append((ends[-1] if ends else 0) + len(token))
        at = {end: k for k, end in enumerate(b_ends)}
        links = [(k, at[end]) for k, end in enumerate(a_ends) if end in at]
        cuts = [(-1, -1), *links]
        groups = ";".join(
            ",".join(map(str, a[i + 1 : k + 1])) + "|" + ",".join(map(str, b[j + 1 : m + 1])) for (i, j), (k, m) in zip(cuts, links)
        )
        aligned.append((len(a), len(b), len(links), [(a[k], b[m]) for k, m in links], digest(groups)))
    counts = Counter(pair for found in aligned if found for pair in found[3])
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)
    for found in aligned:
        if not found:
            yield (0, 0, 0, 0, 0, 0, "")
        else:
            n_a, n_b, n, links, groups = found
            yield (n_a, n_b, n, n, sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links), groups)


def test_alignment_equals_brute_force(docs, rows, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK", 500)  # so that there are several blocks
    found = token_alignment.alignments(docs, jobs.vocabulary(), jobs.vocabulary("piece_bpe_32k.model"))
    expected = [(doc_id, *measures) for (doc_id, _, _), measures in zip(rows, brute_alignment([text for _, text, _ in rows]))]
    assert sum(e[1] > 0 for e in expected) > 50
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def brute_audit(rows, labels):
    least = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            least[text or ""] = min(least.get(text or "", doc_id), doc_id)
    judged = []
    for doc_id, text, source in rows:
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(found) < 50,
            "B": 100 * len(set(found)) < 65 * len(found),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and least[text] < doc_id,
        }
        judged.append((source or "", {f for f, failed in fails.items() if failed}, *labels.get(doc_id, (0, 0))))
    shapley = Counter()
    for part in {j[0] for j in judged}:
        mine = [j for j in judged if j[0] == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [j for j in left if name in j[1]]
                shapley[part, name] += len(gone)
                before = [j for j in mine if name in j[1] and j[1] & set(order[: step - 1])]
                left = [j for j in left if name not in j[1]]
                only = sum(j[1] == {name} for j in mine)
                yield [part, "".join(order), step, len(left), len(gone), len(before), only, sum(j[2] for j in gone), sum(j[3] for j in gone)], shapley


def test_filter_audit_equals_brute_force(spark, docs, rows):
    labels = {k: (k % 2, k % 3 == 0) for k in range(0, 60)}
    table = spark.createDataFrame([(k, *map(int, v)) for k, v in labels.items()] + [(None, 1, 1), (61, None, None)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit(filter_audit.verdicts(docs), table).collect()
    expected = [(line, shapley) for line, shapley in brute_audit(rows, labels)]
    expected = {tuple(line) + (shapley[line[0], line[1][line[2] - 1]],) for line, shapley in expected}
    assert len(found) == len(expected) == 600 * len({r[2] or "" for r in rows})
    assert {tuple(r) for r in found} == expected


def test_tries_keep_the_smallest_id_of_each_text():
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 9))).encode() for _ in range(2000)]
    trie = filter_audit.Trie()
    ends = [trie.insert(text, k) for k, text in reversed(list(enumerate(texts)))][::-1]
    assert [end.least for end in ends] == [texts.index(text) for text in texts]


def test_empty_tables(docs):
    labels = docs.sparkSession.createDataFrame([], "doc_id long, quality int, toxic int")
    assert word_pieces.encoded(docs.limit(0), jobs.vocabulary("word_bpe_49k.json")).count() == 0
    assert token_alignment.alignments(docs.limit(0), jobs.vocabulary(), jobs.vocabulary("piece_bpe_32k.model")).count() == 0
    assert filter_audit.audit(filter_audit.verdicts(docs.limit(0)), labels).count() == 0
