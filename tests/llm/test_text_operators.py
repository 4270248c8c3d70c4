"""Each text operator against a slow, plain version, on small rows with nulls, repeats, ties and odd characters."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyflow.llm import byte_bpe, chat, decontaminate, divergence, language_model, simhash, staging, token_files, toxicity, warc
from keyflow.llm.components import connected_components

TOKENIZERS = os.environ["TOKENIZER_DIR"]
DOCS = "doc_id long, text string, lang string, items string, fingerprint string"  # with names that operators use too
rng = random.Random(5)
VOCABULARY = ["the", "of", "Été", "straße", "a", "x1", "漢字", "over", "İs", "b-c", "und,", "one.", "two", "Three"]


def sentence(n: int) -> str:
    return "".join(rng.choice(VOCABULARY) + rng.choice([" ", "  ", "\n", "\t", " \n"]) for _ in range(n))


PASSAGE = sentence(40)
TEXTS = [None, "", " \n", "the", "the of", PASSAGE, PASSAGE, PASSAGE + "end", "start " + PASSAGE, sentence(12), sentence(400),
         "the " * 60, "a\x1cb \x85 <|endoftext|> <|ENDOFTEXT|>", *[sentence(rng.randint(1, 80)) for _ in range(25)]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, rng.choice(["en", None]), "x", "y") for i, t in enumerate(TEXTS)], DOCS)


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_id(df) -> dict:
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_contamination(spark, docs):
    items = [(1, PASSAGE), (2, "of one. OVER"), (3, None), (4, ""), (10, sentence(15)), (5, TEXTS[10][50:300]), (5, "x1 x1")]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    want = {}
    for i, text in enumerate(TEXTS):
        mine, hit, found = words(text), set(), set()
        for item, other in items:
            theirs = words(other)
            n = min(10, len(theirs))
            windows = {tuple(theirs[a:a + n]) for a in range(len(theirs) - n + 1)} if n else set()
            for a in range(len(mine) - n + 1):
                if tuple(mine[a:a + n]) in windows:
                    hit.update(range(a, a + n))
                    found.add(str(item))
        want[i] = len(mine), len(hit), sorted(found), bool(hit)
    table = spark.createDataFrame(items, "item_id long, text string")
    assert by_id(decontaminate.find_contamination(docs, table)) == want
    assert decontaminate.drop_contaminated(docs, table).count() == sum(not w[3] for w in want.values())
    assert decontaminate.find_contamination(docs, table.limit(0)).filter("contaminated").count() == 0
    assert decontaminate.find_contamination(docs.limit(0), table).count() == 0


def test_chat_examples_read_back(spark):
    # Made-up turns that imitate the markers of the template.
    said = ["hi", None, "<|end|>", "\\<|turn|>user<|text|>", "<", "|>\\", "<\\|end|>\\\\", ""]
    turns = [(c, t, rng.choice(["user", "assistant", "system", None, "<|end|>"]), rng.choice(said), "extra")
             for c in [1, 2, 3, None] for t in [0, 1, 1, None, 2, 3]]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, formatted string")
    got = by_id(chat.summarize_examples(chat.expand_replies(table)))
    for conv in (1, 2, 3, None):
        mine = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x, _ in turns if c == conv))
        every = "".join(f"{r}\n{x}\n" for *_, r, x in mine)
        replies = "".join(x for *_, r, x in mine if r == "assistant")
        assert got[conv][:4] == (len(mine), hashlib.sha256(every.encode()).hexdigest(), len(replies),
                                 hashlib.sha256(replies.encode()).hexdigest())
    assert chat.expand_replies(table.limit(0)).count() == 0


def test_archives_read_back(spark):
    body = "<p>" + "é" * 60
    pages = [(1, "u", body), (2, None, body), (3, "a b\r\nX: y", body), (4, "u", "short"), (5, "u", "short"), (6, "u", None),
             (None, "u", body), (7, "u", "long " * 50_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    read = warc.read_pages(warc.archive_pages(table)).collect()
    assert all(r["error"] is None for r in read) and len(read) == len(pages)
    for r in read:
        html = next(h for i, _, h in pages if i == r["page_id"]) or ""
        revisit = r["page_id"] in (2, 3)
        assert (r["record_type"], r["refers_to"]) == (("revisit", 1) if revisit else ("response", None))
        assert r["payload_bytes"] == len(html.encode())
        assert r["payload_digest"] == hashlib.sha256(html.encode()).hexdigest()
        assert r["html"] == (None if revisit else html)
    assert warc.read_pages(warc.archive_pages(table.limit(0))).count() == 0


@pytest.mark.parametrize("damage", [
    lambda r: r.replace(b"Content-Length: 4", b"Content-Length: 5"), lambda r: r.replace(b"WARC/1.1", b"HTTP/1.1"),
    lambda r: r.replace(b"body", b"bogy"), lambda r: r[:-1], lambda r: r.replace(b"WARC-Date", b"Date")])
def test_damaged_records_are_noticed(damage):
    record = warc.format_record(1, "u", b"body", hashlib.sha256(b"body").hexdigest(), None)
    assert warc.parse_record(record)["body"] == b"body"
    with pytest.raises(ValueError):
        warc.parse_record(damage(record))


def test_token_files_round_trip(docs):
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    tokenizer, start, want = Tokenizer.from_file(path), 0, {}
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want[i] = start, ids
        start += len(ids)
    assert by_id(token_files.read_token_files(token_files.write_token_files(docs, path, 1, ids_per_file=500))) == want
    assert token_files.read_token_files(token_files.write_token_files(docs.limit(0), path, 1)).count() == 0


def test_blocks_hold_values_of_every_size():
    values = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1] * 3, np.uint32)
    block = token_files.pack(values)
    count, size = map(int, np.frombuffer(block[:8], "<u4"))
    control, data = np.frombuffer(block[8:-size], np.uint8), np.frombuffer(block[-size:], np.uint8)
    assert (token_files.unpack(control, data, count) == values).all()


def test_byte_tokens_equal_the_tokenizer(docs):
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    for r in byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path).collect():
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["ids"] == ids and r["decoded"] == (r["text"] or "")
    letters = ["".join(rng.choice("abeinrst") for _ in range(rng.randint(1, 20))) for _ in range(3000)] + ["a" * 50]
    mine = byte_bpe.encoder(path).encode(letters)
    assert [np.frombuffer(x, "<i4").tolist() for x in mine] == [
        e.ids for e in tokenizer.encode_batch(letters, add_special_tokens=False)]


def components(prints: dict[int, int]) -> dict[int, int]:
    root = {i: i for i in prints}
    for _ in prints:
        before = dict(root)
        for i in prints:
            root[i] = min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
        if root == before:
            break
    return root


def test_near_duplicates(docs):
    prints = {}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        runs = [" ".join(words[a:a + 3]) for a in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    got = by_id(simhash.near_duplicates(docs))
    assert {i: (f % (1 << 64), c) for i, (f, c) in got.items()} == {i: (prints[i], c) for i, c in components(prints).items()}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("crowd", [3, 1000])
def test_crowded_fingerprints_lose_no_link(spark, crowd):
    centre = rng.getrandbits(63)
    prints = {centre}
    for _ in range(150):
        x = centre
        for _ in range(rng.randint(1, 5)):
            x ^= 1 << rng.randrange(63)
        prints.add(x)
    table = spark.createDataFrame([(x,) for x in prints], "fingerprint long")
    got = {r["node"]: r["root"] for r in connected_components(simhash.near_links(table, crowd)).collect()}
    assert {x: got.get(x, x) for x in prints} == components({x: x for x in prints})


def test_long_chains_are_one_component(spark):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b")
    assert {r["root"] for r in connected_components(links).collect()} == {0}


def test_quality_counts(docs):
    for r in divergence.score_quality(docs).select("text", "quality.*").collect():
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        inside = {a + s for a in range(len(words) - 2) if runs[tuple(words[a:a + 3])] > 1 for s in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert r["base_failed"] == (len(words) < 50 or 2 * len(inside) > len(words))
        assert not (r["base_failed"] and r["kept"])
    assert divergence.score_quality(docs.limit(0)).count() == 0


def test_rare_languages_are_not_measured_against_others(spark):
    rare = [" ".join(rng.choice(["zu", "ka", "mo", "tiri", "ossa", "belu"]) + rng.choice("aeiou") for _ in range(80)) for _ in range(4)]
    common = [(i, sentence(300), "en") for i in range(40)] * 25
    rows = [(1000, rare[0], "xx"), (1001, rare[1], "xx"), (1002, rare[2], None), (1003, rare[3], ""), (1004, "ka", "xx")]
    docs = spark.createDataFrame([*common, *rows], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in divergence.score_quality(docs).select("doc_id", "quality.*").collect()}
    assert [found[i]["kept"] for i in range(1000, 1005)] == [True] * 4 + [False]
    assert all(found[i]["word_distance"] is None for i in range(1000, 1005)) and found[0]["word_distance"] is not None
    own = {r["of_lang"]: r["reference"]["said"] for r in divergence.language_references(docs, least_words=100).collect()}
    assert own == {"en": 300_000, "xx": 161}


def test_toxicity_learns_from_labels(spark):
    # Invented insults stand for toxic words; half of the rows carry them.
    rows = [(i, sentence(20) + (f" you {rng.choice(['grubmonk', 'snarfel'])}{i % 7} !" if i % 2 else "")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, toxic int")
    scores = by_id(toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).select("doc_id", "score"))
    right = sum((scores[i][0] >= 0.5) == bool(i % 2) for i in range(300, 400))
    assert right >= 95 and len(scores) == 402 and all(0 <= s[0] <= 1 for s in scores.values())
    alone = toxicity.train_toxicity(docs, labels.filter("toxic = 0"))
    assert {r["score"] for r in toxicity.score_toxicity(docs, alone).collect()} == {0.0}


def test_frequent_words_do_not_hide_rare_toxic_ones(spark):
    # An invented insult in half of the toxic texts, among ordinary words that all texts have.
    usual = " ".join(f"w{i}" for i in range(30))
    rows = [(usual + " grub" * (i % 4 == 1), i % 2) for i in range(20)]
    assert list(toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"), entries=1)) == [b"grub"]


def test_language_model_counts_and_gains(docs):
    held_out = {i for i in range(len(TEXTS)) if zlib.crc32(str(i).encode()) % 5 == 1}
    train = docs.filter(~docs.doc_id.isin(list(held_out)))
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(t)), None] for i, t in enumerate(TEXTS)}
    counts = Counter(w for i, words in tokens.items() if i not in held_out for w in words)
    n, v = sum(counts.values()), len(counts)
    for few in (4, 1 << 17):
        model = language_model.train_language_model(train, most_frequent=few)
        for r in language_model.score_texts(docs, model).collect():
            words = tokens[r["doc_id"]]
            base = sum(np.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words)
            assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), n)
            assert r["base_score"] == pytest.approx(base) and r["score"] < 0


def test_language_model_tells_many_contexts_apart(spark):
    endings = [f"x{a}{b}" for a in "abcdef" for b in "ghijk"]
    follows = {(i, j): rng.choice(endings) for i in range(60) for j in range(60)}
    texts = spark.createDataFrame([(f"a{i} b{j} {word}",) for (i, j), word in follows.items()], "text string").repartition(4)
    model = language_model.train_language_model(texts.union(texts).union(texts))
    asked = rng.sample(sorted(follows), 300)
    pairs = [(2 * n + wrong, f"a{i} b{j} " + (rng.choice([e for e in endings if e != follows[i, j]]) if wrong else follows[i, j]))
             for n, (i, j) in enumerate(asked) for wrong in (0, 1)]
    found = {r["doc_id"]: r["score"] for r in language_model.score_texts(
        spark.createDataFrame(pairs, "doc_id long, text string"), model).collect()}
    assert sum(found[2 * n] > found[2 * n + 1] for n in range(300)) >= 285


def test_language_model_scores_equal_a_plain_calculation(spark, docs):
    model = language_model.train_language_model(docs.unionByName(docs))
    hashed = lambda word: xxhash.xxh64_intdigest(word)
    block = lambda kind, value: kind * language_model.ROWS + 9 * ((value % 2 ** 64) >> (64 - language_model.BITS))
    m1, m2, m3 = (int(m) for m in language_model.MIXERS)
    counts = Counter(w for t in TEXTS for w in [*re.findall(rb"[^\x20\x09-\x0D]+", ascii_lower(t).encode()), b""] * 2)
    of = {w: 1 + xxhash.xxh32_intdigest(w.rstrip(b".,;:!?")[-2:]) % 63 if w else 0 for w in counts}
    sizes = Counter()
    for word, n in counts.items():
        sizes[of[word]] += n + 0.5
    for r in language_model.score_texts(docs, model).collect():
        one = two = 1
        total = 0
        for word in [*re.findall(rb"[^\x20\x09-\x0D]+", ascii_lower(TEXTS[r["doc_id"]]).encode()), b""]:
            blocks = np.array([block(0, one * m1), block(1, (one ^ two * m2 % 2 ** 64) * m1), block(2, (two + m3) * m2)])
            group, member = divmod(of[word], 8)
            for rows, way in ((blocks, group), (blocks + 1 + group, member)):
                odds = np.exp(model.weights[rows].astype(float).sum(axis=0))
                total += np.log10(odds[way] / odds.sum())
            total += np.log10((counts[word] + 0.5) / (sizes[of[word]] + 0.5))
            one, two = hashed(word), one
        assert r["score"] == pytest.approx(total, rel=1e-4)


def test_language_model_of_odd_tables(spark):
    """Nothing to learn from, nothing to score, and rows that share an id, which count as one document."""
    none = spark.createDataFrame([], "doc_id long, text string")
    rows = spark.createDataFrame([(1, "a b"), (1, None), (None, "c"), (2, "word " * 50_000)], "doc_id long, text string")
    empty = language_model.train_language_model(none)
    found = {r["doc_id"]: r for r in language_model.score_texts(rows.withColumn("score", F.lit("mine")), empty).collect()}
    assert {i: (r["n_tokens"], r["n_known"], r["train_tokens"]) for i, r in found.items()} == {
        1: (4, 0, 0), None: (2, 0, 0), 2: (50_001, 0, 0)}
    assert language_model.score_texts(none, empty).count() == 0


def test_common_words_and_beginnings_count_letters_in_any_script(spark):
    words = "что после который the который après ελληνικά και".split()
    docs = spark.createDataFrame([("xx", " ".join(words)), ("xx", words[1])], "lang string, text string").coalesce(1)
    for most_held in (1, 100):
        counted = divergence.count_languages(docs, most_held).filter("kind = 'word'").collect()
        assert {r["key"]: r["n"] for r in counted} == {w: 1 + words.count(w) if w == words[1] else words.count(w) for w in words}
    assert toxicity.lexicon_keys("дурак".encode()) == tuple(k.encode() for k in ("дурак", "дура~", "дурак~"))
    assert toxicity.lexicon_keys("что".encode()) == ("что".encode(),)


def test_folders_of_spark_as_arrow_names_them():
    assert [staging.arrow_uri(path) for path in ("/shared/x", "file:/shared/x", "file:///shared/x", "s3a://bucket/x", "dbfs:/x", "hdfs://host/x")] == [
        "file:///shared/x", "file:///shared/x", "file:///shared/x", "s3://bucket/x", "file:///dbfs/x", "hdfs://host/x"]
    with pytest.raises(ValueError, match="can't write files to swift"):
        staging.arrow_uri("swift://x/y")
