"""Each operator against a plain version of itself, on small rows made up for the tests: nulls, blanks, ties, copies."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import chain

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabletree.llm import bpe, exact_dedup, fingerprints, language_id, lm_scoring, near_dedup, packing, personal_data, repeats, sharding, suffixes
from tabletree.llm.membership import bitmap, may_hold

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _texts(n=60, seed=3):
    draw = random.Random(seed)
    words = ["alpha", "Beta", "gamma,", "delta", "été", "<|endoftext|>", "it's", "中文", "x" * 60, "12.5"]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 80))) for _ in range(n)]
    near = texts[0].split()
    return [None, "", " \n\t", "one", *texts, texts[1], texts[1].upper().replace("É", "é"), " ".join([*near, "new"] if len(near) > 40 else near)]


@pytest.fixture(scope="module")
def docs(spark):
    # ``row_key`` and ``shard`` clash with names that operators use themselves.
    rows = [(i, t, "x", 1) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, row_key string, shard int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


@pytest.fixture(scope="module")
def tokenizer():
    return os.environ["TOKENIZER_DIR"]


def test_tokens_equal_those_of_the_tokenizers_library(docs, empty, tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(bpe.read_definition(tokenizer))
    found = {r.doc_id: r for r in bpe.decode_ids(bpe.encode_texts(docs, tokenizer), tokenizer).collect()}
    for i, text in enumerate(_texts()):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(empty, tokenizer).count() == 0


def test_automaton_on_random_letters(tokenizer):
    known, draw = bpe.automaton(bpe.read_definition(tokenizer)), random.Random(5)
    texts = ["".join(draw.choices("aeinrsth'é", k=draw.randint(1, 20))) for _ in range(3000)]
    expected = [e.ids for e in known.library.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(i, "<u4").tolist() for i in known.encode_all(texts)] == expected


def test_words_are_learned_in_small_parts(tokenizer, monkeypatch):
    known = bpe.Automaton(bpe.read_definition(tokenizer))
    monkeypatch.setattr(bpe, "LEARNED", 3)
    learned, learn = [], known._learn
    monkeypatch.setattr(known, "_learn", lambda chunks: (learned.append(len(chunks)), learn(chunks)))
    texts = ["made-up words, it's one two", "Three 4 FIVE six, seven!", "東京 \u0130stanbul e\u0301"]
    ids = known.encode_all(texts)
    assert max(learned) == 3
    assert "library" not in vars(known)  # the vocabulary is in memory once
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [e.ids for e in known.library.encode_batch(texts, add_special_tokens=False)]


def test_packing_holds_every_token_once():
    draw = random.Random(1)
    lengths = [draw.choice([1, 2047, 2048, 2049, 9000, draw.randint(1, 3000)]) for _ in range(400)]
    windows = packing.pack_lengths(lengths)
    pieces = defaultdict(list)
    for window in windows:
        assert 0 < sum(p[2] for p in window) <= 2048
        for doc, start, length in window:
            pieces[doc].append((start, length))
    for doc, n in enumerate(lengths):
        at = 0
        for start, length in sorted(pieces[doc]):
            assert start == at and length > 0
            at += length
        assert at == n
    padded = sum(2048 - s for s in (sum(p[2] for p in w) for w in windows) if s & (s - 1))
    assert padded < 0.01 * sum(lengths)


def test_packing_documents(docs, empty, tokenizer):
    rows = packing.pack_documents(docs, tokenizer).collect()
    assert {r.doc_id for r in rows} == set(range(len(_texts())))
    assert all(len(r.ids) == 4 * r.length for r in rows)
    assert packing.pack_documents(empty, tokenizer).count() == 0


def test_shards_are_whole_and_only_the_new_one_gains(spark, docs, empty, scratch):
    rows = sharding.write_shards(docs, f"{scratch}/a", 5).withColumn("grown", sharding.shard_of(F.col("doc_id"), 6)).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown in (r.shard, 5) and r.text == _texts()[r.doc_id]
    assert len(rows) == len(_texts()) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.write_shards(empty, f"{scratch}/b", 5).count() == 0


def test_exact_copies(docs, empty):
    groups = defaultdict(list)
    for i, t in enumerate(_texts()):
        groups[(t or "").translate(LOWER)].append(i)
    for r in exact_dedup.find_copies(docs).collect():
        group = groups[(_texts()[r.doc_id] or "").translate(LOWER)]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))
    assert exact_dedup.find_copies(empty).count() == 0


def test_of_repeated_rows_one_stays(spark):
    rows = spark.createDataFrame([(1, "a")] * 3 + [(None, "b"), (None, "b")], "doc_id long, text string")
    assert Counter(r.kept for r in exact_dedup.find_copies(rows).collect()) == {True: 2, False: 3}


def test_near_copies_match_a_comparison_of_all_pairs(spark, docs, empty):
    texts = [*_texts()]
    draw = random.Random(9)
    base = [f"w{draw.randint(0, 10**6)}" for _ in range(120)]
    texts += [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in range(0, 120, 3)]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    label = [*range(len(texts))]
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    for r in near_dedup.link_documents(table, words=3, percent=85).collect():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), label[r.doc_id], label[r.doc_id] == r.doc_id)
    assert near_dedup.link_documents(empty).count() == 0


def test_near_copies_in_partitions_of_few_words(spark):
    texts = ["one two three four five"[:end] for end in (3, 7, 13, 18, 23)]
    table = spark.createDataFrame(spark.sparkContext.parallelize([*enumerate(texts)], len(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.n_shingles, r.kept) for r in near_dedup.link_documents(table, words=5).collect()} == {(i, 1, True) for i in range(5)}


def test_near_copies_of_rows_without_an_id(spark):
    base = [f"w{k}" for k in range(60)]
    near, other = " ".join([*base, "new"]), " ".join(f"v{k}" for k in range(60))
    rows = [*((i, " ".join(base)) for i in (None, 7, 5, 6)), (3, near), (9, near), (None, other), (None, other), (None, "alone"), (None, None)]
    found = near_dedup.link_documents(spark.createDataFrame(rows, "doc_id long, text string"), words=3).collect()
    assert Counter((r.doc_id, r.component_id, r.kept) for r in found) == {
        **{(i, 3, i == 3): 1 for i in (None, 3, 5, 6, 7, 9)},
        (None, None, True): 3,
        (None, None, False): 1,
    }


def test_near_copies_meet_few_others_in_a_large_group(spark, monkeypatch):
    # Made-up texts: copies of one text with some words replaced, of which some are linked by a text between them.
    rng, texts = np.random.default_rng(4), []
    for k in range(600):
        words = [f"w{i}" for i in range(150)]
        for i in rng.choice(150, rng.integers(1, 16), replace=False):
            words[i] = f"x{k}-{i}"
        texts.append(words)
        if k % 40 == 0:
            texts.append([*words[:75], f"y{k}", *words[76:]])
    sets = [{*zip(t, t[1:], t[2:])} for t in texts]
    column = {group: k for k, group in enumerate({*chain(*sets)})}
    holds = np.zeros((len(sets), len(column)), np.float32)
    for i, members in enumerate(sets):
        holds[i, [column[m] for m in members]] = 1
    common, sizes = holds @ holds.T, holds.sum(1)
    linked = 100 * common >= 85 * (sizes[:, None] + sizes - common)
    lowest = np.arange(len(sets))
    for _ in sets:
        lowest = np.where(linked, lowest, len(sets)).min(1)
    written, keep = [], near_dedup.stored

    def counted(df, name):
        table = keep(df, name)
        written.append(table.count())
        return table

    monkeypatch.setattr(near_dedup, "stored", counted)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = near_dedup.link_documents(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(lowest.tolist()))
    assert len({*lowest.tolist()}) > 100 and max(written) < len(texts) ** 2 / 8  # a quarter of all pairs


def test_near_copies_among_texts_of_much_common_content(spark):
    # Made-up texts: all share 60 words, and some of them nearly all words.
    draw = random.Random(9)
    common = " ".join(f"c{k}" for k in range(60))
    own = [" ".join(f"o{i}x{k}" for k in range(25)) for i in range(150)]
    texts = [f"{common} {o}" for o in own] + [f"{common} {o} new{i}" for i, o in enumerate(own[:40])]
    rows = [*enumerate(texts)]
    draw.shuffle(rows)
    found = near_dedup.link_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), words=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - 150 if i >= 150 else i for i in range(190)}


def test_letters_are_judged_by_whole_code_points(spark):
    # Made-up texts.
    rows = [("abc cab bca " * 9 + str(i), "a") for i in range(9)] + [("\U00020000\U00020001 " * 9 + str(i), "b") for i in range(9)]
    models = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    odd = spark.createDataFrame([(1, "😀😀 12"), (2, "\U00020000 \U00020001"), (3, "cab")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language_id.identify(odd, models).collect()} == {1: "und", 2: "b", 3: "a"}


@pytest.mark.parametrize("rows", [[], [("some text", None)], [(None, "en")], [("12 ?", "en")]])
def test_without_labelled_letters_no_language_is_known(spark, rows):
    models = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    table = spark.createDataFrame([(1, "some text"), (None, None)], "doc_id long, text string")
    assert {(r.doc_id, r.lang_pred, r.score, r.rejected) for r in language_id.identify(table, models).collect()} == {(1, "und", 0.0, True), (None, "und", 0.0, True)}


def test_language_of_held_out_texts(spark, sf01):
    table = spark.read.parquet(f"{sf01}/documents.parquet")
    models = language_id.fit(table.where("doc_id % 4 > 0"))
    found = language_id.identify(table.where("doc_id % 4 = 0"), models).join(table, "doc_id")
    right, rejected, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("rejected").cast("int")), F.count("*")).first()
    assert right > 0.97 and rejected < 0.01 and n > 100
    odd = spark.createDataFrame([(1, None), (2, "12 ?!"), (3, "")], "doc_id long, text string")
    assert {(r.lang_pred, r.score, r.rejected) for r in language_id.identify(odd, models).collect()} == {("und", 0.0, True)}


def test_copies_of_a_text_count_once_for_its_language(spark):
    # Made-up texts.
    draw = random.Random(8)
    rows = [(" ".join("".join(draw.choices(letters, k=5)) for _ in range(30)), lang) for lang, letters in (("a", "abcdef"), ("b", "defghi")) for _ in range(30)]
    once, often = (language_id.fit(spark.createDataFrame(r, "text string, lang string")) for r in (rows, rows + rows[:1] * 500))
    assert all(np.array_equal(x, y) for a, b in zip(once.orders, often.orders, strict=True) for x, y in zip(a, b, strict=True))
    assert np.allclose(once.limits, often.limits)


def test_fingerprints_estimate_resemblance(docs, empty):
    texts = [t or "" for t in _texts()]
    for r in fingerprints.compare_with_edits(docs).collect():
        third, following = len(texts[r.doc_id]) // 3, texts[r.doc_id - 1]
        assert r.edited == texts[r.doc_id][: len(texts[r.doc_id]) - third] + following[:third]
        a, b = ({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := t.split()) else set() for t in (texts[r.doc_id], r.edited))
        assert abs(r.near_edited - (len(a & b) / len(a | b) if a | b else 1)) < 1e-9  # exact for short texts
    assert fingerprints.compare_with_edits(empty).count() == 0


def test_suffix_array_and_common_prefixes():
    draw = np.random.default_rng(2)
    for _ in range(200):
        data = np.tile(draw.integers(0, draw.integers(1, 5), draw.integers(1, 30)).astype(np.uint8), draw.integers(1, 4))
        text = data.tobytes()
        order = suffixes.suffix_array(data)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("shard_bytes", [4 << 20, 2000])
def test_repeated_passages(spark, empty, monkeypatch, shard_bytes):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard_bytes)
    draw = random.Random(4)
    passages = ["".join(draw.choices("abcdé ", k=260)) for _ in range(3)]
    own = lambda k: "".join(draw.choices("efgh ", k=k))
    texts = [own(50) + passages[i % 3] + own(90) for i in range(12)] + [own(500), None, "", "a" * 450, passages[0][:150], own(30) + passages[1] * 2]
    counts = Counter(b[i : i + 200] for t in texts if (b := (t or "").encode()) for i in range(len(b) - 199))
    for r in repeats.remove_repeats(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect():
        data = (texts[r.doc_id] or "").encode()
        gone = {k for i in range(len(data) - 199) if counts[data[i : i + 200]] > 1 for k in range(i, i + 200)}
        assert r.n_removed == len(gone) and r.n_spans == sum(k - 1 not in gone for k in gone)
        assert bytes(r.kept) == bytes(b for k, b in enumerate(data) if k not in gone)
    assert repeats.remove_repeats(empty).count() == 0


def test_personal_data_by_pattern_and_by_label(spark, empty):
    # Made-up numbers and addresses.
    rows = [(i, f"phone: +1 (555) 555-01{i:02d} bye") for i in range(20)]
    rows += [(50, "phone: 030-1234567 x"), (51, "note: hello 12"), (52, None), (53, "to me@x.org, 300.1.1.1 and 10.0.0.1")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(table).collect()}
    assert masked[3] == "phone: <PHONE> bye" and masked[50] == "phone: <PHONE> x"
    assert masked[51] == "note: hello 12" and masked[52] is None and masked[53] == "to <EMAIL>, 300.1.1.1 and <IP>"
    assert personal_data.find_personal_data(empty).count() == 0


def test_personal_data_beside_plain_words(spark):
    # Made-up numbers.
    rows = [(i, f"please call me at +1 (555) 555-01{i:02d} today") for i in range(20)]
    rows += [(50, "or call me at 030 1234567, thanks"), (51, "we sold 030 1234567 of them"), (52, "call me at 10"), (53, f"phone: {'7' * 200} x")]
    rows += [(60 + i, f"phone: +1 (555) 555-02{i:02d}") for i in range(20)]
    rows += [(80 + i, f"paid with 411111111111{n} today") for i, n in enumerate(n for n in range(1000, 1200) if personal_data.luhn(f"411111111111{n}"))]
    rows += [(49, "paid with 4111111111111112 today")]  # a wrong check digit
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    pairs = "ab=c&" * 20_000
    assert personal_data.find_labels(pairs + "x@y.org", [("email", len(pairs), len(pairs) + 7)])[0][3:] == (3, len(pairs))
    assert masked[50] == "or call me at <PHONE>, thanks" and masked[53] == "phone: <PHONE> x"
    assert masked[51] == rows[21][1] and masked[52] == rows[22][1] and masked[49] == rows[-1][1]


@pytest.mark.parametrize("head", [1_000_000, 3])
def test_scores_of_texts(docs, empty, monkeypatch, head):
    monkeypatch.setattr(lm_scoring, "HEAD", head)
    words = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)), None] for t in _texts()]
    counts = Counter(w for i, own in enumerate(words) if i % 3 for w in own)
    model = lm_scoring.fit(docs.where("doc_id % 3 > 0"))
    total = sum(counts.values()) + len(counts) + 1
    for r in lm_scoring.score(docs, model).collect():
        own = words[r.doc_id]
        assert r.n_tokens == len(own) and r.n_known == sum(w in counts for w in own)
        assert abs(r.base_score - sum(np.log10((counts[w] + 1) / total) for w in own)) < 1e-6
        assert r.score < 0
    assert lm_scoring.score(empty, model).count() == 0


def test_filter_never_misses_a_key(spark):
    keys = spark.range(0, 5000, 7)
    found = spark.range(5000).where(may_hold(bitmap(keys), F.col("id")))
    assert keys.join(found, "id", "left_anti").count() == 0 and found.count() < 800


def test_digest_of_whole_text_is_carried(docs):
    out = exact_dedup.find_copies(docs, carry={"digest": F.sha2(exact_dedup.lower_ascii(F.col("text")), 256)}).collect()
    assert all(r.digest == hashlib.sha256((_texts()[r.doc_id] or "").translate(LOWER).encode()).hexdigest() for r in out)
