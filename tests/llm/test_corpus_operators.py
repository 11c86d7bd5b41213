"""The corpus operators against brute force on small rows that the tests make up."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm import (
    exact_search,
    fingerprints,
    language_id,
    mixing,
    near_duplicates,
    ngram_scores,
    packing,
    pii,
    token_counts,
)
from shoplake.llm.components import connected_components
from shoplake.llm.vocabulary import encoding

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_documents(spark, texts, **columns):
    rows = [(i, t, "en", columns.get("source", "a"), None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


ODD_TEXTS = [None, "", " \n", "one", "it's  two\twords", "x" * 3000, "é中🙂 don't", "one", "<|endoftext|> a"]


def test_seats_go_to_the_highest_quotients(spark):
    rng = random.Random(3)
    parties = [(g, p, float(rng.randint(0, 60)), seats) for g, seats in enumerate((0, 1, 7, 40)) for p in range(6)]
    df = spark.createDataFrame(parties, "g int, p int, w double, seats int")
    got = {(r.g, r.p): r.quota for r in mixing.apportion(df, ["g"], "p", "w", "seats").collect()}
    want = dict.fromkeys(got, 0)
    for g, seats in enumerate((0, 1, 7, 40)):
        quotients = sorted((-w / (2 * s - 1), p) for h, p, w, _ in parties if h == g for s in range(1, 41))
        for _, p in quotients[:seats]:
            want[g, p] += 1
    assert got == want


def test_mix_meets_targets_and_limits(spark):
    rows = [(s, s * 1000 + i if s else i, 1 + i % 7) for s in (None, 1, 2, 3) for i in range(10 if s == 2 else 400)]
    sized = spark.createDataFrame(rows, "source int, key long, size long")
    mixed = mixing.mix_sources(sized, shard_words=500).collect()
    by_source = defaultdict(list)
    for row in mixed:
        by_source[row.source].append(row)
        assert 0 <= row.taken <= 3 * row["size"]
    total = sum(size for *_, size in rows)
    assert sum(r[0].target for r in by_source.values()) == pytest.approx(total)
    assert by_source[2][0].target == 3 * by_source[2][0].source_size
    for own in by_source.values():
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.03)
    assert mixing.mix_sources(sized.limit(0)).count() == 0


def test_words_split_at_ascii_white_space_only(spark):
    df = spark.createDataFrame([(t,) for t in (None, "", " a\tb\x0bc ", "a b")], "t string")
    assert [r[0] for r in df.select(mixing.word_count(F.col("t"))).collect()] == [0, 0, 3, 1]


def test_token_counts_equal_the_library(spark):
    rng = random.Random(1)
    pieces = ["a", "the", "'", "'s", "'re", "'r", "s", " ", "  ", "\n", "\t", "!", "12", "é", "中", " ", "<|endoftext|>", "ing"]
    texts = ODD_TEXTS + ["".join(rng.choices(pieces, k=rng.randint(1, 14))) for _ in range(400)]
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(made_up_documents(spark, texts), TOKENIZER).collect()}
    library = Tokenizer.from_file(TOKENIZER)
    assert [got[i] for i in range(len(texts))] == [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_chunks_of_a_text_compose(monkeypatch):
    text = "It's a long   text, isn't it?\n\n We'll see 123 more words. " * 5 + "unbroken" * 20
    counter = token_counts.Transducer(TOKENIZER)
    whole = counter.count(text)
    for size in (3, 7, 50):
        monkeypatch.setattr(token_counts, "CHUNK_CHARS", size)
        assert counter.count(text) == whole


def test_encoder_has_the_ids_of_the_library():
    library = Tokenizer.from_file(TOKENIZER)
    for text in filter(None, ODD_TEXTS):
        assert encoding(TOKENIZER).encode(text, allowed_special="all") == library.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(spark):
    docs = made_up_documents(spark, ODD_TEXTS + ["word " * n for n in range(0, 3000, 97)])
    rows = packing.pack_documents(docs).toPandas()
    tokens = {r.doc_id: r.n_tokens + 1 for r in token_counts.count_tokens(docs, TOKENIZER).collect()}
    assert rows.groupby("doc_id").length.sum().to_dict() == tokens
    for _, own in rows.sort_values("piece").groupby("doc_id"):
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
        assert set(own.length.tolist()[1:]) <= {1024}
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
        assert own.length.sum() <= 1024


def test_underfull_sequences_of_groups_are_joined(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_DOCUMENTS", 150)
    rng = random.Random(8)
    sizes = [rng.randint(1, 120) for _ in range(2250)]
    pieces = spark.createDataFrame([(i, 0, 0, size, 0) for i, size in enumerate(sizes)], packing.PIECE)
    by_group = pieces.groupBy(F.pmod(F.xxhash64("doc_id", "piece"), F.lit(15))).agg(F.collect_list("length").alias("sizes")).collect()
    best_fit = sum(len(packing.best_fit(row.sizes, 1024)) for row in by_group)
    rows = packing.pack(pieces, len(sizes)).toPandas()
    assert sorted(rows.doc_id) == list(range(2250))
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
        assert own.length.sum() <= 1024
    least = -(-sum(sizes) // 1024)
    assert least <= rows.sequence_id.nunique() <= least + 1 < best_fit


def test_few_sizes_are_packed_into_the_fewest_bins():
    def fewest(sizes, bins=()):
        """Try every bin for every size."""
        if not sizes:
            return len(bins)
        tries = [bins[:i] + (b + sizes[0],) + bins[i + 1 :] for i, b in enumerate(bins) if b + sizes[0] <= 12]
        return min(fewest(sizes[1:], t) for t in [*tries, (*bins, sizes[0])])

    rng = random.Random(2)
    more = 0
    for _ in range(60):
        sizes = [rng.randint(1, 8) for _ in range(7)]
        more += len(packing.empty_bins(packing.best_fit(sizes, 12), 12)) - fewest(sizes)
    assert more <= 1


def test_pieces_have_the_checksums_of_the_library_ids(spark):
    texts = [*ODD_TEXTS, "word " * 2500]
    library = Tokenizer.from_file(TOKENIZER)
    for row in packing.tokenized_pieces(made_up_documents(spark, texts), TOKENIZER).collect():
        ids = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, packing.END_TOKEN]
        part = np.array(ids[row.start : row.start + row.length], "<u4")
        assert len(part) == row.length and crc32(part.tobytes()) == row.ids_crc32


def test_exchanges_empty_a_bin():
    bins = [[6, 3], [6, 3], [2, 2, 2]]  # 24 in three bins of 12; two are enough
    better = packing.empty_bins(bins, 12)
    assert len(better) == 2
    assert sorted(size for b in better for size in b) == [2, 2, 2, 3, 3, 6, 6]


def test_fingerprints_follow_edits(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=300)) for _ in range(6)] + ODD_TEXTS
    rows = {r.doc_id: r for r in fingerprints.compare_with_edited(made_up_documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    from hashlib import sha256

    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert rows[i].edited_sha256 == sha256(edited.encode()).hexdigest()
        assert rows[i].n_chars == len(text)
    assert all(rows[i].near_edited > rows[i].near_next for i in range(6))
    assert fingerprints.likeness(rows[9].fingerprint, rows[13].fingerprint) == 1.0  # both are "one"
    moved = " ".join(texts[0].split()[150:] + texts[0].split()[:150])
    assert fingerprints.likeness(fingerprints.fingerprint(texts[0]), fingerprints.fingerprint(moved)) < 0.9


def test_scores_prefer_text_like_the_others(spark):
    rng = random.Random(2)
    usual = [" ".join(rng.choices(["the", "cat", "sat", "on", "mats"], k=40)) for _ in range(40)]
    docs = made_up_documents(spark, [*usual, "zq xj kv wq pz " * 8, None, ""])
    scores = {r.doc_id: r.score for r in ngram_scores.score_documents(docs).collect()}
    assert scores[40] < min(scores[i] for i in range(40))
    assert scores[41] is None and scores[42] is None


def test_scores_equal_plain_counts(spark):
    texts = ["a b c a b", "a b, d", "b c  a", "Z a b", "中文 a", "中 b c a b"]
    words = [["a", "b", "c", "a", "b"], ["a", "b", ",", "d"], ["b", "c", "a"], ["z", "a", "b"], ["中", "文", "a"], ["中", "b", "c", "a", "b"]]
    docs = made_up_documents(spark, texts)
    parts = {r.doc_id: r.part for r in docs.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(8)).alias("part")).collect()}
    for row in ngram_scores.score_documents(docs).collect():
        own, others = words[row.doc_id], [w for i, w in enumerate(words) if parts[i] != parts[row.doc_id]]
        count = lambda gram: sum(w[i : i + len(gram)] == gram for w in others for i in range(len(w)))
        everything, total = sum(map(len, others)), 0.0
        for i in range(len(own)):
            worth = 0.5 / everything * 0.4**2
            for n in range(1, min(3, i + 1) + 1):
                gram = own[i + 1 - n : i + 1]
                if count(gram):
                    worth = 0.4 ** (3 - n) * count(gram) / (count(gram[:-1]) if n > 1 else everything)
            total += np.log(worth)
        assert row.score == pytest.approx(total / len(own))
        assert row.n_chars == len(texts[row.doc_id])


def test_scores_tell_prose_from_its_words_in_another_order(spark):
    rng = random.Random(7)
    names = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("an", "el", "io")]
    prose = [" ".join(f"the old {rng.choice(names)} went home with a {rng.choice(names)}" for _ in range(8)) for _ in range(60)]
    mixed_up = [" ".join(rng.sample(text.split(), len(text.split()))) for text in prose[:5]]
    scores = {r.doc_id: r.score for r in ngram_scores.score_documents(made_up_documents(spark, prose + mixed_up)).collect()}
    assert all(scores[60 + i] < scores[i] - 1 for i in range(5))


def test_one_row_of_a_repeated_id_stays(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "a b"), (3, None), (None, None), (None, "c")], "doc_id long, text string")
    kept = sorted(near_duplicates.drop_near_duplicates(docs).collect(), key=str)
    assert kept == sorted([(1, "a b"), (3, None), (None, None), (None, "c")], key=lambda r: str(spark.createDataFrame([r], docs.schema).first()))
    assert near_duplicates.near_duplicate_classes(docs).count() == 6


def test_near_duplicate_classes_match_brute_force(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(500)]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(12)]
    for text in texts[:6]:
        for _ in range(4):
            own = text.split()
            for _ in range(rng.randint(1, 5)):
                own[rng.randrange(120)] = "changed"
            texts.append(" ".join(own))
    texts += ["same", "same", "a b c", "", None, None, texts[0]]
    sets = [frozenset(tuple(t.split()[i : i + 5]) for i in range(max(1, len(t.split()) - 4))) if t and t.split() else None for t in texts]
    part = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            similar = sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])
            if similar and part[i] != part[j]:
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(made_up_documents(spark, texts)).collect()}
    assert got == dict(enumerate(part))


def test_texts_that_repeat_lines_share_a_band_with_their_like():
    rng = random.Random(10)
    for _ in range(12):
        line, rest = ([f"w{rng.randrange(10**6)}" for _ in range(100)] for _ in range(2))
        once, often = " ".join(line + rest), " ".join(line * 300 + rest[:70] + ["new"] + rest[71:])
        a, b = (set(near_duplicates.shingles(text)[0].tolist()) for text in (once, often))
        assert len(a & b) >= 0.8 * len(a | b)
        assert set(near_duplicates.bands(once)) & set(near_duplicates.bands(often))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 99), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {99: 99, 100: 99}


# The personal data below is made up.
PERSONAL = [
    None,
    "",
    "mail a.b@c-d.example.org, x@y or q@r.st_u@v.wx",
    "hosts 10.0.0.1, 1.2.3.256 and 1.2.3.4.5.6.7.8",
    "card 4111 1111-1111 1111 or 4111111111111112",
    "é🙂 +49 (30) 1234567. +1 2 and +123456789012345678",
    "bank GB82 WEST 1234 5698 7654 32, GB83WEST12345698765432",
    "9" * 20000,
    "a." * 20000,
]


def test_personal_data_matches_plain_patterns(spark):
    digits = lambda hit: re.sub("[^0-9]", "", hit)
    luhn = lambda d: sum(v - 9 * (v > 9) for i, c in enumerate(d[::-1]) for v in [int(c) * (i % 2 + 1)]) % 10 == 0
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda hit: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda hit: all(int(p) <= 255 for p in hit.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda hit: 16 <= len(digits(hit)) <= 19 and luhn(digits(hit))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda hit: 8 <= len(digits(hit)) <= 15),
    }
    docs = pii.with_personal_data(made_up_documents(spark, PERSONAL), "text", "base", "added")
    rows = {r.doc_id: r for r in docs.withColumn("masked", pii.masked(F.col("text"), F.concat("base", "added"))).collect()}
    for i, text in enumerate(PERSONAL[:7]):
        want = [(k, m.start(), m.end()) for k, (p, ok) in plain.items() for m in re.finditer(p, text or "") if ok(m[0])]
        assert [(s.kind, s.start, s.end) for s in rows[i].base] == want
    assert [(s.kind, s.start) for s in rows[6].added] == [("iban", 5)]
    assert rows[2].masked.startswith("mail [EMAIL], x@y")
    assert rows[0].masked is None and rows[7].masked == PERSONAL[7]


def test_languages_are_learned_and_held_out(spark):
    rng = random.Random(8)
    vocabulary = {"xx": ["lorem", "ipsum", "dolor"], "yy": ["foo", "bar", "bazzle"]}
    rows = [(i, " ".join(rng.choices(vocabulary[lang], k=20)), lang) for i in range(60) for lang in [rng.choice(["xx", "yy"])]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = language_id.language_samples(docs.where("doc_id < 40"), F.col("doc_id"), texts=5, chars=60)
    odd = spark.createDataFrame([(100, None), (101, "12 !"), (102, "")], "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(docs.select("doc_id", "text").union(odd), samples).collect()}
    assert all(got[i][0] == lang and 0 <= got[i][1] <= 1 for i, _, lang in rows)
    assert {got[i] for i in (100, 101, 102)} == {("und", 0.0)}


def test_texts_stay_if_no_document_is_labelled(spark):
    docs = made_up_documents(spark, ODD_TEXTS).withColumn("lang", F.lit(None).cast("string"))
    kept = language_id.keep_identified(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6, 7, 8]


def test_documents_without_a_label_get_their_language(spark):
    rows = [(1, "lorem ipsum dolor", "xx"), (2, "foo bar bazzle", "yy"), (3, "ipsum dolor", None), (4, "bar bazzle", None), (5, "lorem", "yy"), (6, "1", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang for r in language_id.keep_identified(docs).collect()} == {1: "xx", 2: "yy", 3: "xx", 4: "yy", 5: "yy"}


def test_phrases_match_a_plain_parse():
    samples = (("x", "abracadabra"), ("y", "banana bandana"))
    parser = language_id.CrossParser(samples)
    for text in ("a", "abracadabra", "banabra", "cab xx nab"):
        for column, (_, sample) in enumerate(samples):
            phrases, at = 0, 0
            while at < len(text):
                length = 1
                while at + length < len(text) and text[at : at + length + 1] in sample:
                    length += 1
                phrases, at = phrases + 1, at + length
            assert parser.phrases([text])[0, column] == phrases


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(9)
    vectors = [rng.normal(size=4).round(1).tolist() for _ in range(150)] + [[1.0, 1.0, 1.0, 1.0]] * 60
    odd = [None, [float("nan"), 0.0, 0.0, 0.0], [None, 1.0, 1.0, 1.0], [1.0, 2.0]]
    df = spark.createDataFrame([*enumerate(vectors + odd)], "id long, v array<float>")
    df = df.select("id", exact_search.whole_numbers(F.col("v"), 64).alias("vector"))
    got = sorted(tuple(r) for r in exact_search.top_k(df, F.col("id") % 20 == 0, 5).collect())
    whole = np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(int)
    want = []
    for query in range(0, len(whole), 20):
        best = sorted((-int(score), i) for i, score in enumerate(whole @ whole[query]) if i != query)[:5]
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert got == sorted(want)
