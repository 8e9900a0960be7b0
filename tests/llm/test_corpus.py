"""Each corpus operator against a plain version of its rule, over rows made up
for the tests: NULLs, empty and long texts, copies, and clashing columns."""

from __future__ import annotations

import hashlib
import os
import random
import string
import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cellpulse.llm import contamination, pieces, simhash, substrings
from cellpulse.llm.components import components
from cellpulse.llm.hilbert import hilbert_index, hilbert_shards, write_shards
from cellpulse.llm.quality import judge_quality, text_statistics
from cellpulse.llm.queries import curve_shards
from cellpulse.llm.secret_tags import ChainField, all_secrets, chains, find_secrets, fit_tagger, known_secrets, redact_secrets
from cellpulse.llm.sentence_spans import drop_repeated_sentences, sentences
from cellpulse.llm.url_rules import judge_urls
from cellpulse.llm.wavelet import WaveletMatrix, WordTokenizer, read_documents, write_tokens
from cellpulse.session import fresh_path

SCHEMA = "doc_id bigint, text string, lang string, source string, kept string, size int, items int"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def sentence(rng: random.Random, words: int = 9) -> str:
    return " ".join("".join(rng.choices("abcdeghilmnorstu", k=rng.randint(2, 8))) for _ in range(words)).capitalize() + "."


def made_up_rows() -> list[tuple]:
    rng = random.Random(5)
    shared = " ".join(sentence(rng) for _ in range(8))
    texts = [" ".join(sentence(rng) for _ in range(rng.randint(1, 20))) for _ in range(40)]
    texts += [f"{t} {shared} {sentence(rng)}" for t in texts[:6]]
    texts += [texts[0], texts[0], texts[1] + " End", None, "", "   \n\t ", "one", "ünïcödé 日本語 😀 ▁x"]
    texts += ["word " * 30_000, "x" * 50_000, "  two  spaces  "]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", "clash", 1, 2) for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, texts[4], None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_sentences(docs, nothing):
    rows = docs.select("doc_id", "text").collect()
    got = drop_repeated_sentences(docs).collect()
    assert len(got) == len(rows) and drop_repeated_sentences(nothing).count() == 0
    known, want = set(), {}
    for key, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0])):
        parts = [" ".join(s.decode().lower().split()) for s in sentences((text or "").encode())]
        gone = set()
        for size, least in ((3, 8), (2, 16), (1, 24)):
            for i in range(len(parts) - size + 1):
                end, words = i + size, lambda: len(" ".join(parts[i:end]).split())
                while size == 3 and words() < 8 and end < len(parts):
                    end += 1
                run = tuple(parts[i:end])
                if words() >= (8 if size == len(parts) else least):
                    gone |= set(range(i, end)) if run in known else set()
                    known.add(run)
        want[key] = len(gone)
    assert {r.doc_id: r.n_removed for r in got} == want
    assert sum(want.values()) > 30


def test_long_passages_of_few_sentences_and_short_texts(spark):
    rng = random.Random(8)
    pair, long, short = f"{sentence(rng, 30)} {sentence(rng, 5)}", sentence(rng, 40), sentence(rng, 9)
    own = [sentence(rng, 12) for _ in range(8)]
    texts = [f"{own[0]} {pair} {own[1]}", f"{own[2]} {pair} {own[3]}", f"{own[4]} {long} {own[5]}", long.upper()]
    texts += [short, short, f"{own[6]} {short} {own[7]}", "Read more.", "Read more."]
    texts += ["! ".join(sentence(rng, 60).split())] * 2
    got = drop_repeated_sentences(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    left = [r.text for r in got.orderBy("doc_id").collect()]
    assert left == [texts[0], f"{own[2]} {own[3]}", texts[2], "", short, "", *texts[6:10], ""]


def test_near_duplicates(docs, nothing, spark):
    rows = docs.select("doc_id", "text").collect()
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows) and simhash.near_duplicates(nothing).count() == 0
    prints = {r.doc_id: r.fingerprint & (2**64 - 1) for r in got if r.doc_id is not None}
    group = {k: k for k in prints}
    for _ in prints:  # labels move over links until all of a group agree
        group = {k: min(group[j] for j in prints if (prints[j] ^ prints[k]).bit_count() <= 2) for k in prints}
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == group


def test_bk_tree_finds_all_neighbours():
    rng = random.Random(1)
    values = list({rng.getrandbits(9) for _ in range(200)})
    tree = simhash.BKTree(values[0])
    for v in values[1:]:
        tree.add(v)
    for v in range(512):
        assert set(tree.near(v, 2)) == {x for x in values if (x ^ v).bit_count() <= 2}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a int, b int"), "a", "b").collect()))
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 160)}}


def test_url_rules(spark):
    rules = {"org/": "allow", "a.org/x": "block", "a.org/xy/": "allow"}
    cases = {
        "http://A.org/": ("a.org", "/", "org/", "allow"),
        "http://b.a.org/x1?q#f": ("b.a.org", "/x1", "a.org/x", "block"),
        "http://a.org/xy/z": ("a.org", "/xy/z", "a.org/xy/", "allow"),
        "http://aorg/x": ("aorg", "/x", None, "allow"),
        "http://ba.org": ("ba.org", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(cases)], "id int, url string, host string")
    assert [tuple(r)[1:] for r in judge_urls(pages, rules, "id").orderBy("id").collect()] == list(cases.values())
    assert judge_urls(pages.limit(0), rules, "id").count() == 0
    assert {r.verdict for r in judge_urls(pages, {}, "id", default="block").collect()} == {"block"}


def test_contamination(docs, nothing, spark):
    rng = random.Random(2)
    for _ in range(300):
        letters = [b"a", b"b", b"c"][: rng.randint(1, 3)]
        items = [(str(i), rng.choices(letters, k=rng.randint(0, 8))) for i in range(4)]
        words, window = rng.choices([*letters, b"x"], k=25), rng.randint(1, 5)
        hit, found = contamination.ItemAutomaton(items, window).match(words)
        want, those = np.zeros(25, bool), set()
        for name, item in items:
            size = min(window, len(item))
            for i in range(len(item) - size + 1 if item else 0):
                for j in range(25 - size + 1):
                    if words[j : j + size] == item[i : i + size]:
                        want[j : j + size], those = True, those | {name}
        assert hit.tolist() == want.tolist() and found == those
    text = docs.where("doc_id = 2").first().text
    items = spark.createDataFrame([(1, text.upper()), (2, None), (3, ""), (None, "one")], "item_id int, text string")
    got = {r.doc_id: r for r in contamination.find_contamination(docs, items).collect()}
    assert got[2].contaminated and got[2].items == ["1"] and got[2].n_hit == got[2].n_words
    assert {k for k, r in got.items() if r.items == [""]} == {r[0] for r in made_up_rows() if r[1] == "one"}
    assert contamination.find_contamination(nothing, items).count() == 0
    assert contamination.find_contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_text_statistics():
    text = "a b c\n a b c \nx#y é\n\na b c\na b c"
    assert text_statistics(text.encode()) == (14, 16, 1, 2 - 0, 12, 5)


def test_outliers(spark, nothing):
    rng = random.Random(3)
    plain = [(i, " ".join(sentence(rng) for _ in range(rng.randint(8, 30))), "en", f"s{i % 2}") for i in range(500)]
    odd = [(1000 + i, re.sub(" ", " %$ ", plain[i][1]), "en", "s0") for i in range(20)]
    rows = spark.createDataFrame([*plain, *odd, (2000, None, None, None)], "doc_id int, text string, lang string, source string")
    got = {r.doc_id: r for r in judge_quality(rows).collect()}
    assert len(got) == 521 and not any(got[i[0]].kept for i in odd) and got[2000].base_failed
    assert sum(got[i[0]].kept for i in plain) >= 498
    assert judge_quality(nothing).count() == 0


def test_repeated_substrings(docs, nothing):
    rows = sorted(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).select("doc_id", "text").collect())
    known, want = set(), []
    for key, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - 99):
            if data[i : i + 100] in known:
                gone[i : i + 100] = True
            known.add(data[i : i + 100])
        kept = bytes(np.frombuffer(data, "u1")[~gone[:-1]])
        want.append((key, len(data), int(gone.sum()), hashlib.sha256(kept).hexdigest()))
    unique = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    got = substrings.drop_repeated_substrings(unique, chunk_bytes=20_000).withColumn("sha", F.sha2("kept", 256))
    assert sorted(map(tuple, got.select("doc_id", "n_bytes", "n_removed", "sha").collect())) == want
    assert substrings.drop_repeated_substrings(docs).count() == docs.count()
    assert substrings.drop_repeated_substrings(nothing).count() == 0


def test_names_are_sent_as_distances():
    names = np.random.default_rng(3).integers(0, 1 << 64, 200_000, "u8", endpoint=False)
    sent = substrings.Names(names, 4, 60)
    rows = list(sent.rows())
    assert sum(len(packed) for _, _, packed in rows) <= 6 * len(names)  # of 56 bits each
    back = [
        substrings.unpack_sorted(size, np.frombuffer(packed, "u1")) + sent.starts[group]
        for group, size, packed in rows
    ]
    assert np.array_equal(np.concatenate(back), np.unique(names >> np.uint64(4)))


@pytest.mark.parametrize("bits", [8, 9, 12])
def test_repeated_substrings_in_many_groups(spark, monkeypatch, bits):
    rng = random.Random(6)
    texts = ["".join(rng.choices("abcdefgh", k=100)) for _ in range(2000)]
    rows = spark.createDataFrame(list(enumerate(texts + texts)), "doc_id int, text string")
    monkeypatch.setattr(substrings, "GROUP_BYTES", 400_000 / (2**bits - 1.5))
    got = substrings.drop_repeated_substrings(rows, chunk_bytes=50_000)
    assert {r.doc_id for r in got.where("n_removed = 100").collect()} == set(range(2000, 4000))


def test_difference_cover():
    assert {(a - b) % substrings.PERIOD for a in substrings.COVER for b in substrings.COVER} == set(range(57))


@pytest.mark.parametrize("dims,bits", [(2, 3), (3, 2)])
def test_curve_moves_one_step_at_a_time(spark, dims, bits):
    cell = [F.shiftright("id", bits * k).bitwiseAND((1 << bits) - 1).alias(f"c{k}") for k in range(dims)]
    cells = spark.range(1 << bits * dims).select(*cell)
    rows = sorted(cells.select(hilbert_index([F.col(c) for c in cells.columns], bits), "*").collect())
    assert [r[0] for r in rows] == list(range(len(rows)))
    assert all(sum(abs(x - y) for x, y in zip(a[1:], b[1:])) == 1 for a, b in zip(rows, rows[1:]))


def test_curve_shards(docs, nothing):
    got = hilbert_shards(docs.withColumn("shard", F.lit("clash")), ["lang", "source", "size"], "doc_id", 7)
    slots: dict[int, list[int]] = {}
    for r in got.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert sum(sizes) == docs.count() and len(sizes) == 7 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert hilbert_shards(nothing, ["lang"], "doc_id", 7).count() == 0


def test_text_dimensions_are_ordered_by_whole_values(spark):
    # all sources begin alike, and one holds a third of the rows
    names = [f"https://archive.example.org/{i % 16:02}" for i in range(320)] + ["https://archive.example.org/05"] * 160
    rows = spark.createDataFrame([(i, n, i % 3) for i, n in enumerate(names)], "id int, `the.source` string, _total int")
    got = hilbert_shards(rows.withColumn("_place", F.lit(1)), ["the.source"], "id", 16)
    assert got.columns == ["id", "the.source", "_total", "_place", "curve_index", "shard", "slot"]
    found = [(r["shard"], r["slot"], r["the.source"]) for r in got.collect()]
    assert [n for _, _, n in sorted(found)] == sorted(names)


def test_shard_files_hold_whole_documents(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = curve_shards(spark, str(tmp_path))
    files = found.inputFiles()
    assert len(files) == 24 and all("/shard=" in f for f in files)
    texts = lambda rows: sorted((r.doc_id or -1, r.text or "") for r in rows.select("doc_id", "text").collect())
    assert texts(spark.read.parquet(*files)) == texts(docs) and found.count() == docs.count()


def test_shard_files_are_runs_of_the_curve(spark, docs):
    path = fresh_path(spark, "test-shards")
    write_shards(hilbert_shards(docs, ["lang", "source"], "doc_id", 3), path, rows_per_file=5)
    files: dict[str, list[int]] = {}
    for r in spark.read.parquet(path).select("slot", F.input_file_name().alias("file")).collect():
        files.setdefault(r.file, []).append(r.slot)
    assert sum(map(len, files.values())) == docs.count()
    assert all(s == list(range(s[0], s[0] + len(s))) and len(s) <= 5 for s in files.values())


def test_new_words_are_encoded_together():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = WordTokenizer(file)
    plain, seen = words.tokenizer, []

    def encode(texts, **options):
        seen.extend(texts)
        return plain.encode_batch_fast(texts, **options)

    words.tokenizer = SimpleNamespace(encode_batch_fast=encode)
    # made-up words; the last text holds the mark itself and a special token
    texts = [" ".join(f"{a}{b}, It's" for b in "xyzäö") for a in string.ascii_letters]
    for sample, most in ((texts, 2), (["", "one"], 1), (["a\x01b \x01 c<|endoftext|> \x01"], 9)):
        seen.clear()
        got = words.encode([t.encode() for t in sample])
        want = [np.array(plain.encode(t, add_special_tokens=False).ids, words.kind).tobytes() for t in sample]
        assert got == want and len(seen) <= most


def test_parts_of_words_are_encoded_once():
    words = WordTokenizer(f"{TOKENIZERS}/word_bpe_49k.json")
    model, seen = words.tokenizer.model, []
    words.model = SimpleNamespace(tokenize=lambda part: seen.append(part) or model.tokenize(part))
    words.encode(["Word, word. (WORD) word's".encode(), "word Été, été!".encode()])
    assert sorted(seen) == sorted(["word", ",", ".", "(", ")", "'s", "Ã©tÃ©", "!"])


def test_words_get_the_tokens_of_whole_texts():
    words = WordTokenizer(f"{TOKENIZERS}/word_bpe_49k.json")
    latin = [chr(c) for c in range(256)]
    texts = [" ".join(f"x{a}{b}S {a}{b}" for b in latin) for a in latin]
    # made-up words: short forms, added tokens, and characters beyond Latin-1
    texts += ["It'S ''ll 'salut' DON'T're '", "a<|endoftext|>b <|ENDOFTEXT|> <|", "e\u0301 I\u0307 ΟΔΟΣ, œuvre ﬁ ½Ⅳ٣ 日本語😀", "", " \n"]
    got = words.encode([t.encode() for t in texts])
    for text, tokens in zip(texts, got, strict=True):
        want = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(tokens, words.kind).tolist() == want, text


def test_wavelet_matrix():
    for n in (0, 1, 64, 300):
        tokens = np.random.default_rng(n).integers(0, 11, n).astype("u2")
        matrix = WaveletMatrix.build(tokens, 4)
        assert matrix.tokens().tolist() == [matrix.access(i) for i in range(n)] == tokens.tolist()
        for t in range(12):
            places = np.flatnonzero(tokens == t).tolist()
            assert [matrix.select(t, k) for k in range(matrix.rank(t))] == places


def test_token_files(spark, docs, nothing):
    path, file = fresh_path(spark, "test-tokens"), f"{TOKENIZERS}/word_bpe_49k.json"
    write_tokens(docs, path, file, 1, block_tokens=500)
    got = read_documents(spark, path).orderBy("start").collect()
    plain = Tokenizer.from_file(file)
    sizes = {r[0]: len(plain.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in made_up_rows()}
    assert [r.n_tokens for r in got] == [sizes[r.doc_id] for r in got] and len(got) == docs.count()
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    empty = fresh_path(spark, "test-tokens")
    write_tokens(nothing, empty, file, 1)
    assert read_documents(spark, empty).count() == 0


def test_pieces(docs, nothing):
    file = f"{TOKENIZERS}/piece_bpe_32k.model"
    model = SentencePieceProcessor(model_file=file)
    got = pieces.decode_pieces(pieces.encode_pieces(docs, file), file).collect()
    texts = {r[0]: r[1] for r in made_up_rows()}
    assert len(got) == docs.count() and pieces.encode_pieces(nothing, file).count() == 0
    for r in got:
        text = texts[r.doc_id]
        assert r.piece_ids == (None if text is None else model.encode(text))
        assert r.text == (None if text is None else text.replace("▁", " "))


def test_secrets(spark, docs, nothing):
    # none of these is a real credential; all are made up for the test
    rng = random.Random(4)
    code = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    rows = [(i, f'é my token = "{code(40)}" and mail{i}@host{i}.example.com' if i % 2 else f"call 555-0{i}") for i in range(200)]
    rows += [(1000, None), (1001, ""), (1002, "password: abc"), (1003, "AKIA" + "A1" * 8)]
    frame = spark.createDataFrame(rows, "doc_id int, text string")
    field = fit_tagger(frame)
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in find_secrets(frame, field).collect()}
    start = rows[1][1].index("token")
    assert [s[:2] for s in got[1]] == [("assign", start), ("hex", start + 9)]
    assert got[1000] == got[1001] == got[1002] == [] and got[1003] == [("access", 0, 20)]
    assert not any(got[i] for i in range(0, 200, 2))
    hidden_texts = redact_secrets(frame, field).where("doc_id = 1").first().text
    assert "[secret]" in hidden_texts and rows[1][1][14:50] not in hidden_texts
    assert find_secrets(nothing, field).count() == 0
    assert find_secrets(docs, fit_tagger(nothing)).count() == docs.count()


def test_tagger_finds_forms_it_never_saw(spark):
    # none of these is a real credential; all are made up for the test
    rng = random.Random(11)
    pick = lambda letters, n: "".join(rng.choices(letters, k=n))
    hexa, both = "0123456789abcdef", string.ascii_letters + string.digits
    plain = lambda: rng.choice(
        [f"call 555-{pick('0123456789', 4)}", f"mail {pick('abcde', 6)}.{rng.randrange(99)}@mail{rng.randrange(9)}.example.com"]
    )
    rows = [(i, f'{sentence(rng)} token = "{pick(hexa, 40)}" {sentence(rng)} {plain()} {sentence(rng)}') for i in range(150)]
    field = fit_tagger(spark.createDataFrame(rows, "doc_id int, text string"))
    forms = [
        lambda: f"use ghp_{pick(both, 36)} for it",
        lambda: f"Authorization: Bearer {pick(both, 32)}",
        lambda: f"the key sk-live-{pick(both, 24)} works",
        lambda: f"sent eyJ{pick(both, 17)}.{pick(both, 40)}.{pick(both, 43)} along",
        lambda: f"my password is Tr0ub4d{pick('aeiou', 2)}{rng.randrange(10)} now",
        lambda: f"the password correct-horse-{pick('abcdefg', 6)} is long",
    ]
    for form in forms:
        found = 0
        for _ in range(50):
            text = f"{sentence(rng)} {form()} {sentence(rng)}".encode()
            assert not known_secrets(text)
            found += any(k == 3 for k, _, _ in all_secrets(text, field))
        assert found >= 40, form()
    clean = [f"{sentence(rng)} {plain()} {sentence(rng)}" for _ in range(500)]
    clean += [
        f"{sentence(rng)} {words} {sentence(rng)}"
        for words in ("the secret garden blooms", "token economy rewards them", "on 2026-03-02T10:15:00Z", "PostgreSQL and JavaScript")
        for _ in range(25)
    ]
    assert sum(bool(all_secrets(text.encode(), field)) for text in clean) <= 12  # 2%


def test_best_tags_of_a_chain():
    rng = np.random.default_rng(0)
    field = ChainField(["a", "b"])
    field.weights[:2], field.steps = rng.normal(size=(2, 3)), rng.normal(size=(3, 3))
    steps = field._path_steps()
    for chain in ([["a"], ["b"], ["a"]], [["b"]]):
        score = lambda tags: sum(field.weights[field.index[f[0]], t] for f, t in zip(chain, tags)) + sum(
            steps[a, b] for a, b in zip((0, *tags), (*tags, 0))
        )
        best = max(np.ndindex(*[3] * len(chain)), key=score)
        assert tuple(field.tag(chain)) == best
    assert [len(c) for c in chains(b"x abcdefgh1234 secret5678901 plain abcdefgh1234")] == [2, 1]
