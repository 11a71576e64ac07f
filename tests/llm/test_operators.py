"""The language-model operators on small tables built here, against brute-force versions and exact round trips.

All texts, conversations, addresses and numbers below are made up for these tests.
"""

import base64
import gc
import hashlib
import os
import random
import tracemalloc
import zlib
from collections import defaultdict

import duckdb
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hirelake.llm import (bpe, chat, decontamination, exact_dedup, language_id, main_text, packing,
                          personal_data, simhash, token_counts, warc)
from hirelake.operators import components

DOCS = "doc_id long, text string, kept string, text_sha256 string"
WORDS = "one two three four five six seven eight nine ten eleven twelve".split()


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, NULLs, empty texts, repeated rows, a long text, and columns named like results."""
    random.seed(5)
    texts = [" ".join(random.choices(WORDS, k=random.randrange(1, 60))) for _ in range(60)]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts + texts[:20] + [None, "", "  ", "é" * 3000 + ". ok"])]
    return spark.createDataFrame(rows + rows[-2:], DOCS).repartition(4).cache()


def test_exact_copies(spark, docs):
    found = exact_dedup.find_copies(docs).collect()
    groups = defaultdict(list)
    for r in docs.collect():
        groups[r.text or ""].append(r.doc_id)
    assert len(found) == docs.count() and sum(r.kept for r in found) == len(groups)
    for r in found:
        assert r.text_sha256 in {hashlib.sha256(t.encode()).hexdigest() for t, ids in groups.items()
                                 if max(ids) == r.keep_id and len(ids) == r.group_size and r.doc_id in ids}
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in found if r.kept)


def test_exact_copies_match_sql(spark, data_root):
    path = str(data_root / "odd" / "documents.parquet")
    with duckdb.connect() as db:
        db.sql(f"create view documents as from '{path}'")
        expected = db.sql(exact_dedup.EXACT_COPIES_SQL).fetchall()
    got = exact_dedup.find_copies(spark.read.parquet(path)).drop("kept").collect()
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, ((a, b, c, e) for a, b, c, _, e in expected)))


def test_components(spark):
    edges = [(i, i + 1) for i in range(30)] + [(50, 40), (40, 60), (7, 7)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {i: 0 for i in range(1, 31)} | {50: 40, 60: 40}


def test_near_pairs_lose_no_link(spark):
    random.seed(2)
    base = [random.getrandbits(64) for _ in range(30)]
    near = [b ^ (1 << random.randrange(64)) ^ (1 << random.randrange(64)) ^ (random.random() < 0.3) << 5 for b in base for _ in range(6)]
    signed = sorted({x - (x >> 63 << 64) for x in base + near + [0]})
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    got = [tuple(r) for r in simhash.near_pairs(spark.createDataFrame([(x,) for x in signed], "fp long"), 2).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_tokens_and_packing(spark, docs):
    folder = os.environ["TOKENIZER_DIR"]
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for r in token_counts.count_tokens(docs, "byte_bpe_50k.json").collect():
        assert r.n_tokens == len(plain.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert r.n_bytes == len(texts[r.doc_id].encode())
    words = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    unique = docs.dropDuplicates(["doc_id"])
    joined, used = defaultdict(bytes), defaultdict(int)
    for r in packing.pack(unique, "word_bpe_49k.json", window=64).orderBy("sequence_id", "offset").collect():
        assert r.offset == used[r.sequence_id] and r.start == len(joined[r.doc_id]) // 4 and len(r.ids) == 4 * r.length
        joined[r.doc_id] += r.ids
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 64
    for i, text in texts.items():
        ids = words.encode(text, add_special_tokens=False).ids + [2]
        assert zlib.crc32(joined[i]) == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))


def test_unusual_texts_are_encoded_like_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = bpe.load(file.read())
    for text in ["a  b \n\n c\t", "x<|endoftext|>y", "漢字 кот 😀", "don't I'LL", "\x1c\x85 a", " ", "a \n b"]:
        assert encoder.count(text) == len(encoder.tokenizer.encode(text, add_special_tokens=False).ids), text


def test_workers_free_the_tokenizer_after_its_job(spark, docs):
    assert packing.pack(docs, "word_bpe_49k.json").count()

    def encoders(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [sum(type(x).__name__ == "Encoder" for x in gc.get_objects())]})

    assert {r.n for r in spark.range(0, 8, 1, 8).mapInArrow(encoders, "n long").collect()} == {0}


def test_language_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    model = language_id.train(docs.where("doc_id % 4 <> 0"))
    got = language_id.identify(docs.where("doc_id % 4 = 0"), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.98 * len(got)
    odd = spark.createDataFrame([(1, None), (2, "12 !?"), (3, "")], "doc_id long, text string")
    assert {r.lang_pred for r in language_id.identify(odd, model).collect()} == {"und"}


def test_documents_stay_when_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !?", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in language_id.keep_identified(docs, language_id.train(docs)).collect()] == [1]


def test_every_labelled_language_is_learned(spark):
    rows = [(i, f"l{i:03}", f"{chr(0x4E00 + i) * 9} {i}") for i in range(230) for _ in range(2)] + [(999, "rare", "zyx zyx zyx")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language_id.train(docs)
    assert len(model.languages) == 231 and model.predict("zyx zyx")[0] == "rare"


def test_main_text(spark):
    html = ("<body><nav><a href=x>Menu</a></nav><article><h1>Title</h1><p>Caf&eacute;  is\nopen.<p>Second <b>part</b>.</article>"
            "<div class='comments'><p>Nice words, I like them.</p></div><footer>Imprint</footer>")
    pages = spark.createDataFrame([(1, "u", html), (2, "u", None), (3, None, "")], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.extract(pages).collect()}
    assert got == {1: ("Title\nCafé is open.\nSecond part.", 32), 2: ("", 0), 3: ("", 0)}


def test_pages_without_head_end_or_with_empty_drawings_keep_their_text():
    page = "<html><head><meta charset=utf-8><title>T</title><style>p {}</style><body><p>One <svg class='a'/>two.<p>Three <svg><text>x</text></svg>four."
    assert [b.text for b in main_text.blocks(page)] == ["One two.", "Three four."]


def test_reparameterised_question(spark):
    item = "A farmer named Ben has 12 apples and sells 5 apples to Ann each day for 3 dollars so how many days until Ben has none"
    copy = item.replace("Ben", "Tom").replace("12", "40").replace("Ann", "Sue")
    items = spark.createDataFrame([(9, item), (8, None)], "item_id long, text string")
    rows = [(1, f"Before. {copy}. After"), (2, item), (3, "A farmer has no apples to sell today."), (4, None), (5, "")]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id, r.changed) for r in found} == {(1, 9, True), (2, 9, False)}


def test_word_problems_with_other_names_and_numbers(spark):
    random.seed(21)
    verbs, things = "buys sells finds loses paints counts".split(), "apples pears books stones boats lamps".split()

    def story(frame, name, other, numbers):
        steps = [f"{(name, other)[i % 2]} {verb} {n} old {thing} near the market." for i, ((verb, thing), n) in enumerate(zip(frame, numbers))]
        return " ".join(steps) + f" How many things does {name} have in the end?"

    frames = [[(random.choice(verbs), random.choice(things)) for _ in range(4)] for _ in range(20)]
    items = [(i, story(f, "Tom", "Eve", (3, 4, 5, 6))) for i, f in enumerate(frames)]
    docs = [(i, "A word before. " + story(f, "Ann", "Bob", (13, 24, 35, 46))) for i, f in enumerate(frames)]
    docs += [(100, "The market opens at dawn. Old lamps are sold near the gate."), (None, items[0][1])]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.changed for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert all(found[i, i] for i in range(20)) and not any(doc == 100 for doc, _ in found)
    assert [r.doc_id for r in decontamination.drop_leaks(docs, benchmark).collect()] == [100]


def test_leak_with_words_put_in(spark):
    random.seed(8)
    item = ["".join(random.choices("abcdefgh", k=6)) for _ in range(200)]
    text = " ".join(item[:100] + ["other"] * 15 + item[100:])
    docs = spark.createDataFrame([(1, text), (2, " ".join(item[:100]))], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(9, " ".join(item))], "item_id long, text string")).collect()
    assert [(r.doc_id, r.similarity, r.changed) for r in found] == [(1, 192 / 196, False)]


def test_leaks_in_another_case(spark):
    item = "Der Bauer gibt dem Müller heute auf der Straße einen Sack Weizen und holt dann am Abend das Mehl für Brot und Kuchen ab"
    docs = spark.createDataFrame([(1, item.lower()), (2, item.upper()), (3, item), (4, item.title())], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(9, item)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.similarity, r.changed) for r in found} == {(i, 1.0, False) for i in (1, 2, 3, 4)}


def test_short_and_number_heavy_items(spark):
    items = [(1, "Compute 12 + 35 * 7"), (2, "Add 1, 2, 3, 4, 5, 6 and 7"), (3, "Define entropy"), (4, "+ -"), (5, "")]
    rows = [(1, "First compute 12 + 35 * 7 and then rest. Compute 12 + 35 * 7"), (2, "Now ADD 1, 2, 3, 4, 5, 6 and 7."), (3, "define Entropy"),
            (4, "Compute 12 + 35 * 8, add 1, 2, 9, 4, 5, 8 and 7, define an entropy"), (5, "")]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.similarity, r.changed) for r in found.collect()) == [(i, i, 1.0, False) for i in (1, 2, 3)]


def test_short_texts_share_array_operations():
    item = "A farmer named Ben has 12 apples and sells 5 apples to Ann each day for 3 dollars"
    texts = [item, "", "Sells apples. Tom sells apples", item.replace("12", "40"), "the", "Ann"] * 50
    calls = []

    def passes(hashes):
        calls.append(len(hashes))
        return hashes % 3 > 0

    def found(*texts):
        source, at, hashes, slots, _, _ = decontamination.windows(*texts, passes=passes, lengths=(1, 2))
        return sorted(zip(source.tolist(), at.tolist(), hashes.tolist(), slots))

    together = found(*texts)
    assert len(calls) == 5
    assert together == [(i, *window) for i, text in enumerate(texts) for _, *window in found(text)]


def test_leaks_among_neighbours_repeated_ids_and_empty_rows(spark):
    item = "Der Bauer gibt dem Nachbarn heute auf der Wiese einen Sack Weizen und holt dann am Abend das Mehl für Brot ab"
    half = len(item) // 2
    rows = [(1, item[:half]), (2, item[half:]), (3, None), (4, ""), (5, item), (5, item), (6, "Entropy"), (7, "Define"), (8, "entropy"),
            (9, item[:half]), (9, item[half - 25:]), (None, item), (None, None), (10, "define entropy")]
    items = spark.createDataFrame([(1, item), (2, "Define entropy"), (None, None)], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(5, 1), (9, 1), (None, 1), (10, 2)} and len(found) == 4


def test_rare_words_take_no_lasting_memory():
    tracemalloc.start()
    for start in range(0, 200_000, 20_000):
        words = (f"{i:06}".translate(str.maketrans("0123456789", "abcdefghij")) for i in range(start, start + 20_000))
        decontamination.windows(" ".join(words))
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept < 12_000_000


def test_archives_round_trip(spark, tmp_dir):
    texts = ["a\r\n\r\nWARC/1.1\r\n", "é" * 5000, "", None, "same", "same", "\n", "x\n" * 700]
    pages = spark.createDataFrame([(i, f"http://h/{i}", t) for i, t in enumerate(texts)], "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_dir}/w", least_bytes=1, chunk_bytes=512)
    chunks = warc.read_chunks(spark, f"{tmp_dir}/w", chunk_bytes=300).cache()
    assert chunks.selectExpr("max(length(content))").first()[0] <= 300
    got = {int(r.page_id): r for r in warc.payloads(chunks).collect()}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        assert got[i].intact and got[i].payload_bytes == len(data)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert (got[4].record_type, got[4].refers_to, got[5].record_type) == ("revisit", "5", "response")
    headers = spark.read.text(f"{tmp_dir}/w", lineSep="WARC/1.1").where("value like '%WARC-Type%'")
    dated = r"WARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n"
    assert headers.where(~headers.value.rlike(dated)).isEmpty()
    assert headers.where("value like '%WARC-Type: revisit%' and value not like '%WARC-Profile: http%'").isEmpty()


def test_chat_windows_round_trip(spark):
    random.seed(4)
    parts = ["word", "<|end|>", "\\", "<|turn|>\n", "", "x\\<|"]
    rows = [(c, t, "system" if not t and c % 2 else random.choice(["user", "assistant"]), " ".join(random.choices(parts, k=random.randrange(30))))
            for c in range(6) for t in range((1, 5, 300)[c % 3])] + [(9, 0, None, None)]
    windows = chat.format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=120, history=40)
    got = {r.conv_id: r for r in chat.read_back(windows).collect()}
    for conv in {r[0] for r in rows}:
        turns = [r for r in rows if r[0] == conv]
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns)
        learned = "".join(text for _, _, role, text in turns if role == "assistant")
        assert got[conv].n_turns == len(turns) and got[conv].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_personal_data(spark):
    rows = [(1, "😀 mail a.b@c.example or +49 30 1234567, 10.0.0.256 10.0.0.25"), (2, "card 4111 1111 1111 1111"), (3, None), (4, "plain words"), (4, "plain words")]
    rows += [(10 + i, f"report {i} zebrafink wrote to z@q.example today") for i in range(4)] + [(20 + i, "report today wrote") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {
        r.doc_id: ([(s.kind, s.start, s.end) for s in r.base], [s.value for s in r.terms]) for r in personal_data.find_personal_data(docs).collect()}
    assert got[1][0] == [("email", 7, 20), ("phone", 24, 38), ("ip", 51, 60)] and got[2][0] == [("card", 5, 24)]
    assert got[3] == got[4] == ([], []) and got[10][1] == ["zebrafink"]
    clean = {r.doc_id: r.text for r in personal_data.sanitize(docs).collect()}
    assert clean[10] == "report 0  wrote to [email] today" and clean[4] == "plain words" and clean[3] is None


def test_terms_disclose_an_entity_in_a_single_text(spark):
    rows = [(1, "the falconer wrote to q@q.example today")] + [(10 + i, "the report wrote to today") for i in range(40)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: [s.value for s in r.terms] for r in found.collect() if r.terms} == {1: ["falconer"]}


def test_terms_disclose_entities_that_occur_once_anywhere_in_the_document(spark):
    filler = "the report was read today and then " * 20
    rows = [(1, f"Wu Quenneville, falconer. {filler} Write to wu.q@q.example now"), (2, f"Ask Bo. {filler} Call +49 30 1234567 now")]
    rows += [(10 + i, f"Write now, ask or call. {filler} to") for i in range(40)]
    docs = spark.createDataFrame(rows + rows[:1] * 2, "doc_id long, text string")
    got = {r.doc_id: [s.value for s in r.terms] for r in personal_data.find_personal_data(docs).collect()}
    assert got == {1: ["Wu", "Quenneville", "falconer"], 2: ["Bo"]} | {10 + i: [] for i in range(40)}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert exact_dedup.find_copies(none).count() == simhash.near_duplicates(none).count() == personal_data.find_personal_data(none).count() == 0
    assert language_id.identify(none, language_id.train(none.selectExpr("*", "kept as lang"))).count() == main_text.extract(pages).count() == 0
    assert packing.pack(none, "word_bpe_49k.json").count() == token_counts.count_tokens(none, "byte_bpe_50k.json").count() == 0
