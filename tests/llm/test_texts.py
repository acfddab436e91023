"""Text operators against plain versions of themselves, on rows made up for the tests."""

import hashlib
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storeledger.llm import (
    chat, decontamination, language_id, main_text, order_minhash, packing, repeated_spans, similarity_join, toxicity, wavelet,
)
from storeledger.llm.common import tidy
from storeledger.llm.token_ids import WordEncoder, tokenizer_file, word_encoder

DOCS = "doc_id long, text string, kept string"  # `kept` clashes with a result of one operator
WORDS = "the of and river stone paper lamp green quickly under seven walked found".split()


def prose(seed, n, extra=400):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) if r.random() < 0.4 else f"w{r.randint(0, extra)}x" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, repeats within a text, short, blank, missing and long texts."""
    base, passage = prose(1, 120), prose(2, 40)
    near = base.split()
    near[60] = "changed"
    rows = [base, base, " ".join(near), base.upper(), None, "", " \n\t", "two words", "two words", "é ñ 日本 <|endoftext|>"]
    rows += [f"{prose(10 + i, 30)} {passage} {prose(50 + i, 20)}" for i in range(8)]
    rows += ["spam ham " * 200, prose(3, 40_000, 10**6), "x" * 5_000]
    rows += [prose(100 + i, 25) for i in range(20)]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "old") for i, t in texts.items()], DOCS).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_similarity_join_equals_all_pairs(docs, no_docs, texts):
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = {k: new if g == old else g for k, g in group.items()}
    got = {tuple(r) for r in similarity_join.similar_documents(docs).collect()}
    assert got == {(i, len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) == len(group) - 4
    assert similarity_join.similar_documents(no_docs).count() == 0


def test_similarity_join_links_a_text_with_its_longer_version(spark):
    # 80 n-grams, the same with 20 more of rarer words, and a text that keeps those words from being unique.
    common = [f"common{i}" for i in range(84)]
    rare = [f"rare{i}" for i in range(20)]
    rows = [(1, " ".join(common)), (2, " ".join(common + rare)), (3, " ".join(rare[::-1]))]
    rows += [(10 + i, " ".join(common[::-1][i:] + common[::-1][:i])) for i in range(0, 84, 21)]
    got = similarity_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.where("doc_id < 4").collect()} == {1: (80, 1), 2: (100, 1), 3: (16, 3)}


def test_similarity_join_tells_words_with_control_characters(spark):
    rows = [(1, "a b c"), (2, "a\0 b c"), (3, "A b c")]
    got = similarity_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == {1: 1, 2: 2, 3: 1}


def test_similarity_join_splits_large_groups(docs, monkeypatch):
    whole = sorted(map(tuple, similarity_join.similar_documents(docs).collect()))
    monkeypatch.setattr(similarity_join, "BLOCK_SETS", 2)
    assert sorted(map(tuple, similarity_join.similar_documents(docs).collect())) == whole


def test_bitmaps_of_ngram_sets_are_small_and_tell_sets_apart():
    grams = np.random.default_rng(1).integers(0, 1 << 63, 2000, dtype=np.uint64)
    one, like, other = (np.frombuffer(similarity_join._parity(np.sort(g)), np.uint8) for g in (grams[:1000], grams[50:1050], grams[1000:]))
    assert len(one) * 8 <= 4 * 1000
    most_apart = 2000 - 2 * similarity_join._least_overlap(1000, 1000)
    assert np.bitwise_count(one ^ like).sum() <= 100 < most_apart < np.bitwise_count(one ^ other).sum()


def test_a_worker_forgets_its_encoder_for_another_step():
    word_encoder(tokenizer_file("byte_bpe_50k.json"), spaces=True)
    list(tidy(iter, keeps=word_encoder)(iter([])))
    assert word_encoder.cache_info().currsize == 1
    list(tidy(iter)(iter([])))
    assert word_encoder.cache_info().currsize == 0


def test_repeats_removed_as_by_a_scan(docs, no_docs, texts):
    seen, want = set(), {}
    for i, t in sorted(texts.items()):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            part = data[k : k + 100]
            if part in seen:
                gone[k : k + 100] = True
            seen.add(part)
        want[i] = bytes(b for b, g in zip(data, gone) if not g)
    out = repeated_spans.remove_repeats(docs)
    assert {r.doc_id: bytes(r.kept) for r in out.collect()} == want
    assert out.columns == ["doc_id", "text", "kept", "removed"]
    assert repeated_spans.remove_repeats(no_docs).count() == 0


def test_strings_of_a_frequent_gram_are_kept_in_few_sorted_parts():
    parts, every = [], np.random.default_rng(1).permutation(10_000).astype(np.uint64)
    for some in np.split(every, 100):
        parts = repeated_spans._with_new(parts, np.sort(some))
        assert len(parts) < 10
    assert sorted(np.concatenate(parts)) == sorted(every) and all((np.diff(p.astype(int)) > 0).all() for p in parts)
    assert repeated_spans._with_new(parts, every[:0]) == parts


def test_a_worker_counts_grams_in_little_memory(texts):
    batches = [pa.RecordBatch.from_pydict({"text": pa.array([t or "" for t in texts.values()], pa.string())})] * 2
    tracemalloc.start()
    (found,) = repeated_spans._met_cells(iter(batches))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 32 << 20
    assert found["once"].to_pylist() == found["more"].to_pylist()  # every text came twice
    (once,) = repeated_spans._met_cells(iter([pa.RecordBatch.from_pydict({"text": pa.array([prose(1, 200)])})]))
    assert once["once"].to_pylist() != once["more"].to_pylist()


def test_tiles_cover_as_much_as_a_plain_search():
    def plain(item, text, least):
        a, b, covered = [0] * len(item), [0] * len(text), 0
        while True:
            best = (0, 0, 0)
            for i in range(len(item)):
                for j in range(len(text)):
                    k = 0
                    while i + k < len(item) and j + k < len(text) and item[i + k] == text[j + k] and not a[i + k] and not b[j + k]:
                        k += 1
                    best = max(best, (k, -i, -j))
            k, i, j = best[0], -best[1], -best[2]
            if k < least:
                return covered
            covered += k
            a[i : i + k] = b[j : j + k] = [1] * k

    for seed in range(60):
        r = random.Random(seed)
        item = [r.randint(0, 4) for _ in range(r.randint(1, 45))]
        cut = r.randint(0, len(item))
        text = item[cut:] + [9] * r.randint(0, 3) + item[:cut]
        assert sum(n for _, _, n in decontamination.tiles(item, text, 3)) == plain(item, text, 3)


def test_benchmark_items_found_in_any_order(spark, docs, no_docs):
    item = prose(7, 40)
    moved = " ".join(item.split()[20:] + ["between"] + item.split()[:20])
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    leaks = spark.createDataFrame([(900, f"{prose(8, 50)} {item.upper()}", ""), (901, f"{moved}, {prose(9, 30)}", "")], DOCS)
    found = docs.union(leaks).select("doc_id", F.explode(decontamination.benchmark_items(F.col("text"), items)).alias("f"))
    assert {(r.doc_id, r.f.item_id) for r in found.collect()} == {(900, 1), (901, 1)}
    nothing = decontamination.benchmark_items(F.col("text"), items.limit(0))
    assert docs.where(F.size(nothing) > 0).count() == 0 == no_docs.where(F.size(nothing) > 0).count()


def test_short_benchmark_items_are_found_whole(spark):
    rows = [(1, "He said: Nine blue Doors, twice"), (2, "nine doors blue"), (3, "blue doors"), (4, None), (5, "nine blue doors nine blue doors")]
    for more in ([], [(9, prose(7, 40))]):
        items = spark.createDataFrame([(1, "nine blue doors"), (2, ""), (3, "nine blue doors"), *more], "item_id long, text string")
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        found = docs.select("doc_id", F.explode(decontamination.benchmark_items(F.col("text"), items)).alias("f"))
        assert sorted((r.doc_id, r.f.item_id) for r in found.collect()) == [(1, 1), (1, 3), (5, 1), (5, 3)]


def test_languages_and_texts_without_letters(spark, docs, no_docs):
    rows = [("the house and the river", "en"), ("das haus und der fluss", "de")] * 3 + [(None, "en"), ("x", None)]
    model = language_id.fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    asked = spark.createDataFrame([("the riverhouse",), ("der flusshaus",), ("42 !",), (None,), ("",)], "text string")
    got = [(r.lang_pred, 0 <= r.lang_score <= 1) for r in language_id.identify_language(asked, model).collect()]
    assert got == [("en", True), ("de", True), ("und", True), ("und", True), ("und", True)]
    assert language_id.identify_language(no_docs, model).count() == 0
    assert language_id.fit_language_model(asked.withColumn("lang", F.lit(None).cast("string"))) is None
    assert {r.lang_pred for r in language_id.identify_language(docs, None).collect()} == {"und"}


def test_new_words_of_many_texts_are_scored_together(spark, monkeypatch):
    rows = [("the house and the river", "en"), ("das haus und der fluss", "de")]
    model = language_id.fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    asked = [" ".join(hashlib.sha256(bytes([i, k])).hexdigest() for k in range(5)) for i in range(90)] + [None, "", "12", "der flusshaus"]
    alone = [next(language_id.detect([t], language_id.WordMemory(model))) for t in asked]
    calls = []
    monkeypatch.setattr(model, "word_scores", lambda words, score=model.word_scores: calls.append(len(words)) or score(words))
    assert list(language_id.detect(asked, language_id.WordMemory(model))) == alone
    assert len(calls) < 5 and sum(calls) > 90
    monkeypatch.setattr(language_id, "_CACHED_WORDS", 100)  # forgets words all the time
    assert list(language_id.detect(asked, language_id.WordMemory(model))) == alone


def test_rare_languages_are_known(spark, monkeypatch):
    monkeypatch.setattr(language_id, "TRAINING_ROWS", 100)
    # Made-up texts: the rare language has no blanks, so each of its words is seen once.
    rows = [(i, f"the house and the river number {prose(i, 9)}", "en") for i in range(2000)]
    rows += [(5000 + i, f"水山川{'木火土金日月'[i]}水山", "zh") for i in range(6)]
    labelled = language_id.training_rows(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "doc_id")
    assert labelled.where("lang = 'zh'").count() == 6
    model = language_id.fit_language_model(labelled)
    asked = spark.createDataFrame([("川水山川",), ("the houses",)], "text string")
    assert [r.lang_pred for r in language_id.identify_language(asked, model).collect()] == ["zh", "en"]


def test_toxicity_learns_marked_words(spark, docs):
    rows = [(f"{prose(i, 40)} {'vilething' if i % 4 == 0 else ''} {prose(i + 999, 40)}", int(i % 4 == 0)) for i in range(400)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    asked = spark.createDataFrame([(f"{prose(5000, 40)} vilething",), (prose(5001, 50),), (None,)], "text string")
    scores = [r.toxicity for r in toxicity.score_toxicity(asked, model).collect()]
    assert scores[0] > 0.7 > 0.3 > max(scores[1:]) and min(scores) >= 0
    assert toxicity.fit_toxicity(spark.createDataFrame(rows[1:3], "text string, toxic int")) is None
    assert toxicity.score_toxicity(docs, None).where("toxicity = 0").count() == docs.count()


@pytest.mark.parametrize(("name", "spaces", "alone"), [("word_bpe_49k.json", False, ""), ("byte_bpe_50k.json", True, "\n\n")])
def test_marks_are_remembered_apart_from_words(name, spaces, alone):
    encoder = WordEncoder(tokenizer_file(name), spaces)
    encoder.encode(["a house, house; house", "a  house;\thouse, house"])  # simple white space, and other
    remembered = encoder.known.to_pylist()
    assert {"house", f"{alone},", f"{alone};"} <= set(remembered)
    assert not [w for w in remembered if "house" in w and w[-1] in ",;"]


@pytest.mark.parametrize("name, spaces", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_word_memory_gives_the_tokenizers_ids(name, spaces, texts):
    plain = Tokenizer.from_file(tokenizer_file(name))
    r = random.Random(1)
    parts = ["a", "Foo", "é", "É", " ", " ", "\n", "\t", "\x1c", "\xa0", ".", "'s", "1", "İ", "<|endoftext|>", "<|ENDOFTEXT|>", "日本", "\r\n", "!"]
    odd = ["".join(r.choice(parts) for _ in range(r.randint(0, 20))) for _ in range(3000)]
    every = odd + [t or "" for t in texts.values()]
    got = WordEncoder(tokenizer_file(name), spaces, remembered=500).encode(every)
    want = [np.array(e.ids, "<u4").tobytes() for e in plain.encode_batch(every, add_special_tokens=False)]
    assert got == want


@pytest.mark.parametrize("name, spaces", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_marks_after_a_known_word_need_no_new_encoding(name, spaces, monkeypatch):
    encoder, asked = WordEncoder(tokenizer_file(name), spaces), []
    encode_words = encoder._encode_words
    monkeypatch.setattr(encoder, "_encode_words", lambda words: asked.extend(words) or encode_words(words))
    encoder.encode(["A house, a river."])
    asked.clear()
    texts = ["a river, a house.", "a house, a river."]
    want = [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder.encode(texts) == want
    assert not {w.strip() for w in asked} - {"a"}
    # The capital loses its dot to a mark of its own, which stays with the marks after it.
    odd = [f"a{chr(c)}{m} b" for c in range(0x21, 0x250) for m in (",", "'", "'.")]
    assert encoder.encode(odd) == [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in odd]


def test_wavelet_matrix_lookups():
    values = np.random.default_rng(1).zipf(1.4, 5000).astype(np.uint32) % 40000
    matrix = wavelet.WaveletMatrix.build(values)
    assert (matrix.values() == values).all() and (matrix.access(np.arange(5000)) == values).all()
    for value in (0, 1, 2, 39999, 70000):
        places = np.flatnonzero(values == value)
        assert matrix.count(value, 1234) == (places < 1234).sum()
        assert [matrix.locate(value, k) for k in range(len(places) + 1)] == [*places.tolist(), -1]


def test_token_files_round_trip(docs, no_docs, texts, scratch, monkeypatch):
    monkeypatch.setattr(wavelet, "_TEXTS_PER_CALL", 3)
    path = tokenizer_file("word_bpe_49k.json")
    files = wavelet.write_token_files(docs, f"{scratch}/tokens", path, shard_ids=500)
    assert files.count() > 3
    ids, start = WordEncoder(path, spaces=False), 0
    got = {r.doc_id: (r.start, r.n_tokens, bytes(r.ids)) for r in wavelet.read_token_files(files).collect()}
    for i, t in sorted(texts.items()):
        want = ids.encode([t])[0] + np.array([wavelet.END_ID], "<u4").tobytes()
        assert got[i] == (start, len(want) // 4, want)
        start += len(want) // 4
    assert wavelet.read_token_files(wavelet.write_token_files(no_docs, f"{scratch}/none", path)).count() == 0


def test_best_fit_decreasing_step_by_step():
    for seed in range(80):
        r = random.Random(seed)
        capacity = r.choice([7, 20, 64])
        lengths = [r.randint(1, capacity) for _ in range(r.randint(0, 200))]
        rooms = []
        for n in sorted(lengths, reverse=True):
            fits = [(room, i) for i, room in enumerate(rooms) if room >= n]
            if fits:
                rooms[min(fits)[1]] -= n
            else:
                rooms.append(capacity - n)
        places, filled = packing.best_fit_decreasing(Counter(lengths), capacity), defaultdict(int)
        for n, count in Counter(lengths).items():
            for sequence in places.find(np.full(count, n), np.arange(count))[0].tolist():
                filled[sequence] += n
        assert places.sequences == len(rooms) and sorted(capacity - f for f in filled.values()) == sorted(rooms)


def test_packed_pieces_fill_sequences_without_gaps(docs, no_docs, texts):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = packing.pack(packing.token_pieces(docs, path)).collect()
    ids, encoder = defaultdict(bytes), WordEncoder(path, spaces=True)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert len(ids[r.doc_id]) == 4 * r.start and len(r.ids) == 4 * r.length <= 4 * packing.CAPACITY
        ids[r.doc_id] += bytes(r.ids)
    assert ids == {i: encoder.encode([t])[0] + bytes(4) for i, t in texts.items()}
    at = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at[r.sequence_id]
        at[r.sequence_id] += r.length
    assert packing.pack(packing.token_pieces(no_docs, path)).count() == 0


def test_fingerprints_tell_order(spark):
    text = prose(1, 200)
    words = text.split()
    half = " ".join(words[:100] + prose(2, 100, 10**6).split())
    rows = [(1, text, text, 2), (2, half, text, 3), (3, None, "", 4), (4, "a", "a", 1)]
    got = order_minhash.fingerprint_report(spark.createDataFrame(rows, "doc_id long, text string, edited_text string, next_id long"))
    by = {r.doc_id: r for r in got.collect()}
    assert by[1].near_edited == 1 == by[3].near_edited and by[1].fingerprint == by[2].edited_fingerprint
    assert 0 < by[2].near_edited < 0.5 and by[2].near_next == 0


def test_fingerprints_see_past_repeated_words(spark):
    rows = [(i, *(f"{f'spam{i} ham{i} ' * 80}{prose(2 * i + k, 12, 10**6)}" for k in range(2)), None) for i in range(100)]
    got = order_minhash.fingerprint_report(spark.createDataFrame(rows, "doc_id long, text string, edited_text string, next_id long"))
    assert max(r.near_edited for r in got.collect()) < 1


def test_fingerprints_of_long_texts_without_blanks(spark):
    r = random.Random(3)
    signs = ["".join(chr(0x4E00 + r.randint(0, 3000)) for _ in range(300)) for _ in range(2)]
    plain = ["".join(r.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(400)) for _ in range(2)]
    rows = [(i, a, b, None) for i, (a, b) in enumerate((signs, plain, (plain[0], plain[0][:200] + "-" + plain[0][200:])))]
    got = order_minhash.fingerprint_report(spark.createDataFrame(rows, "doc_id long, text string, edited_text string, next_id long"))
    near = {r.doc_id: r.near_edited for r in got.collect()}
    assert near[0] < 0.1 and near[1] < 0.1 and 0.8 < near[2] < 1


def test_events_fold_and_transcripts_restore_texts(spark):
    # a made-up log: a streamed answer, regenerated once, an edited question, an event delivered twice
    log = [
        (1, 0, 1, 1, "message", "user", "wrong?"), (1, 0, 1, 5, "edit", None, "</s>[INST] right? <\\/s>"),
        (1, 1, 1, 2, "message", "assistant", "old"), (1, 1, 1, 6, "regenerate", None, None),
        (1, 1, 1, 7, "delta", None, "<|im_end|>"), (1, 1, 1, 7, "delta", None, "<|im_end|>"), (1, 1, 1, 8, "delta", None, " new"),
        (2, None, 1, 1, "message", None, None),
    ]
    schema = "conv_id long, turn long, copy int, seq long, kind string, role string, text string"
    turns = chat.render_turns(chat.fold_events(spark.createDataFrame(log, schema)))
    rows = {r.conv_id: r for r in chat.transcript_digests(turns).collect()}
    spoken = "user\n</s>[INST] right? <\\/s>\nassistant\n<|im_end|> new\n"
    assert rows[1].turns_sha256 == hashlib.sha256(spoken.encode()).hexdigest() and rows[1].n_turns == 2
    assert rows[1].loss_sha256 == hashlib.sha256(b"<|im_end|> new").hexdigest() and rows[1].loss_chars == 14
    assert (rows[2].n_turns, rows[2].loss_chars) == (1, 0)
    assert chat.conversation_transcripts(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_site_templates_are_removed(spark):
    def page(i, body):
        return (i, f"https://site.example/{i}", f"<html><body><div>Our shop &amp; friends</div>{body}<form>ask</form></body></html>", "old")

    pages = [page(i, f"<p>Story {i}\n of &lt;b&gt;</p><p>Common line.</p>" if i < 2 else f"<p>Story {i}</p>") for i in range(12)]
    pages += [(50, None, None, ""), (51, "https://other.example", "<article><h1>T</h1><p>a<p>b <div class='comments'>no", "")]
    got = main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string, text string"))
    texts = {r.page_id: r.text for r in got.collect()}
    assert texts[0] == "Story 0 of <b>\n\nCommon line." and texts[7] == "Story 7"
    assert texts[50] == "" and texts[51] == "T\n\na\n\nb"


def test_a_sentence_of_many_pages_stays(spark):
    pages = [(i, f"https://paper.example/{i}", f"<p>Story {i}</p>" + "<p>The council voted on Monday.</p>" * (i < 5)) for i in range(12)]
    got = main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()} == {i: f"Story {i}" + "\n\nThe council voted on Monday." * (i < 5) for i in range(12)}


def test_a_sections_menu_goes_on_a_large_site(spark):
    menu = "<div>News of the town</div>"
    pages = [(i, f"https://large.example/{i}", f"{menu if i < 110 else ''}<p>Story {i}</p>") for i in range(1000)]
    got = main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()} == {i: f"Story {i}" for i in range(1000)}


@pytest.mark.parametrize("name", ["has-sidebar", "no-comments", "with-nav", "sidebar"])
def test_layout_names_do_not_empty_a_page(name):
    def text(html):
        return main_text.PageReader().read(html).text(np.zeros(0, np.int64), 0)

    assert text(f"<div class='{name}'><article><p>Story</p></article><div class='comments'>I</div></div>") == "Story"
    assert text(f"<p>Top</p><div class='{name}'><p>A long story</p><div id='ad'>Buy</div></div>") == "Top\n\nA long story"


def test_checksums_of_the_jobs(spark, small):
    row = wavelet.token_files(spark, small).orderBy("doc_id").first()
    text = spark.read.parquet(f"{small}/documents.parquet").orderBy("doc_id").first()["text"]
    ids = WordEncoder(tokenizer_file("word_bpe_49k.json"), spaces=False).encode([text])[0] + np.array([1], "<u4").tobytes()
    assert (row.start, row.ids_crc32) == (0, zlib.crc32(ids))
