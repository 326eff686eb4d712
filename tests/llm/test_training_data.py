"""The operators on small rows made up for these tests, against plain Python."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from moodtally.llm import (
    inner_product, nearest, packing, pieces, quality, recurring_lines, secrets, similar_documents, surrogates, url_filter,
)
from moodtally.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, node string, text_hash string"
WORDS = [f"word{i}" for i in range(400)]
BASE = " ".join(WORDS[:120])
# Odd rows: null and empty texts, a repeated row, a null id, a very long text, one long word.
ROWS = [
    (1, BASE), (2, BASE + " more"), (3, BASE), (3, BASE), (4, " ".join(reversed(WORDS))), (5, None), (6, ""), (7, "  \n"),
    (8, "one two"), (9, "One TWO"), (None, "nobody knows"), (10, "x" * 5000), (11, " ".join(WORDS * 60)),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "en", "n", "h") for r in ROWS], DOCS)


def test_similar_groups_match_brute_force(docs):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in ROWS if i is not None}
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    got = similar_documents.similar_groups(docs).collect()
    assert len(got) == len(ROWS)
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in got if r.doc_id} == {i: (least[i], len(sets[i])) for i in sets}


def test_one_document_of_each_group_stays(docs):
    kept = similar_documents.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8, 10, 11]
    assert similar_documents.without_near_copies(docs.limit(0)).count() == 0


def test_empty_texts_leave_links_alone(spark):
    # All in one partition, so that nulls stand beside hashes and large ids.
    big = 2**60
    rows = [(big + 1, BASE), (big + 3, ""), (None, None), (big + 5, BASE + " more"), (big + 7, BASE)]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.component_id for r in similar_documents.similar_groups(table).collect()}
    assert got == {None: None, big + 1: big + 1, big + 3: big + 3, big + 5: big + 1, big + 7: big + 1}
    assert {r.doc_id for r in similar_documents.without_near_copies(table).collect()} == {None, big + 1, big + 3}
    assert {r.doc_id for r in packing.pack(table).collect()} == {r[0] for r in rows}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_new_words_of_a_text_are_encoded_together(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    words, calls = packing.WordEncoder(path), []
    encoded = words._encoded
    monkeypatch.setattr(words, "_encoded", lambda texts: calls.extend(texts) or encoded(texts))
    for text in (" ".join(f"né{i}x-{i}'ll\nĠ{i}" for i in range(500)), "one two\n three ", " x", ""):
        assert words.encode(text).tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(calls) < 12


def test_packing_keeps_every_token(docs):
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    rows = packing.pack(docs, length=256).toPandas()
    for doc_id, text in {r[0]: r[1] for r in ROWS if r[0] not in (3, None)}.items():
        own = rows[rows.doc_id == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == encode.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
    for _, pieces_of in rows.sort_values("offset").groupby("sequence_id"):
        assert pieces_of.length.sum() <= 256
        assert pieces_of.offset.tolist() == [0, *pieces_of.length.cumsum()[:-1]]
    assert packing.pack(docs.limit(0)).count() == 0


def test_best_cuts_cost_least():
    random = np.random.default_rng(3)
    places = np.concatenate([[0], np.cumsum(random.integers(1, 12, 60))])
    penalty = random.integers(0, 5, len(places))
    cost = [0.0]
    for j in range(1, len(places)):
        pad = lambda n: 0 if n == 16 else packing.SHORT_SEQUENCE if n & (n - 1) == 0 else 16 - n
        ways = [(cost[i], places[j] - places[i]) for i in range(j) if places[j] - places[i] <= 16]
        cost.append(min(c + min(pad(n), 16 - n) for c, n in ways) + penalty[j])
    cuts = packing.best_cuts(places, penalty, 16, True)
    index = {int(p): i for i, p in enumerate(places)}
    spent = sum(min(16 - (b - a), packing.SHORT_SEQUENCE if (b - a) & (b - a - 1) == 0 else 16) + penalty[index[b]] for a, b in zip(cuts, cuts[1:]))
    assert spent == cost[-1]


def test_pieces_round_trip(docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    encoded = pieces.encode_documents(docs, model)
    rows = encoded.collect()
    assert all(r.exact for r in rows)
    texts = [t for _, t in ROWS]
    assert sorted(map(list, (r.ids for r in rows))) == sorted(library.encode(t or "") for t in texts)
    assert sorted(r.text for r in pieces.decode_documents(encoded, model).collect()) == sorted(t or "" for t in texts)


def test_best_scored_pieces_equal_the_library(tmp_path):
    random, letters = np.random.default_rng(11), "abcé" + pieces.SPACE
    model = ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 1, True  # 1: unigram
    model.normalizer_spec.remove_extra_whitespaces = False
    add = lambda piece, score, kind: model.pieces.add(piece=piece, score=score, type=kind)
    add("<unk>", 0, 2)
    for b in range(256):
        add(f"<0x{b:02X}>", 0, 6)
    made = {"".join(random.choice([*letters], random.integers(1, 5))) for _ in range(120)}
    for piece in sorted({"a", "b", pieces.SPACE, *(p for p in made if pieces.SPACE not in p[1:])}):
        # Eighths add up exactly, so ties are ties in the library's shorter floats, too.
        add(piece, -float(random.integers(8, 96)) / 8, 1)
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())
    library, own = SentencePieceProcessor(model_file=str(path)), pieces.PieceCodec(str(path), bpe=False)
    texts = ["".join(random.choice([*"aabbcé xß"], random.integers(1, 40))) for _ in range(500)]
    for text in ["", " ", "a", "ßß", "日本 a", "abc " * 2000, *texts]:
        assert own.encode(text).tolist() == library.encode(text), text
        assert own.decode(own.encode(text)) == text


def test_vector_searches(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(300, 12))
    vectors[20:40] = vectors[20]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 12), (902, [0.0] * 12), (903, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = table.filter("vec_id % 20 = 0")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in inner_product.largest_products(table, asked, k=4).collect()}
    whole = np.vstack([np.floor(256 * vectors), np.zeros(12)])
    ids = np.array([*range(300), 902])
    for q in range(0, 300, 20):
        products = whole @ whole[q]
        order = [i for i in np.lexsort((ids, -products)) if ids[i] != q][:4]
        assert [got[q, k + 1] for k in range(4)] == [(ids[i], int(products[i])) for i in order]
    hits = 0
    near = nearest.nearest(table, asked, k=5).toPandas()
    for q in range(0, 300, 20):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(300), distance)) if i != q][:5]
        hits += len(set(order) & set(near[near.query_id == q].vec_id))
    assert hits >= 0.9 * 5 * 15


def test_inner_products_are_exact_for_large_and_empty_vectors(spark):
    # Made-up vectors whose products lie far above 2**53 and differ in their last digits only.
    big = 2.0**22
    vectors = {0: [big, big, 1.0], **{i: [big, big, i / 256] for i in range(1, 30)}, 40: [-big, 0.0, 0.0], 41: [], 60: []}
    table = spark.createDataFrame([*vectors.items()], "vec_id long, embedding array<double>")
    got = {}
    for r in inner_product.largest_products(table, table.filter("vec_id in (0, 40, 60)"), k=4).collect():
        got[r.query_id, r["rank"]] = (r.vec_id, r.score)
    whole = {i: [int(256 * x) for x in v] for i, v in vectors.items()}
    for q in (0, 40, 60):
        products = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:4]
        assert [got[q, k + 1] for k in range(4)] == [(i, -p) for p, i in products]


def test_queries_of_a_block_are_compared_in_groups(spark, monkeypatch):
    vectors = np.random.default_rng(6).normal(size=(200, 12))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    search = lambda: sorted(map(tuple, nearest.nearest(table, table, k=3, curves=2).collect()))
    whole = search()
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 20)
    assert search() == whole


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block"), (None, "/", "block")], "host string, path string, verdict string")
    urls = ["http://b.A.org/xy?q", "http://a.org/y", "http://ba.org/x", "no url", None, "s://org", "x://c.net/#://org/"]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)] + [(0, urls[0], "mine")], "page_id int, url string, rule string")
    got = sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, "review").select("page_id", "host", "path", F.coalesce("rule", F.lit("-")).alias("rule"), "verdict").collect())
    assert got[:2] == [(0, "b.a.org", "/xy", "a.org/x", "block")] * 2
    assert [g[3:] for g in got[2:]] == [("org/", "allow"), ("org/", "allow"), ("-", "review"), ("-", "review"), ("-", "review"), ("-", "review")]


def test_surrogates_are_consistent(spark):
    # Made-up persons and numbers.
    text = "Mr. John Smith, john.smith@firm.com, +1 (212) 555-0100, 10.1.2.3, 4111 1111 1111 1111. Version 2.0 costs 15."
    table = spark.createDataFrame([(1, text), (2, text), (3, None), (4, "Mr. Paul Smith"), (5, "")], "doc_id long, text string")
    done = surrogates.replace_personal_data(table, "key")
    new = {r.doc_id: r.text for r in done.collect()}
    assert new[1] == new[2] and new[3] is None and new[5] == ""
    assert not re.search(r"John|Smith|firm|555-0100|10\.1\.2\.3|4111 1111", new[1])
    assert new[1].endswith("Version 2.0 costs 15.") and new[1].split(",")[0].split()[2] == new[4].split()[2]
    assert surrogates.surrogate_collisions(done).count() == 0
    everyone = {surrogates.surrogate("ssn", f"{i:03}-00-0000", "key") for i in range(1000)}
    assert len(everyone) == 1000


def test_parts_of_names_follow_the_full_name():
    # Made-up persons.
    text = "Smith called. Mr. John Smith came, John's friend too. Smith paid Smithson."
    given, family = (surrogates.surrogate("person", w, "key") for w in ("John", "Smith"))
    assert surrogates.surrogate("person", "John Smith", "key") == f"{given} {family}"
    assert [text[a:b] for a, b, _ in surrogates.entities(text)] == ["Smith", "John Smith", "John", "Smith"]


def test_surrogate_addresses_are_distinct():
    # Made-up addresses; the second lies in a reserved domain, the third looks like a surrogate.
    first = "a@firm.com"
    addresses = [first, first + ".example", surrogates.surrogate("email", first, "key"), "a@firm.mail.example", "a@example.com", "b@example.com"]
    assert len({surrogates.surrogate("email", a, "key") for a in addresses}) == len(addresses)


def test_ordinary_words_stay():
    # Made-up persons.
    ordinary = surrogates.ordinary_words(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    text = "Mr. Will Green and Mrs. May met. Will you paint it Green? We left in May. Mr. John Smith came. Smith paid."
    found = [text[a:b] for a, b, _ in surrogates.entities(text, ordinary)]
    assert found == ["Will Green", "May", "John Smith", "Smith"]


def test_cards_that_start_with_two():
    # Made-up numbers.
    for number, kinds in (("2221 0000 0000 0009", ["card"]), ("2720990000000007", ["card"]), ("2220 0000 0000 0000", []), ("2721000000000000", [])):
        assert [kind for *_, kind in surrogates.entities(f"Paid with {number} today") if kind == "card"] == kinds
    new = {surrogates.surrogate("card", f"2300 0000 {i:04} 0000", "key") for i in range(300)}
    assert len(new) == 300 and all("2221" <= n[:4] <= "2720" for n in new)


def test_recurring_lines_go_and_copies_stay(spark):
    own = lambda i, k: " ".join(f"{w}{i}x{k}" for w in "abcdefghij")
    rows = [(i, f"Page {i} of 90 printed by the office\n{own(i, 0)}\n{own(i, 1)}\n{own(i, 2)}") for i in range(6)]
    rows += [(100 + i, f"{own(77, 0)}\n{own(77, 1)}\n{own(77, 2)} {i}") for i in range(5)] + [(200, None), (201, "")]
    got = {r.doc_id: r.text for r in recurring_lines.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i] == text.split("\n", 1)[1] for i, text in rows[:6])
    assert all(got[i] == text for i, text in rows[6:])


@pytest.mark.parametrize("copies", [0, 50])
def test_copies_of_a_text_count_once(spark, copies):
    own = lambda i: "\n".join(" ".join(f"{w}{i}x{k}" for w in "abcdefghij") for k in range(3))
    rows = [(i, f"{own(i)}\nPrinted for customer {chr(65 + i)}nn by the office") for i in range(20)]
    rows += [(100 + i, rows[0][1]) for i in range(copies)]
    got = recurring_lines.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {i: text.rsplit("\n", 1)[0] for i, text in rows}


def test_recurring_lines_with_repeating_fields_go(spark):
    own = lambda i: "\n".join(" ".join(f"{w}{i}x{k}" for w in "abcdefghij") for k in range(3))
    names = ["Ann", "Bo", "Cy", "Di", "Ed", "Flo", "Gus", "Hal", "Ida", "Jo"]
    # Two of a kind at most, so that no line recurs often enough by itself.
    footers = [f"Page {i // 2} of {i % 7} printed by the office" if i % 2 else f"Printed for customer {names[i // 4]} by the office" for i in range(40)]
    rows = [(i, f"{own(i)}\n{footer}") for i, footer in enumerate(footers)]
    got = recurring_lines.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {i: own(i) for i, _ in rows}


def test_shared_passages_go_from_short_documents(spark):
    passage = " ".join(f"shared{c}" for c in WORDS[:60])
    own = lambda i: " ".join(chr(97 + i) + w for w in "one two three four five six seven eight nine ten".split())
    rows = [(i, f"{own(i)}\n{passage}") for i in range(8)] + [(20 + i, f"{BASE}\n{own(20)}\nend {i}") for i in range(4)]
    got = {r.doc_id: r.text for r in recurring_lines.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i] == own(i) for i in range(8))
    assert all(got[i] == text for i, text in rows[8:])


def test_quality_on_held_out_documents(spark):
    random = np.random.default_rng(1)
    good = lambda: " ".join(random.choice(WORDS, 80)).replace("word", "So it is ") + "."
    poor = lambda: " ".join(["BUY!!"] * int(random.integers(40, 90)))
    rows = [(i, good() if i % 2 else poor()) for i in range(200)] + [(500, None), (501, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    scored = table.select("doc_id", quality.quality_score("text", quality.fit(table, labels)).alias("score")).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scored if r.doc_id < 200)
    assert all(0 <= r.score <= 1 for r in scored)
    nothing = quality.fit(table, labels.limit(0))
    assert {r[0] for r in table.select(quality.quality_score("text", nothing)).collect()} == {0.5}
    only_poor = quality.fit(table, labels.filter("quality = 0"))
    assert {r[0] for r in table.select(quality.quality_score("text", only_poor)).collect()} == {0.5}


def test_secret_scan_removes_false_alarms(spark):
    random = np.random.default_rng(2)
    key = lambda n: "".join(random.choice(list("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijk23456789"), n))  # made-up credentials
    rows = [(i, f"set api token = {key(24)}7 now" if i % 2 else f"order number {random.integers(10**17, 10**18)} sent") for i in range(120)]
    table = spark.createDataFrame([*rows, (500, None), (501, "")], "doc_id long, text string")
    found = secrets.candidates(table)
    assert found.count() == 120
    model = secrets.fit(found.filter("doc_id < 60").withColumn("is_secret", found.doc_id % 2 == 1))
    assert all((r.probability >= 0.5) == (r.doc_id % 2 == 1) for r in secrets.score(found, model).collect())
    assert secrets.score(found, None).filter("probability <> 0.5").count() == 0


def test_every_secret_of_a_word_is_found(spark):
    # Made-up credentials.
    word = '{"service":"authentication-service","token":"9b0b3c11aa22bb33cc44","key":"77ffee66dd55cc44bb33"}'
    found = secrets.candidates(spark.createDataFrame([(1, word)], "doc_id long, text string")).collect()
    assert {r.value: r.prefix for r in found} == {
        "9b0b3c11aa22bb33cc44": 'authentication-service","token":"', "77ffee66dd55cc44bb33": '","key":"'
    }


def test_findings_are_labelled_by_form(spark):
    # Made-up credentials and numbers.
    rows = [("", 'TOKEN = "', "9233A8EC9233A8EC"), ("", 'token = "', "9233a8ec9233a8ec"), ("card", "", "4111111111111111"), ("see", "", "release-notes-2024")]
    found = spark.createDataFrame(rows, "before string, prefix string, value string")
    assert [r.is_secret for r in secrets.label_by_form(found).collect()] == [True, True, False, None]
