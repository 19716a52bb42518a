"""The corpus operators against plain versions, on small rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from logsift.llm import (
    bpe,
    exact_duplicates,
    near_duplicates,
    neighbours,
    packing,
    personal_data,
    sharding,
    token_counts,
    toxicity,
    url_filter,
)

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe") for b in ("ra", "so", "ti", "vu", "xe", "yo", "za")]
DOCUMENT = "doc_id bigint, text string, lang string, score double, label int"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Texts with exact and near copies, and odd ones: null, empty, blank, short, long, unusual characters."""
    draw = random.Random(4)
    made: dict[int, str | None] = {}
    for i in range(40):
        made[i] = " ".join(draw.choices(WORDS, k=draw.choice([3, 40, 120])))
    for i in range(40, 100):
        words = made[draw.randrange(i)].split()
        for _ in range(draw.choice([0, 1, 2, 4])):
            words[draw.randrange(len(words))] = draw.choice(WORDS)
        made[i] = draw.choice([" ", "\t", "\n  "]).join(words)
    odd = [None, "", " \n", "one", "One", "x" * 3000, "Straße ΣΑΣ ñ\x00é <|endoftext|>!", "word " * 5000]
    return made | dict(enumerate(odd, 100))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, None, None, None) for i, text in texts.items()]
    return spark.createDataFrame(rows, DOCUMENT).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENT)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_VOCABULARY))


def by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a, one in sets.items():
            for b, two in sets.items():
                if one and two and 100 * len(one & two) >= 75 * len(one | two):
                    root[a] = root[b] = min(root[a], root[b])
    found = by_id(near_duplicates.near_duplicates(docs))
    assert {i: (row.n_shingles, row.component_id) for i, row in found.items()} == {
        i: (len(own), root[i]) for i, own in sets.items()
    }


@pytest.mark.parametrize("texts", [["one two"], ["one two three"], ["one two three", "word " * 220_000]])
def test_short_texts_alone_in_a_slice(spark, texts):
    """A text of more than 1 MiB is hashed alone, and so is what stands before it."""
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    found = by_id(near_duplicates.near_duplicates(table))
    assert [found[i].n_shingles for i in range(len(texts))] == [1] * len(texts)


def test_register_estimate_and_union():
    random_hashes = np.random.default_rng(1).integers(0, 2**63, 1500, np.uint64)
    one, two = random_hashes[:1000], random_hashes[100:1100]
    a, b, both = (near_duplicates.registers_of(np.sort(s), np.array([len(s)])) for s in (one, two, random_hashes[:1100]))
    assert (np.maximum(a, b) == both).all()
    sizes = np.array([1000])
    assert near_duplicates.may_be_similar((a > b).sum(1), (a < b).sum(1), sizes, sizes).all()
    far = near_duplicates.registers_of(np.sort(random_hashes[500:]), np.array([1000]))
    assert not near_duplicates.may_be_similar((a > far).sum(1), (a < far).sum(1), sizes, sizes).any()


def test_exact_duplicates(docs, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[" ".join(np.array(split_white(text or ""), dtype=object))].append(i)
    expected = {i: (min(ids), len(ids), i == min(ids)) for ids in groups.values() for i in ids}
    found = by_id(exact_duplicates.exact_duplicates(docs))
    assert {i: (row.keep_id, row.group_size, row.kept) for i, row in found.items()} == expected
    repeated = docs.union(docs)
    assert exact_duplicates.drop_exact_duplicates(repeated).count() == len(groups)


def split_white(text: str) -> list[str]:
    """Parts between runs of ASCII white space, empty ends included."""
    for character in "\t\n\x0b\x0c\r":
        text = text.replace(character, " ")
    while "  " in text:
        text = text.replace("  ", " ")
    return text.split(" ")


def test_digest_index_adds_deletes_and_grows():
    index = exact_duplicates.DigestIndex(buckets=4)
    digests = [hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(2000)]
    for i, digest in enumerate(digests):
        index.add(digest, i)
        index.add(digest, i + 1)
    assert all(index.delete(digest) for digest in digests[::2])
    assert not any(index.delete(digest) for digest in digests[::2])
    assert sorted(entry[1] for entry in index.entries if entry) == list(range(1, 2000, 2))


def test_withdrawn_digests_are_no_longer_live(spark):
    rows = spark.createDataFrame([(b"a" * 32, 3), (b"b" * 32, 4), (b"a" * 32, 1)], "digest binary, first_id bigint")
    live = exact_duplicates.live_digests(rows)
    later = exact_duplicates.live_digests(rows.filter("first_id = 4"), live, rows.filter("first_id = 3"))
    assert [(bytes(r.digest[:1]), r.first_id, r.copies) for r in later.collect()] == [(b"b", 4, 2)]


def test_tokens_equal_the_library(docs, texts, library):
    vocabulary = bpe.vocabulary_text()
    encoded = bpe.encode(docs, vocabulary)
    counts = by_id(token_counts.count_tokens(docs, vocabulary))
    decoded = by_id(bpe.decode(encoded, vocabulary))
    for i, row in by_id(encoded).items():
        ids = library.encode(texts[i] or "", add_special_tokens=False).ids
        assert [x for (x,) in struct.iter_unpack("<I", row.ids)] == ids
        assert row.n_tokens == counts[i].n_tokens == len(ids)
        assert decoded[i].text == library.decode(ids, skip_special_tokens=False)


def test_words_of_the_texts_are_looked_up_before_they_are_encoded(spark, texts, library, monkeypatch):
    """Repeated ids, odd texts and a sample of all texts: counts stay those of the library."""
    monkeypatch.setattr(token_counts, "SAMPLED", 1.0)
    rows = [(i % 7, text) for i, text in texts.items()] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    words = token_counts.frequent_words(docs)
    assert {*WORDS, "word"} <= {word.lower() for word in words} and "x" * 3000 not in words
    found = Counter((row.doc_id, row.n_tokens) for row in token_counts.count_tokens(docs, bpe.vocabulary_text()).collect())
    assert found == Counter((i, len(library.encode(text or "", add_special_tokens=False).ids)) for i, text in rows)


def test_packing_places_every_token_once(docs, texts):
    vocabulary = bpe.vocabulary_text()
    ids = {i: bytes(row.ids) + struct.pack("<I", packing.END_ID) for i, row in by_id(bpe.encode(docs, vocabulary)).items()}
    pieces = packing.pack(docs, vocabulary).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for piece in pieces:
        assert bytes(piece.ids) == ids[piece.doc_id][4 * piece.start : 4 * (piece.start + piece.length)]
        sequences[piece.sequence_id].append((piece.offset, piece.length))
        documents[piece.doc_id].append((piece.start, piece.length))
    for parts in (*sequences.values(), *documents.values()):
        parts.sort()
        assert [start for start, _ in parts] == [sum(length for _, length in parts[:k]) for k in range(len(parts))]
    assert {i: sum(length for _, length in parts) for i, parts in documents.items()} == {i: len(x) // 4 for i, x in ids.items()}
    totals = [sum(length for _, length in parts) for parts in sequences.values()]
    assert all(total <= packing.CAPACITY and total & (total - 1) == 0 for total in totals)


def test_toxicity_learns_pairs_and_keeps_clean_texts(spark):
    """Made-up terms: only texts with both 'grum' and 'zorp' count as toxic."""
    draw = random.Random(2)
    rows = []
    for i in range(1500):
        extra = draw.choice([[], ["grum"], ["zorp"], ["grum", "zorp"]])
        rows.append((i, " ".join([*draw.choices(WORDS, k=20), *extra]), None, None, int(len(extra) == 2)))
    table = spark.createDataFrame(rows, DOCUMENT)
    model = toxicity.train(table.filter("doc_id >= 300"), table.select("doc_id", "label"))
    found = by_id(toxicity.score(table.filter("doc_id < 300"), model))
    assert np.mean([(row.score >= 0.5) == row.label for row in found.values()]) > 0.97


def test_toxicity_learns_rare_pairs_of_common_terms():
    """Made-up terms: 1 and 2 stand in a tenth of the texts each, and together only in a few toxic ones."""
    draw = random.Random(6)

    def made() -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        terms, labels, pairs = [], [], []
        for i in range(20_000):
            pair, toxic = i % 333 == 0, i % 10 == 0 or i % 333 == 0
            common = {1, 2} if pair else set(draw.choices([(1,), (2,), ()], [1, 1, 8])[0])
            own = common | {draw.randrange(100, 3000) for _ in range(20)} | ({3} if toxic and not pair else set())
            terms.append(np.array(sorted(own), np.uint64))
            labels.append(int(toxic))
            pairs.append(pair)
        return terms, np.array(labels), np.array(pairs)

    model = toxicity.fit(*made()[:2])
    terms, labels, pairs = made()
    scores = model.scores(np.concatenate(terms), np.array([len(own) for own in terms]))
    assert np.mean(scores[pairs] >= 0.5) > 0.9
    assert np.mean(scores[labels == 0] >= 0.5) < 0.01


def test_neighbours_recall(spark):
    vectors = np.random.default_rng(3).normal(size=(3000, 16))
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    odd = [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, rows[50][1]), (None, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.filter("vec_id % 50 = 0")).collect()
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    units = np.vstack([units, np.zeros((3, 16)), units[50]])
    hits = 0
    for query in range(0, 3000, 50):
        near = units @ units[query]
        near[query] = -1
        hits += len(set(np.argsort(-near)[:5]) & {row.vec_id for row in found if row.query_id == query})
    assert len(found) == 300 and hits >= 0.9 * 300


def test_url_rules_and_models(spark):
    urls = {
        1: ("HTTP://A.Example.ORG/es/1?x", "a.example.org", "/es/1", "example.org/es/", "block"),
        2: ("https://org/x", "org", "/x", "org/", "allow"),
        3: ("https://borg/x", "borg", "/x", None, None),
        4: (None, "", "", None, None),
        5: ("no scheme", "", "", None, None),
        6: ("https://x.com/de/9#a", "x.com", "/de/9", "com/de/", "block"),
        7: ("https://x.org", "x.org", "", None, None),
    }
    learned = [(i, f"https://s{i % 7}.com/{'fr' if i % 2 else 'de'}/{i}") for i in range(100, 300)]
    asked = [(i, f"https://s{i % 7}.net/{'fr' if i % 2 else 'de'}/{i}") for i in range(300, 340)]
    table = spark.createDataFrame([(i, url[0]) for i, url in urls.items()] + learned + asked, "page_id bigint, url string")
    found = {row.page_id: row for row in url_filter.judge_urls(table, url_filter.RULES).collect()}
    for i, (_, host, path, rule, verdict) in urls.items():
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict if verdict else found[i].verdict in ("allow", "block")
    scores = [[found[i].score for i, _ in asked if i % 2 == odd] for odd in (0, 1)]
    assert max(scores[0]) < min(scores[1])


def test_known_personal_data():
    """Made-up addresses and numbers."""
    text = "é a.b@c.example_x@d.example 1.2.3.999 10.0.0.1 card 4111 1111 1111 1111, +1 (555) 010-9999 " + "a" * 50_000
    assert [(kind, text[start:end]) for kind, start, end in personal_data.known_spans(text)] == [
        ("email", "a.b@c.example"),
        ("email", "_x@d.example"),
        ("ip", "10.0.0.1"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"),
    ]


def test_known_spans_equal_plain_expressions():
    """Made-up texts of the characters that addresses and numbers consist of."""
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def real(kind: str, found: str) -> bool:
        digits = [int(c) for c in found if c.isdigit()]
        if kind == "ip":
            return all(int(part) <= 255 for part in found.split("."))
        if kind == "card":
            doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    draw, kinds = random.Random(8), set()
    for _ in range(20_000):
        text = "".join(draw.choices(["1", "25", "0", ".", "-", " ", "+", "a", "@", "b.c", "(", "4111 1111 1111 1111", "10.2.25.", "é"], k=draw.randint(0, 25)))
        expected = [
            (kind, *m.span()) for kind, form in plain.items() for m in re.finditer(form, text) if real(kind, m[0])
        ]
        expected.sort(key=lambda span: (span[1], [*plain].index(span[0])))
        assert personal_data.known_spans(text) == expected, text
        kinds.update(kind for kind, *_ in expected)
    assert kinds == {*plain}


def test_personal_data_in_odd_rows(spark):
    """A made-up address in repeated rows, beside null, empty and blank texts and a very long one."""
    texts = [None, "", " \n", "mail a@b.example", "mail a@b.example", "word " * 200_000 + "a@b.example"]
    table = spark.createDataFrame([(i // 2, text, "x") for i, text in enumerate(texts)], "doc_id bigint, text string, spans string")
    found = [(row.doc_id, [(span.start, span.end) for span in row.known]) for row in personal_data.find_personal_data(table).collect()]
    assert sorted(found) == [(0, []), (0, []), (1, []), (1, [(5, 16)]), (2, [(5, 16)]), (2, [(1_000_000, 1_000_011)])]
    masked = personal_data.mask_personal_data(table)
    assert masked.columns == table.columns
    ends = ["", " \n", "None", "mail [EMAIL]", "mail [EMAIL]", "word [EMAIL]"]
    assert sorted(str(row.text)[-12:] for row in masked.collect()) == ends


def test_patterns_hold_whole_words_of_any_length(spark):
    """Made-up numbers and a staff code behind a word of 62 characters."""
    long = "w" * 62
    rows = [(i, f"please call {long} +1 555 010 {1000 + i} soon", None, None, None) for i in range(20)]
    rows += [(20, f"please call {long} X-99-4711-Q soon", None, None, None)]
    masked = by_id(personal_data.mask_personal_data(spark.createDataFrame(rows, DOCUMENT)))
    assert masked[20].text == f"please call {long} [IDENTIFIER] soon"


def test_patterns_reveal_other_identifiers(spark):
    """Made-up numbers: staff codes stand where phone numbers stand."""
    rows = [(i, f"please call me +1 555 010 {1000 + i} soon", None, None, None) for i in range(20)]
    rows += [(20, "please call me X-99-4711-Q soon", None, None, None), (21, "built in 1987-1999", None, None, None)]
    table = spark.createDataFrame(rows, DOCUMENT)
    found = by_id(personal_data.find_personal_data(table))
    assert [span.kind for span in found[20].spans] == ["identifier"] and not found[20].known and not found[21].spans
    masked = by_id(personal_data.mask_personal_data(table))
    assert (masked[0].text, masked[20].text) == ("please call me [PHONE] soon", "please call me [IDENTIFIER] soon")


def test_patterns_reveal_names_and_ordinary_words_speak_against_them(spark):
    """Made-up addresses and names: 'write to' introduces people, 'look at' mostly other things."""
    texts = [f"please write to user{i}@mail.example today" for i in range(20)]
    texts += [f"now look at user{i}@mail.example again" for i in range(20)]
    texts += [f"now look at {word} again" for word in WORDS]
    texts += ["please write to jo_smith, today", "write nothing to jo_smith"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    masked = by_id(personal_data.mask_personal_data(table))
    assert masked[len(texts) - 2].text == "please write to [IDENTIFIER], today"
    assert masked[40].text == texts[40] and masked[len(texts) - 1].text == texts[-1]


def test_shards_fit_their_limit(spark):
    rows = [(i % 200 if i % 3 else 7, 10 + i % 90, None) for i in range(6000)] + [(None, None, None), (5, 9000, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, size bigint, shard_id string")
    found = sharding.assign_shards(table, "doc_id", "size", limit=5000).collect()
    shards = defaultdict(list)
    for row in found:
        shards[row.shard_id, row.shard_bytes].append(row.n_bytes)
    assert len(found) == len(rows) and len({shard for shard, _ in shards}) == len(shards)
    assert all(sum(sizes) == total and (total <= 5000 or 9000 in sizes) for (_, total), sizes in shards.items())


def test_shards_keep_columns_of_any_name(spark):
    names = ["doc_id", "depth", "prefix", "cell", "address", "bytes", "shard", "id"]
    rows = [(i, *(10 * i + j for j in range(1, 8))) for i in range(500)]
    table = spark.createDataFrame(rows, ", ".join(f"{name} bigint" for name in names)).repartition(2)
    found = sharding.assign_shards(table, "doc_id", "bytes", limit=50_000)
    assert found.columns == [*names, "n_bytes", "shard_id", "shard_bytes"]
    assert sorted(tuple(row)[:8] for row in found.collect()) == rows
    assert found.select("shard_id").distinct().count() > 10


@pytest.mark.parametrize("limit", [20_000, 1 << 30])
def test_written_shards_hold_the_documents(docs, scratch, limit):
    sized = docs.selectExpr("*", "octet_length(text) AS size")
    sharded = sharding.assign_shards(sized, "doc_id", "size", limit)
    sharding.write_shards(sharded, f"{scratch}/shards")
    found = sharding.read_shards(sharded, f"{scratch}/shards")
    assert by_id(found) == by_id(sharded)


def test_documents_are_written_in_shards(spark, small_tables, monkeypatch):
    written = []
    write = sharding.write_shards
    monkeypatch.setattr(sharding, "write_shards", lambda rows, path: (written.append(path), write(rows, path)))
    found = sharding.sharded_documents(spark, small_tables)
    texts = spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text")
    assert found.columns == ["doc_id", "n_bytes", "shard_id", "shard_bytes"] and found.count() == texts.count()
    assert spark.read.parquet(*written).select("doc_id", "text").exceptAll(texts).isEmpty()


def test_empty_tables(spark, empty):
    vocabulary = bpe.vocabulary_text()
    for job in (
        near_duplicates.near_duplicates,
        exact_duplicates.exact_duplicates,
        exact_duplicates.drop_exact_duplicates,
        personal_data.find_personal_data,
        personal_data.mask_personal_data,
        lambda docs: packing.pack(docs, vocabulary),
        lambda docs: bpe.decode(bpe.encode(docs, vocabulary), vocabulary),
        lambda docs: token_counts.count_tokens(docs, vocabulary),
        lambda docs: toxicity.score(docs, toxicity.train(docs, docs.select("doc_id", "label"))),
        lambda docs: sharding.assign_shards(docs, "doc_id", "score"),
        lambda docs: url_filter.judge_urls(docs, url_filter.RULES, "doc_id", "text"),
    ):
        assert job(empty).count() == 0
    none = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert neighbours.nearest_neighbours(none, none).count() == 0


def test_pipeline_stages_keep_columns(spark, docs, small_tables):
    table = docs.repartition(2)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, table = table.columns, stage(spark, table, small_tables)
        assert table.columns == columns
    assert table.count() > 0


def test_pipeline_keeps_own_scores_and_packs_what_is_left(spark, docs, texts, scratch):
    """Documents with a made-up score of their own, of which a few copies go."""
    scored = docs.withColumn("score", F.col("doc_id") + 0.5)
    scored.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 0, int(i == 3)) for i in range(10)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    clean = corpus_pipeline.drop_toxic(spark, scored, scratch)
    assert {row.doc_id: row.score for row in clean.collect()}.items() <= {i: i + 0.5 for i in texts}.items()
    pieces = corpus_pipeline.run(spark, scratch).collect()
    lengths = defaultdict(int)
    for piece in pieces:
        lengths[piece.doc_id] += piece.length
    assert all(lengths[piece.doc_id] == piece.doc_tokens for piece in pieces)
    assert 0 < len(lengths) < len(texts)
