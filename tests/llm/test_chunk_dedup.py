"""Repeated passages: planted ones are found wherever they stand, fresh text is left alone."""

import random

from ledgerline.llm.chunk_dedup import cuts, repeated_passages, without_repeats

SCHEMA = "doc_id long, text string, id int, chunk string, repeated_spans int"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdeéßñ", k=rng.randint(2, 9))) for _ in range(n))


def test_cuts_resist_insertions_and_keep_characters_whole():
    rng = random.Random(8)
    text = words(rng, 2000)
    data, moved = text.encode(), ("né " + text[:5000] + "XX" + text[5000:]).encode()
    chunks = lambda t: [t[a:b] for a, b in zip([0, *cuts(t)], cuts(t))]
    assert b"".join(chunks(data)) == data
    assert all(c.decode() for c in chunks(data))
    assert len(set(chunks(data)) - set(chunks(moved))) < 10
    assert cuts(b"") == [] and cuts("é".encode()) == [2] and cuts(b"a" * 10_000)[-1] == 10_000


def test_planted_passages_are_found_and_cut_out(spark):
    rng = random.Random(9)
    passages = [words(rng, n) for n in (52, 60, 200)]
    fresh = [words(rng, 120) for _ in range(300)]
    line = words(rng, 12)
    texts = {i: f"{line}\n{t}" for i, t in enumerate(fresh)}
    holders = {}
    for p, passage in enumerate(passages):
        for i in rng.sample(range(300), 40):
            if i not in holders:
                at = rng.randrange(1, len(texts[i]))
                texts[i] = f"{texts[i][:at]} {passage} {texts[i][at:]}"
                holders[i] = p
    rows = [(i, t, 1, "x", 2) for i, t in texts.items()] + [(900, None, 1, "x", 2), (901, "", 1, "x", 2), (None, texts[0], 1, "x", 2)]
    docs = spark.createDataFrame([*rows, rows[7]], SCHEMA)
    first = {p: min(i for i in holders if holders[i] == p) for p in range(3)}
    got = {r["id"]: r for r in repeated_passages(docs).collect()}
    assert set(got) == {i for i in holders if i != first[holders[i]]}
    for i, r in got.items():
        part = texts[i].encode()[r["start"] : r["end"]].decode()
        assert len(part) > 0.6 * len(passages[holders[i]]) and r["first_id"] == first[holders[i]]
    cleaned = {r["doc_id"]: r["text"] for r in without_repeats(docs).where("doc_id is not null").collect()}
    assert without_repeats(docs).columns == docs.columns
    for i, text in cleaned.items():
        if i in got:
            assert text.encode() == texts[i].encode()[: got[i]["start"]] + texts[i].encode()[got[i]["end"] :]
        elif i < 900:
            assert text == texts[i]
    assert repeated_passages(docs.limit(0)).count() == 0


def test_halves_from_two_documents_are_no_passage(spark):
    rng = random.Random(10)
    halves = [words(rng, 24), words(rng, 24)]
    texts = [f"{words(rng, 60)} {halves[0]} {words(rng, 60)}", f"{words(rng, 60)} {halves[1]} {words(rng, 60)}"]
    texts.append(f"{words(rng, 60)} {halves[0]} {halves[1]} {words(rng, 60)}")
    docs = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in enumerate(texts)], SCHEMA)
    assert repeated_passages(docs).count() == 0
    assert {r["text"] for r in without_repeats(docs).collect()} == set(texts)


def test_overlapping_passages_are_cut_out_once(spark):
    rng = random.Random(11)
    a, b, c, start, end = (words(rng, 50) for _ in range(5))
    docs = spark.createDataFrame(
        [(i, t, 1, "x", 2) for i, t in enumerate([f"{a} {b}", f"{words(rng, 9)} {b} {c}", f"{start} {a} {b} {c} {end}"])], SCHEMA
    )
    left = {r["doc_id"]: r["text"] for r in without_repeats(docs).collect()}
    assert left[0] == f"{a} {b}"
    assert left[2].startswith(start) and left[2].endswith(end) and len(left[2]) < len(start) + len(end) + 150
