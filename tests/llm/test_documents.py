"""Document operators on small invented texts, against plain Python versions."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
import xxhash

from tidepool.llm import benchmark, language, mixing, passages, quality, queries, simhash
from tidepool.session import scratch_path
from tidepool.sources.tables import read_table

DOCS = "doc_id bigint, text string, source string, extra string"


def words(seed: int, n: int) -> str:
    """Invented words; equal seeds give equal text."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    """Null, empty and very long texts, repeated rows and null ids."""
    return [(None, words(1, 30), None, "x"), (1, None, "a", "x"), (2, "", "a", None), (2, "", "a", None),
            (3, " \t\n ", None, "x"), (4, words(2, 30_000), "b", "x"), (5, "é" * 5000, "b", "x")]


def plain_fingerprint(text: str | None) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return 0
    runs = [" ".join(found[i : i + 4]) for i in range(max(1, len(found) - 3))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, odd_rows):
    rows = list(odd_rows)
    for group in range(12):
        base = words(100 + group, 300).split()
        for copy in range(4):
            changed = [*base]
            for k in range(copy):
                changed[40 * k + 7] = "other"
            rows.append((100 + group * 10 + copy, " ".join(changed), "s", "x"))
    prints = [(d, plain_fingerprint(t)) for d, t, *_ in rows]
    name = list(range(len(prints)))
    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and name[i] != name[j]:
                name = [name[j] if n == name[i] else n for n in name]
    first = defaultdict(lambda: None)
    for (doc, _), n in zip(prints, name):
        if doc is not None:
            first[n] = doc if first[n] is None else min(first[n], doc)
    want = sorted(((d, f"{p:016x}", first[n]) for (d, p), n in zip(prints, name)), key=repr)
    got = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((tuple(r) for r in got), key=repr) == want
    kept = simhash.keep_first(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "source", "extra"]
    assert {r.doc_id for r in kept.collect()} >= {100, 110, 4, 5, None}


def test_random_fingerprints_lose_no_pair(spark):
    pick = random.Random(5)
    base = [pick.getrandbits(64) for _ in range(150)]
    near = [x ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, 6))) for x in base for _ in range(3)]
    prints = sorted({x - (1 << 64) if x >> 63 else x for x in base + near})
    mask = (1 << 64) - 1
    want = {(a, b) for i, a in enumerate(prints) for b in prints[i + 1 :] if ((a ^ b) & mask).bit_count() <= 4}
    got = simhash.near_pairs(spark.createDataFrame([(x,) for x in prints], "print bigint"))
    assert {tuple(r) for r in got.collect()} == want and want


def test_allocation_spends_every_threshold():
    assert simhash.allocate([[0, 1, 9, 9, 9, 9], [0, 5, 6, 7, 7, 9], [0, 9, 99, 99, 99, 99]], 4) == [0, 3, -1]


def test_repeated_passages_are_cut_after_their_first_place(spark, odd_rows):
    shared, line = words(7, 60), words(8, 9)
    rows = [*odd_rows, (10, f"{words(11, 80)} {shared} {words(12, 40)}", "s", "x"), (11, f"{words(13, 33)}\n{shared}", "s", "x"),
            (12, f"{line} {words(14, 50)}", "s", "x"), (13, f"{line} {words(15, 50)}", "s", "x")]
    got = {r.doc_id: r for r in passages.cut_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    middle = " ".join(shared.split()[20:40])
    assert middle in got[10].text and got[10].cut_words == 0
    assert middle not in got[11].text and got[11].cut_words >= 20 and got[11].text.startswith(words(13, 33)[:100])
    assert [got[i].text for i in (1, 2, 12, 13)] == [None, "", rows[-2][1], rows[-1][1]]
    assert passages.keep_new_text(spark.createDataFrame(rows, DOCS)).count() == len(rows)


def test_known_phrases_in_a_new_order_stay(spark):
    pick = random.Random(21)
    long, new, later = (" ".join(pick.choices(["red", "green", "blue", "grey"], k=n)) for n in (30_000, 300, 300))
    rows = [(1, long, "s", "x"), (2, new, "s", "x"), (3, f"{later} {new}", "s", "x")]
    got = {r.doc_id: r for r in passages.cut_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    assert [(got[i].text, got[i].cut_words) for i in (1, 2)] == [(long, 0), (new, 0)]
    assert got[3].text.startswith(later) and 270 <= got[3].cut_words <= 300


def test_runs_cover_a_repeated_passage_to_its_last_chunk():
    import numpy as np

    pick = np.random.default_rng(5)
    for _ in range(50):
        words, digest = pick.geometric(0.25, 40), pick.integers(1, 1 << 62, 40)
        first, end, found = passages.runs(np.zeros(40, int), words, digest, 20)
        inner_first, inner_end, inner = passages.runs(np.zeros(20, int), words[10:30], digest[10:30], 20)
        assert set(inner.tolist()) <= set(found.tolist()) and len(set(found.tolist())) == len(found)
        assert {i for a, b in zip(inner_first, inner_end) for i in range(a, b)} == set(range(20))
        assert all(words[a:b].sum() >= 20 for a, b in zip(first, end))


def test_chunks_resist_insertions():
    import numpy as np

    def digests(text):
        data = np.frombuffer(text.encode(), np.uint8)
        return set(passages.chunks(data, np.array([0, len(data)]))[4].tolist())

    before = words(3, 2000)
    after = before[:5000] + "inserted words " + before[5000:]
    assert len(digests(before) - digests(after)) <= 5


def test_benchmark_items_match_brute_force(spark, odd_rows):
    items = [(i, words(200 + i, 20 + i).capitalize() + ". " + words(300 + i, 8)) for i in range(30)]
    items += [(90, words(400, 200)), (91, None), (92, ""), (None, words(401, 25)), (93, "...")]
    rows = list(odd_rows)
    for i, (_, text) in enumerate(items):
        rows.append((1000 + i, f"{words(500 + i, 97 + i)} {(text or '').upper()} {words(600 + i, 50)}", "s", "x"))
        rows.append((2000 + i, f"{words(700 + i, 90)} {' '.join((text or '').split()[:8])}", "s", "x"))
    docs, table = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id bigint, text string")
    want = {(1000 + i, item) for i, (item, text) in enumerate(items) if text and text != "..."}
    for size in (32 << 20, 2000):
        got = benchmark.find_benchmark_items(docs, table, index_bytes=size).collect()
        assert {(r.doc_id, r.item_id) for r in got} == want
    assert benchmark.drop_contaminated(docs, table).count() == len(rows) - len(want)
    assert benchmark.find_benchmark_items(docs, table.limit(0)).count() == 0


def test_index_search_finds_all_above_threshold():
    texts = [(i, words(i, 12) + " the of and " + words(i % 7, 5)) for i in range(300)]
    hashes = [set(benchmark._hashes(t).tolist()) for _, t in texts]
    often = defaultdict(int)
    for found in hashes:
        for h in found:
            often[h] += 1
    index = benchmark.build_index(texts, often, len(texts), 20)
    for i in range(0, 300, 23):
        query = benchmark._hashes(texts[i][1] + " " + texts[(i * 3 + 1) % 300][1])
        terms = index.find(query)
        terms = sorted(set(terms[terms >= 0].tolist()))
        scores = defaultdict(float)
        for t in terms:
            for part, share in zip(*index.postings[t][:2]):
                scores[int(part)] += float(share)
        for threshold in (0.2, 0.5, 0.9):
            assert {p for p, _ in index.search(terms, threshold)} == {p for p, s in scores.items() if s >= threshold}


def test_mix_takes_near_targets_and_repeats_at_most_thrice(spark, odd_rows):
    pick = random.Random(4)
    rows = [(i, words(i, pick.randint(1, 900)), pick.choice(["a", "b", "b", "b", "c", "ä", None]), "x") for i in range(100, 400)]
    rows += odd_rows
    docs = spark.createDataFrame(rows, DOCS)
    got = [tuple(r) for r in mixing.mix_counts(docs).collect()]
    assert sorted(got, key=repr) == sorted((tuple(r) for r in mixing.mix_counts(docs.repartition(5)).collect()), key=repr)
    assert sorted(((d, s, n) for d, s, n, *_ in got), key=repr) == sorted(((d, s, len((t or "").split())) for d, t, s, _ in rows), key=repr)
    taken = defaultdict(int)
    for _, source, size, source_size, target, used in got:
        assert used <= 3 * size and target <= 3 * source_size
        taken[source, target] += used
    assert all(abs(used - target) <= 64 + 0.01 * target for (_, target), used in taken.items())


def test_targets_share_what_full_sources_leave():
    assert mixing.targets([10, 100, 490], [1, 2, 3]) == [30.0, 228.0, 342.0]
    assert mixing.targets([], []) == [] and mixing.targets([0, 0], [1, 2]) == [0, 0]


def test_permutation_and_shards_are_complete():
    import numpy as np

    for size in (1, 2, 3, 17, 1000):
        assert sorted(mixing.permute(np.arange(size), size, 9).tolist()) == list(range(size))
    counts = mixing.shard_counts([1000, 0, 37], 100)
    assert counts.sum(0).tolist() == [1000, 0, 37] and counts.sum(1).max() == 100


def test_mixed_blocks_hold_their_words(spark, odd_rows):
    rows = [*odd_rows, *((i, words(i, 77), "s", "x") for i in range(100, 140))]
    blocks = mixing.mix_blocks(spark.createDataFrame(rows, DOCS), 100).collect()
    text = {d: t for d, t, *_ in rows}
    for block in blocks:
        assert len(block.text.split()) == block.words <= 100
        assert all(part.strip() in text[doc] for doc, part in zip(block.doc_ids, block.text.split("\n\n")))
    assert len({(b.shard, b.slot) for b in blocks}) == len(blocks)


def test_quality_learns_from_text_alone(spark, odd_rows):
    rows = [(i, words(i, 60) if i % 3 else " ".join(w.upper() + "!!" for w in words(i, 40).split()), "s", "x") for i in range(100, 700)]
    docs = spark.createDataFrame([*odd_rows, *rows], DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(100, 500)] + [(None, 1, 0), (101, None, 0)], "doc_id bigint, quality int, toxic int")
    model = quality.fit_quality(docs, labels)
    got = docs.select("doc_id", quality.quality_score(docs, model).alias("score")).collect()
    assert len(got) == len(odd_rows) + 600 and all(0 <= r.score <= 1 for r in got)
    right = [(r.score >= 0.3) == (r.doc_id % 3 > 0) for r in got if (r.doc_id or 0) >= 500]
    assert sum(right) >= 0.95 * len(right)
    none = quality.fit_quality(docs.limit(0), labels.limit(0))
    assert {r[0] for r in docs.select(quality.quality_score(docs, none)).collect()} == {0.5}


def test_language_of_held_out_texts(spark):
    common = {"de": "der die und nicht das ist ein auf mit sich", "en": "the and of that this with from have they was",
              "fr": "les des une dans est que pour avec sur pas"}
    pick = random.Random(2)
    rows = [(i, " ".join(pick.choices(common[lang].split(), k=12)), lang) for i in range(150) for lang in common]
    docs = spark.createDataFrame([*rows, (None, None, "en"), (1, "", None), (2, "12 !?", "fr"), (3, "x" * 20_000, None)], "doc_id bigint, text string, lang string")
    model = language.fit_languages(docs.where("doc_id < 100"))
    got = docs.select("doc_id", "text", "lang", language.language(docs, model).alias("p")).collect()
    assert all(r.p.lang_pred == r.lang and 0.5 < r.p.score <= 1 for r in got if (r.doc_id or 0) >= 100)
    assert [r.p.lang_pred for r in got if r.text in (None, "", "12 !?")] == ["und"] * 3
    empty = language.fit_languages(docs.limit(0))
    assert {r[0].lang_pred for r in docs.select(language.language(docs, empty)).collect()} == {"und"}


def test_forward_algorithm_sums_every_segmentation():
    import numpy as np

    pieces = language.load_pieces()
    chances = np.random.default_rng(1).random((len(pieces.keys), 1)) / 100

    def chance(text):
        value = np.zeros(1, np.uint64)
        for point in text:
            value = language._grow(value, np.uint64(ord(point)))
        rows, at = pieces.find(value)
        return float(chances[at[0], 0]) if len(rows) else 0.0

    def total(text):
        """Log of the sum over all segmentations, place by place."""
        sums = [0.0]
        for end in range(1, len(text) + 1):
            ways = [(sums[begin], chance(text[begin:end]) + (end - begin == 1) * language.STRANGE) for begin in range(max(0, end - pieces.longest), end)]
            top = max(before for before, here in ways if here)
            sums.append(top + np.log(sum(np.exp(before - top) * here for before, here in ways if here)))
        return sums[-1]

    # Some words are longer than any float could hold the product of, or hold pieces of over ten characters.
    words = ["there", "ünder", "q", "internationalization", "there" * 40, "ж" * 90 + "understanding", "responsibilities"]
    got = language.word_scores(words, pieces, chances)[:, 0]
    assert got == pytest.approx([total("▁" + word) for word in words])
    assert pieces.longest > 8


def test_held_out_languages_change_nothing(spark, sf001):
    """What is tested on is not learned from: other languages there give the same predictions."""
    own = queries._held_out(4, 2)
    docs = read_table(spark, sf001, "documents").where("doc_id < 60")
    path = scratch_path(spark, "tables")
    docs.withColumn("lang", F.when(own, F.lit("zz")).otherwise(F.col("lang"))).write.parquet(f"{path}/a/documents.parquet")
    docs.write.parquet(f"{path}/b/documents.parquet")
    one, two = (sorted(map(tuple, queries.document_language(spark, f"{path}/{x}").collect())) for x in "ab")
    assert one == two and any(r[1] for r in one)


def test_held_out_labels_change_nothing(spark, sf001):
    docs, labels = (read_table(spark, sf001, name).where("doc_id < 60") for name in ("documents", "labels"))
    path, turned = scratch_path(spark, "tables"), F.when(queries._held_out(5, 0), 1 - F.col("quality")).otherwise(F.col("quality"))
    for name, quality_column in (("a", F.col("quality")), ("b", turned)):
        docs.write.parquet(f"{path}/{name}/documents.parquet")
        labels.withColumn("quality", quality_column).write.parquet(f"{path}/{name}/labels.parquet")
    one, two = (sorted(map(tuple, queries.document_quality(spark, f"{path}/{x}").collect())) for x in "ab")
    assert one == two and any(r[1] for r in one)
