"""Near-duplicates, decontamination, language, mixing and sharding."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tablemart.llm import decontamination, language_id, mixing, sharding, simhash
from tablemart.llm.alignment import align, least_distances
from tablemart.llm.components import connected_components


def test_fingerprint_by_definition():
    text = "The river RAN past the old Mill, the river ran".encode()
    words = text.decode().lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint(b"Two words") == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(b" \n") == 0


def _roots(values, bits):
    """Smallest value reachable over steps of at most that many bits."""
    signed = np.sort(np.array(values, np.int64))
    codes, root = signed.view(np.uint64), {}
    for first in signed.tolist():
        todo = [first] if first not in root else []
        while todo:
            near = np.bitwise_count(codes ^ np.int64(todo.pop()).view(np.uint64)) <= bits
            for v in signed[near].tolist():
                if v not in root:
                    root[v] = first
                    todo.append(v)
    return root


def test_links_connect_what_all_pairs_connect(spark):
    random.seed(3)
    centres = [random.getrandbits(64) for _ in range(12)]
    values = {c ^ sum(1 << b for b in random.sample(range(64), random.randint(0, 4))) for c in centres for _ in range(25)}
    # One dense group: all values of 12 bits, more than one place compares at once.
    values |= {(centres[0] ^ (x << 20)) for x in range(4096)} | {centres[0] ^ (1 << 63) ^ (1 << 5)}
    signed = [int(np.uint64(v).view(np.int64)) for v in values]
    rows = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    expected = _roots(signed, 3)
    for limit in (2048, 8192):
        links = simhash.fingerprint_links(rows, limit=limit)
        got = {r.node: r.root for r in connected_components(links).collect()}
        assert {v: got.get(v, v) for v in signed} == expected
    # Compared in one place, a group gives each value a link per key at most.
    assert links.count() <= 64 * len(values)


def test_one_document_of_each_group_stays(make_docs, odd_docs, prose):
    docs = make_docs([(3, prose(300), "en", "a"), (1, prose(300), "en", "b"), (2, prose(300, 4), "en", "a")])
    kept = simhash.keep_first_of_each(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2] and kept.columns == docs.columns
    ids = [r.doc_id for r in simhash.keep_first_of_each(odd_docs).collect()]
    assert sorted(i for i in ids if i is not None) == [1, 3, 4, 5] and ids.count(None) == 2
    assert simhash.near_duplicates(odd_docs).count() == odd_docs.count()
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_different_texts_may_share_an_id(make_docs, prose):
    texts = [prose(300, k) for k in (0, 4, 9)]
    rows = [(1, texts[0], "en", "a"), (1, texts[1], "en", "a"), (1, texts[1], "en", "a"), (1, texts[2], "en", "a"), (2, texts[0], "en", "b")]
    kept = simhash.keep_first_of_each(make_docs(rows)).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted((1, t) for t in texts)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(51)} | {100: 100, 101: 100}


def test_alignment_counts_edits():
    text = np.arange(100, dtype=np.uint64)
    pattern = np.concatenate([text[20:30], [999], text[31:40], text[41:50]]).astype(np.uint64)
    best = align(pattern, text, 19, 4)
    assert (best.distance, best.matched, best.start, best.end) == (2, 28, 20, 50)
    starts = np.arange(-10, 110, 3)
    assert least_distances(pattern, text, starts, 4).tolist() == [align(pattern, text, at, 4).distance for at in starts]


def test_benchmark_passages_with_edits(spark, make_docs, odd_docs, prose):
    items = [prose(40, k) for k in range(20, 60)]
    random.seed(5)

    def edited(text):
        return " ".join(w if random.random() > 0.1 else random.choice(["", "changed", f"{w} more"]) for w in text.split())

    texts = [f"{prose(30, 70)} {edited(t)} {prose(30, 71)}" for t in items] + [prose(500, 90)]
    benchmark = spark.createDataFrame([*enumerate(items), (98, "the end"), (99, None)], "item_id int, text string")
    found = decontamination.find_passages(make_docs(texts), benchmark, block_bytes=5000).collect()
    right = {r.doc_id for r in found if r.doc_id == r.item_id}
    assert len(right) >= 0.9 * len(items) and {r.doc_id for r in found} == right
    exact = decontamination.find_passages(make_docs([f"é {items[3]}!"]), benchmark).first()
    assert (exact.item_id, exact.start, exact.end, exact.distance) == (3, 2, 2 + len(items[3]), 0)
    accented = spark.createDataFrame([(1, "l'été à Évry où naît la forêt près du théâtre")], "item_id int, text string")
    upper = decontamination.find_passages(make_docs(["Çà : L'ÉTÉ À ÉVRY OÙ NAÎT LA FORÊT PRÈS DU THÉÂTRE !"]), accented).first()
    assert (upper.start, upper.end, upper.distance) == (5, 50, 0)
    clean = decontamination.drop_contaminated(make_docs([items[0], prose(50, 90)]), benchmark)
    assert [r.doc_id for r in clean.collect()] == [1]
    assert decontamination.drop_contaminated(odd_docs, benchmark).count() == odd_docs.count()
    assert decontamination.find_passages(odd_docs, benchmark.limit(0)).count() == 0


def test_benchmark_of_many_blocks(spark, make_docs, odd_docs, prose):
    """The same passages and documents as in one block, also for repeated items."""
    items = [(k % 7, prose(30, k % 6)) for k in range(12)] + [(None, prose(30, 8)), (8, "quartz zebra"), (9, None), (9, "")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    texts = [(k, f"{prose(40, 70 + k)} {prose(30, k)}" if k % 2 else prose(60, 80 + k), "en", "web") for k in range(10)]
    docs = make_docs([*texts, texts[1], texts[2], (None, None, None, None), (None, prose(30, 8), None, None)])
    for rows in (docs, odd_docs):
        for search in (decontamination.find_passages, decontamination.drop_contaminated):
            whole, parts = search(rows, benchmark), search(rows, benchmark, block_bytes=300)
            assert whole.columns == parts.columns
            assert sorted(map(str, whole.collect())) == sorted(map(str, parts.collect()))
    found = decontamination.find_passages(docs, benchmark, block_bytes=300).where("doc_id = 3").collect()
    assert sorted(r.item_id for r in found) == sorted(k for k, t in items if t == prose(30, 3))
    # Documents 1, 3 and 5 hold items; 7 and 9 end in texts that are none.
    kept = [r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()]
    assert sorted(kept, key=str) == [0, 2, 2, 4, 6, 7, 8, 9, None]


def test_index_of_a_full_block_is_bounded(prose):
    """A block of items of 100 words takes less than 300 MB in a task."""
    size = len(prose(100))
    texts = [prose(100, k) for k in range(decontamination.BLOCK_BYTES // size // 10)]
    index = decontamination.BenchmarkIndex(texts)
    keys = [k for _, tables in index.walks for k in tables]
    entries = sum(k.keys.nbytes + k.items.nbytes + k.places.nbytes for k in keys)
    assert 10 * entries + len(keys) * (1 << 22) < 300e6


def test_benchmark_passages_with_other_ends(spark, make_docs, prose):
    items = {k: prose(n, k) for k, n in enumerate((10, 11, 40, 100, 100), 20)}
    benchmark = spark.createDataFrame(list(items.items()), "item_id int, text string")
    texts = []
    for k, item in items.items():
        words = item.split()
        cut = max(1, len(words) // 20)
        inner = " ".join(words[cut:-cut])
        texts += [(k, f"{prose(30, 70)} {inner} {prose(30, 71)}", "en", "web"), (k, f"{'other ' * cut}{inner}{' other' * cut}", "en", "web")]
    found = decontamination.find_passages(make_docs(texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted((k, k) for k in items for _ in range(2))
    assert decontamination.drop_contaminated(make_docs(texts), benchmark).count() == 0


def test_benchmark_passages_of_any_script_and_length(spark, make_docs):
    items = [
        "河流穿过古老的城市,商人在桥边出售银器",
        "แม่น้ำไหลผ่านเมืองเก่า",
        'the "old river" runs past a mill and then on to the sea',
        "silver thunder mirror",
        "seven candles burned in our garden tonight",
    ]
    texts = [
        "昨天我们读到河流穿过古老的城市，商人在桥边出售银器。然后回家",
        "วันนี้แม่น้ำไหลผ่านเมืองเก่าและ",
        "so “the old river” runs\u00a0past a mill—and then on… to the sea",
        "a Silver thunder, mirror!",
        "seven candles burned in the garden tonight",
        "silver thunder and a mirror 河流穿过",
    ]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = {r.doc_id: r for r in decontamination.find_passages(make_docs(texts), benchmark).collect()}
    assert {k: (r.item_id, r.distance) for k, r in found.items()} == {0: (0, 0), 1: (1, 0), 2: (2, 0), 3: (3, 0), 4: (4, 1)}
    assert texts[0][found[0].start : found[0].end] == "河流穿过古老的城市，商人在桥边出售银器"
    assert [r.doc_id for r in decontamination.drop_contaminated(make_docs(texts), benchmark).collect()] == [5]


def test_everyday_items_leave_clean_documents(spark, make_docs, prose):
    items = [(0, "Yes"), (1, "in the end"), (2, "quartz zebra"), (3, ""), (4, prose(30, 3))]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    walk = "I said yes to the long walk along the river, and in the end"
    usual = "the way in which an end came " * 80  # makes its words common
    docs = make_docs([walk, f"{usual} the end, yes", f"{walk}, we saw a quartz zebra {prose(400, 60)}", f"so {prose(30, 3)}"])
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()] == [0, 1]
    assert [r.doc_id for r in decontamination.drop_contaminated(make_docs([walk]), benchmark.where("item_id = 0")).collect()] == [0]
    assert {r.item_id for r in decontamination.find_passages(docs, benchmark).collect()} == {0, 1, 2, 4}


def test_language_of_held_out_texts(spark, mid_dir, odd_docs):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    profiles = language_id.learn_profiles(docs.where(~held_out))
    found = language_id.predict_language(docs.where(held_out), profiles).join(docs, "doc_id").where("lang IS NOT NULL")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = language_id.predict_language(odd_docs, profiles).collect()
    assert len(odd) == odd_docs.count()
    assert {r.lang_pred for r in odd if r.score == 0} == {"und"}


def test_water_filling(spark):
    # 1110 by weights 1, 1, 2, 1: "a" is clamped at 30 and "d" at 0; of the 1080
    # left "b" would get 360, so it is clamped at 300, and "c" gets the rest.
    rows = [("0a", 10, 1.0), ("0b", 100, 1.0), ("0c", 1000, 2.0), ("0d", 0, 1.0)]
    filled = mixing.fill_targets(spark.createDataFrame(rows, "source_key string, source_size bigint, weight double"), 3.0)
    assert {r.source_key: r.target for r in filled.collect()} == pytest.approx({"0a": 30, "0b": 300, "0c": 780, "0d": 0})


def test_mix_meets_targets(make_docs, odd_docs, prose):
    docs = make_docs([(i, prose(20 + i % 50, i), "en", "abc"[i % 7 % 3]) for i in range(300)])
    mix = mixing.mix_sources(docs)
    rows = mix.collect()
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    for size in {r.source_size for r in rows}:
        own = [r for r in rows if r.source_size == size]
        assert sum(r.size for r in own) == size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert all(r.taken <= 3 * r.size for r in own)
    repeated = mixing.repeat_documents(docs)
    assert repeated.columns == docs.columns and 200 < repeated.count() < 500
    assert mixing.mix_sources(odd_docs).count() == odd_docs.count()
    assert mixing.mix_sources(odd_docs.limit(0)).count() == 0
    mixing.repeat_documents(odd_docs).collect()


def test_new_shard_takes_rows_only_into_itself(make_docs, odd_docs):
    docs = make_docs([f"text {i}" for i in range(3000)])
    placed = sharding.shard_table(docs, sharding.even_tree(8, regions=2)).collect()
    moved = [r for r in placed if r.shard != r.grown_shard]
    assert {r.grown_shard for r in moved} == {8} and 200 < len(moved) < 480
    for s in range(8):
        slots = sorted(r.slot for r in placed if r.shard == s)
        assert slots == list(range(len(slots))) and 250 < len(slots) < 500
    assert sharding.shard_table(odd_docs, sharding.even_tree(4)).count() == odd_docs.count()
    assert sharding.add_shard(odd_docs, sharding.even_tree(4)).columns == odd_docs.columns


def test_weight_change_moves_rows_only_along_its_path(spark):
    tree = sharding.even_tree(8, regions=2)
    heavier = tuple(sharding.Shard(s.region, s.rack, s.shard, 3.0 if s.shard == 0 else 1.0) for s in tree)
    keys = spark.range(4000).select(sharding.shard_of(F.col("id"), tree).alias("a"), sharding.shard_of(F.col("id"), heavier).alias("b"))
    region = {s.shard: s.region for s in tree}
    for r in keys.where("a <> b").collect():
        assert region[r.b] == region[0]
