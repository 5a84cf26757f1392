"""Source comparison, spelling variants and page archives against plain Python
that states the same results."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
import zstandard

from tablemart.llm import archives, queries
from tablemart.llm.divergence import source_divergence
from tablemart.llm.spelling import spelling_variants

SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _compared_sources(docs, min_docs, top):
    words, in_docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in docs:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(SMALL))
        words[lang or "", source or ""].update(found)
        in_docs[lang or ""].update(set(found))
    expected = set()
    for lang in in_docs:
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        sources = {s: c for (of, s), c in words.items() if of == lang}
        share, usual = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(-sum(abs(share[s][t] - share[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(usual[t] - share[s][t], t.encode()) for t in kept if sources[s][t] and share[s][t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                expected |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return expected


def test_sources_are_compared_as_stated(make_docs, prose):
    words = ["Élan", "élan", "tree", "TREE", "漢字", "a", "bee", "sea"]
    docs = [(k, " ".join(words[(k * j) % 8] for j in range(k % 11)), ["en", "de", None][k % 3], f"s{k % 4}") for k in range(90)]
    docs += [(None, None, None, None), (200, "x" * 100_000, "en", "s1"), (201, "x1" * 3000, "fr", "alone"), (202, "-", "fr", None)]
    for min_docs, top in ((3, 2), (30, 50)):
        got = source_divergence(make_docs(docs), min_docs=min_docs, top_terms=top).collect()
        assert {(r.lang, r.source, r.part, r["item"], r.value, r["rank"]) for r in got} == _compared_sources(docs, min_docs, top)
        assert len(got) == len(set(got))


def test_sources_with_many_counts(make_docs):
    """More indicator columns than one matrix product takes."""
    docs = [(s, " ".join(" ".join([f"t{chr(97 + t // 26)}{chr(97 + t % 26)}"] * (t * s % 251)) for t in range(260)), "en", f"s{s}") for s in range(1, 6)]
    got = source_divergence(make_docs(docs), min_docs=1).collect()
    assert {(r.lang, r.source, r.part, r["item"], r.value, r["rank"]) for r in got} == _compared_sources(docs, 1, 50)


def _variants(texts, min_letters=5, min_count=3):
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(SMALL)))
    n = {w: k for w, k in n.items() if len(w) >= min_letters and k >= min_count}

    def without(w):
        return {w[:i] + w[i + 1 :] for i in range(len(w))}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return a in without(b) or b in without(a)

    beside = {a: [b for b in n if abs(len(a) - len(b)) < 2 and near(a, b)] for a in n}
    form = {}
    for w, others in beside.items():
        best = min(others, key=lambda o: (-n[o], o), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(beside[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("merged", ["true", "false"])
def test_variants_are_one_letter_apart(spark, make_docs, merged):
    # Few letters, so that words repeat them and have many near words.
    words = ["".join("abé"[(k * m) // 3**i % 3] for i in range(5 + k % 3)) for k in range(1, 120) for m in (1, 7)]
    texts = [" ".join([w] * (3 + k * k % 97)) for k, w in enumerate(words)] + [None, "", "aaaaa, AAAAA-aaaaaa aaaaaa aaaaaa", "ÉÉÉÉÉ×漢 ÉÉÉÉÉ× ÉÉÉÉÉ×"]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
    try:
        got = [tuple(r) for r in spelling_variants(make_docs(texts)).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len(set(got))
    assert set(got) == _variants(texts)


def test_variants_of_very_long_words(make_docs):
    long, longer = "xy" * 20_000, "xy" * 20_000 + "z"
    got = spelling_variants(make_docs([f"{long} {long} {long}", f"{longer} " * 6])).collect()
    assert {(r.word, r.form, r.n_near) for r in got} == {(long, longer, 1), (longer, None, 1)}


@pytest.fixture
def pages(spark):
    same, other = "<p>é " + "same " * 30, "<p>other " * 20
    rows = [(k, f"http://a.example/{k}", same) for k in range(40, 5, -1)]
    rows += [(3, "http://a.example/3", other), (2, "http://b.example/two words\n", other), (2, None, other), (1, "u", "short"), (50, "v", "short")]
    rows += [(60, None, None), (61, "w", ""), (None, "x", same), (None, None, None), (62, "y", "long " * 500_000), (63, "y", "WARC/1.1\r\n\r\n" * 9)]
    return spark.createDataFrame([(*r, "made", 1, "k") for r in rows], "page_id bigint, url string, html string, digest string, size int, key string")


@pytest.mark.parametrize("hot_share", [1000, 1])
def test_pages_survive_archiving(pages, tmp_path, monkeypatch, hot_share):
    monkeypatch.setattr(archives, "HOT_SHARE", hot_share)  # with 1, no repeated payload counts as hot
    index = archives.write_archives(pages, str(tmp_path / "pages"))
    got = archives.read_records(index).collect()
    rows = [(r.page_id, (r.html or "").encode()) for r in pages.collect()]
    smallest = {}
    for page_id, payload in rows:
        if page_id is not None:
            smallest[payload] = min(page_id, smallest.get(payload, page_id))
    expected = Counter()
    for page_id, payload in rows:
        again = page_id is not None and len(payload) >= 100 and smallest[payload] < page_id
        kept = (None, "revisit", smallest[payload]) if again else (payload, "response", None)
        expected[(page_id, len(payload), hashlib.sha256(payload).hexdigest(), *kept)] += 1
    payloads = [None if r.payload is None else bytes(r.payload) for r in got]
    found = [(r.page_id, r.payload_bytes, r.payload_digest, p, r.record_type, r.refers_to) for r, p in zip(got, payloads)]
    assert Counter(found) == expected
    assert {r.url for r in got if r.page_id == 2} == {"http://b.example/two%20words%0A", None}


def test_one_page_by_its_place(pages, tmp_path):
    index = archives.write_archives(pages.repartition(1), str(tmp_path / "pages"))
    assert index.select("frame").distinct().count() > 1
    assert [bytes(r.payload) for r in archives.read_records(index.where("page_id = 63")).collect()] == [b"WARC/1.1\r\n\r\n" * 9]


def test_archives_are_ordinary_zstandard_files(pages, tmp_path):
    index = archives.write_archives(pages.where("page_id < 10"), str(tmp_path / "pages"))
    text = b""
    for row in index.select("archive").distinct().collect():
        with open(row.archive, "rb") as file:
            text += zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert text.count(b"WARC/1.1\r\nWARC-Type: ") == index.count()


def test_empty_tables(spark, make_docs, pages, tmp_path):
    none = make_docs(["word"]).limit(0)
    assert source_divergence(none).count() == 0
    assert spelling_variants(none).count() == 0
    assert archives.read_records(archives.write_archives(pages.limit(0), str(tmp_path / "pages"))).count() == 0


def test_columns_of_the_jobs(spark, odd_docs, pages, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    compared = queries.source_comparison(spark, str(tmp_path))
    assert dict(compared.dtypes) == {"lang": "string", "source": "string", "part": "string", "item": "string", "value": "bigint", "rank": "int"}
    archived = queries.archived_pages(spark, str(tmp_path))
    assert archived.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert archived.count() == pages.count()
