"""Whole tables against plain-Python readings of what each job promises."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from borrowlens.llm import byte_bpe, exact_dedup, queries
from tests_data import FOLDERS, read


@pytest.mark.parametrize("folder", FOLDERS)
def test_url_rules(spark, folder):
    rules = {(h, p): v for v, h, p in queries.URL_RULES}
    want = {}
    for page_id, url in read(folder, "pages", "page_id, url"):
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = found.groups() if found else ("", "")
        host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
        fits = [(len(h), len(p), h, p) for h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        rule = max(fits)[2:] if fits else None
        want.setdefault(page_id, []).append((host, path, "".join(rule) if rule else None, rules.get(rule, "allow")))
    got = defaultdict(list)
    for row in queries.judge_page_urls(spark, folder).collect():
        got[row[0]].append(tuple(row[1:]))
    assert {k: sorted(v, key=repr) for k, v in got.items()} == {k: sorted(v, key=repr) for k, v in want.items()}
    assert {v[0][3] for v in want.values()} == {"allow", "block"}


@pytest.mark.parametrize("folder", FOLDERS)
def test_byte_bpe_matches_the_public_library(spark, folder):
    import tiktoken

    codec = byte_bpe.codec(byte_bpe.rank_file())
    ranks = {token: rank for rank, token in codec.token_bytes.items()}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = []
    for doc_id, text in read(folder, "documents", "doc_id, text"):
        ids = np.array(library.encode_ordinary(text or ""), "<u4")
        want.append((doc_id, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, queries.byte_bpe_round_trip(spark, folder).collect()), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_exact_duplicates_match_sql(spark, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    want = con.execute(exact_dedup.EXACT_DUPLICATES_SQL).fetchall()
    got = list(map(tuple, queries.find_exact_duplicates(spark, folder).collect()))
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_shards_hold_near_equal_bytes(spark, folder):
    want = sorted(((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in read(folder, "documents", "doc_id, text")), key=repr)
    got = queries.shard_corpus(spark, folder).collect()
    assert sorted(((r.doc_id, r["size"], r.text_crc32) for r in got), key=repr) == want
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    share, largest = sum(sizes.values()) / 16, max(size for _, size, _ in want)
    assert all(abs(s - share) <= 0.01 * share + largest for s in sizes.values())


def _library_ids(folder, name):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    rows = read(folder, "documents", "doc_id, text")
    encoded = tokenizer.encode_batch([t or "" for _, t in rows], add_special_tokens=False)
    return [(i, np.array([*e.ids, queries.END_ID], "<u4")) for (i, _), e in zip(rows, encoded)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_token_files_give_back_every_document(spark, folder):
    want = sorted(((-1 if i is None else i, len(ids), zlib.crc32(ids.tobytes())) for i, ids in _library_ids(folder, "byte_bpe_50k.json")))
    got = sorted((r.start, -1 if r.doc_id is None else r.doc_id, r.n_tokens, r.ids_crc32) for r in queries.write_and_read_token_files(spark, folder).collect())
    assert sorted(r[1:] for r in got) == want
    assert [r[1] for r in got] == [r[0] for r in want]
    total = 0
    for start, _, tokens, _ in got:
        assert start == total
        total += tokens


@pytest.mark.parametrize("folder", FOLDERS)
def test_packing_places_every_token_once(spark, folder):
    got = queries.pack_corpus(spark, folder).collect()
    want = sorted((i, at, len(ids[at : at + 4096]), zlib.crc32(ids[at : at + 4096].tobytes()), len(ids)) for i, ids in _library_ids(folder, "word_bpe_49k.json") for at in range(0, len(ids), 4096))
    assert sorted(tuple(r)[:5] for r in got) == want
    places = defaultdict(list)
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096
    assert sum(r.length for r in got) > 0.95 * 4096 * len(places)


@pytest.mark.parametrize("folder", FOLDERS)
def test_near_duplicates_match_all_pairs(spark, folder):
    rows = read(folder, "documents", "doc_id, text")
    sets, having = {}, defaultdict(set)
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        size = min(5, len(words))
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()
        for shingle in sets[doc_id]:
            having[shingle].add(doc_id)
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, own in sets.items():
        for j in set().union(*(having[s] for s in own)):
            if j != i and 100 * len(own & sets[j]) >= 75 * len(own | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    want = [(i, len(sets[i]), root(i), root(i) == i) for i, _ in rows]
    assert sorted(map(tuple, queries.find_near_duplicates(spark, folder).collect())) == sorted(want)
    assert sum(kept for *_, kept in want) < len(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_digests_of_edited_texts(spark, folder):
    rows = sorted(((i, t or "") for i, t in read(folder, "documents", "doc_id, text") if i is not None), reverse=True)
    want = {}
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        cut = len(text) // 3
        want[doc_id] = (len(text), hashlib.sha256((text[: len(text) - cut] + following[:cut]).encode()).hexdigest())
    got = queries.digest_corpus(spark, folder).collect()
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in got} == want
    assert len(got) == len(rows)
    prints = defaultdict(set)
    for r, text in ((r, dict(rows)[r.doc_id]) for r in got[:300]):
        prints[text].add(r.fingerprint)
    assert all(len(p) == 1 for p in prints.values())
    long = [r for r in got if r.n_chars > 600]
    assert sum(r.near_edited > r.near_next for r in long) > 0.98 * len(long)
    assert all(0 <= x <= 1 for r in got for x in (r.near_edited, r.near_next))


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_articles(spark, folder):
    import html

    want = []
    for page_id, url, page in read(folder, "pages", "page_id, url, html"):
        found = re.search(r"(?s)<article>(.*)</article>", page or "")
        # In these pages only b runs on within a line.
        text = re.sub("<[^>]*>", " ", re.sub("</?b>", "", found[1])) if found else ""
        text = " ".join(html.unescape(text).split())
        want.append((page_id, url, text, len(text)))
    assert sorted(map(tuple, queries.extract_page_articles(spark, folder).collect()), key=repr) == sorted(want, key=repr)


def test_toxicity_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = dict(read(folder, "labels", "doc_id, toxic"))
    got = queries.score_toxicity(spark, folder).collect()
    assert len(got) == len(read(folder, "documents", "doc_id"))
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and r.predicted == (r.score >= 0.7) for r in got)
    judged = [(r.predicted, labels[r.doc_id]) for r in got if r.held_out and r.doc_id in labels]
    toxic = [p for p, label in judged if label == 1]
    clean = [p for p, label in judged if label == 0]
    assert sum(toxic) > 0.75 * len(toxic)
    assert sum(clean) < 0.02 * len(clean)
