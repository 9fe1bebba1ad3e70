import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerline.llm.exact_dedup import exact_duplicates
from ledgerline.llm.line_dedup import drop_repeated_lines
from ledgerline.llm.mixing import mix_sources, mixed_documents
from ledgerline.llm.sharding import shard_by_bytes


def plain(text):
    return re.sub("[\x20\x09-\x0D]", "", text or "")


def check_copies(docs, texts, **how):
    groups = defaultdict(list)
    for k, text in enumerate(texts):
        groups[plain(text)].append((-len(text or ""), k))
    for r in exact_duplicates(docs, **how).collect():
        group = groups[plain(texts[r.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (min(group)[1], len(group), min(group)[1] == r.doc_id)


def test_exact_copies(docs, no_docs, texts):
    check_copies(docs, texts)
    assert exact_duplicates(no_docs).count() == 0


def test_colliding_hashes_join_no_different_texts(docs, texts):
    check_copies(docs, texts, hash_of=lambda text: F.substring(F.md5(text), 1, 1))


def copied_runs(lines):
    """All stretches of lines with an equal stretch that starts earlier, by document: start and end."""
    found = defaultdict(set)
    places = [(k, at) for k in sorted(lines) for at in range(len(lines[k]))]
    first_of = defaultdict(list)
    for k, at in places:
        for source, start in first_of[lines[k][at]]:
            size = 0
            while at + size < len(lines[k]) and start + size < len(lines[source]) and lines[k][at + size] == lines[source][start + size]:
                size += 1
                found[k].add((at, at + size))
        first_of[lines[k][at]].append((k, at))
    return found


def check_lines(docs, texts, least):
    """What goes is a copied run of at least ``least`` words, and any such run of 1, 2, 4, ... lines goes."""
    lines = {k: text.split("\n") for k, text in enumerate(texts) if text is not None}
    found, rows = copied_runs(lines), {r.doc_id: r for r in drop_repeated_lines(docs, least).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        if text is None:
            assert rows[k].text is None and rows[k].n_lines == 0
            continue
        long = [(a, b) for a, b in found[k] if sum(len(re.findall("[^\x20\x09-\x0D]+", line)) for line in lines[k][a:b]) >= least]
        gone = {x for a, b in long if (b - a) & (b - a - 1) == 0 for x in range(a, b)}
        assert gone <= {x for a, b in long for x in range(a, b)}
        assert rows[k].text == "\n".join(line for at, line in enumerate(lines[k]) if at not in gone), k
        assert rows[k].n_removed == len(gone)


def test_repeated_lines_go_and_all_else_stays(docs, no_docs, texts):
    for least in (1, 5, 20):
        check_lines(docs, texts, least)
    assert drop_repeated_lines(no_docs).count() == 0


def test_lines_from_different_places_are_no_repeated_run(spark):
    texts = ["aa ab\nba bb\nxx", "ba bb\nca cb\nyy", "aa ab\nba bb\nca cb", "one two three\nfour five\nsix", "0\none two three\nfour five\nsix seven"]
    docs = spark.createDataFrame([(k, text, "t") for k, text in enumerate(texts)], "doc_id long, text string, _runs string")
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert got == {**dict(enumerate(texts)), 4: "0\nsix seven"}
    rng = random.Random(12)
    mixed = ["\n".join(rng.choice(["a b", "c", "", "d e f g h", "i j k"]) for _ in range(rng.randint(1, 14))) for _ in range(40)]
    check_lines(spark.createDataFrame(list(enumerate(mixed)), "doc_id long, text string"), mixed, 5)


def test_shards_are_balanced_and_gapless(docs, no_docs, texts):
    rows = shard_by_bytes(docs, 4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots, size = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        size[r.shard] += r.size
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    largest = max(r.size for r in rows)
    assert all(abs(size[k] - sum(size.values()) / 4) <= 2 * largest for k in range(4))
    assert shard_by_bytes(no_docs, 4).count() == 0


def test_mixture_comes_near_its_targets_and_gives_real_text(docs, no_docs, texts):
    counts, pieces = mix_sources(docs, (5, 2, 1), block_words=8)
    rows = counts.collect()
    assert pieces.count() == pieces.where("size(shards) = uses").count() > 0
    taken, target = Counter(), {}
    for r in rows:
        assert r.taken <= 3 * r.size
        taken[r.doc_id % 4] += r.taken
        target[r.doc_id % 4] = r.target
    assert len(rows) == len(texts) and all(abs(taken[k] - target[k]) <= 16 for k in target)
    mixed = mixed_documents(docs, (5, 2, 1), block_words=8)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        own = r.text.split()
        words[r.doc_id] += len(own)
        assert not Counter(own) - Counter(own + texts[r.doc_id].split()) and len(r.text) <= len(texts[r.doc_id])
        assert r.text in texts[r.doc_id]
    whole = {r.doc_id: r.taken for r in rows if r.taken}
    assert sum(words.values()) >= 0.99 * sum(whole.values()) and words.keys() == whole.keys()
    assert mixed_documents(no_docs, (5, 2, 1)).count() == 0
    clashing = docs.withColumnsRenamed({"name": "_parts", "size": "_others"})
    assert mixed_documents(clashing, (5, 2, 1)).columns == clashing.columns


def test_small_sources_come_near_their_targets(spark):
    docs = spark.createDataFrame([(k, s, " ".join("abcdefghij" * 2)) for k, s in enumerate("aabbccc")], "doc_id long, source string, text string")
    counts, _ = mix_sources(docs, (5, 2, 1))
    found = counts.groupBy("target").agg(F.sum("taken").alias("taken")).collect()
    assert sorted(r.target for r in found) == [17.5, 35.0, 87.5] and all(abs(r.taken - r.target) <= 4 for r in found)
