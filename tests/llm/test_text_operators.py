"""Operators on texts against brute-force versions, round trips and odd rows.

All texts, credentials and personal data here are made up for the tests.
"""

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from basketflow.llm import decontamination, licenses, near_duplicates, packing, personal_data, secrets, sharding, token_shards, toxicity
from basketflow.session import run_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_number int, fingerprint string"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def docs_of(spark, texts, ids=None):
    """Documents with extra columns whose names operators also use."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "en", f"s{k % 3}", len(t or ""), 1, "x") for k, (i, t) in enumerate(zip(ids, texts))], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty, blank and very long texts, and repeated rows."""
    rng = random.Random(3)
    return docs_of(spark, ["one two three", "one two three", "ONE  two\nthree"], [1, 1, 2]).union(
        spark.createDataFrame([(None,) * 7, (3, None, None, None, None, None, None), (4, "", "en", "s1", 0, 0, ""),
                               (5, " \n", "en", "s1", 2, 0, ""), (6, words(rng, 30_000), "en", "s1", 9, 0, ""), (6, "a" * 200_000, "en", "s1", 9, 0, "")], SCHEMA)
    )


def plain_fingerprint(text):
    parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(parts[i : i + 4]) for i in range(max(1, len(parts) - 3))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_the_definition():
    rng = random.Random(1)
    for text in [None, "", "one", "A b C", words(rng, 4), words(rng, 50), "Ünder É x y z\x0bq"]:
        assert near_duplicates.simhash(text) % (1 << 64) == plain_fingerprint(text)


def test_block_keys_of_fingerprints_are_never_gathered_in_one_place(spark, capsys):
    """Each fingerprint has dozens of keys, so a small file of fingerprints makes a large join."""
    path = run_folder(spark, "few-fingerprints")
    spark.range(1000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(path)
    near_duplicates.close_pairs(spark.read.parquet(path)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_documents_and_their_groups_are_joined_without_gathering_them(spark, tmp_path, capsys):
    spark.createDataFrame([(i, f"made up text {i // 2}") for i in range(20)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    near_duplicates.near_duplicate_groups(spark, str(tmp_path)).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan


def test_near_duplicate_groups_match_all_pairs(spark):
    rng = random.Random(5)
    prints = []
    for _ in range(60):
        base = rng.getrandbits(64)
        for _ in range(rng.randint(1, 6)):
            prints.append(base)
            for bit in rng.sample(range(64), rng.randint(0, 3)):
                base ^= 1 << bit
    values = sorted({near_duplicates._signed(p) for p in prints})
    root = {v: v for v in values}
    find = lambda v: v if root[v] == v else find(root[v])
    for a in values:
        for b in values:
            if ((a ^ b) % (1 << 64)).bit_count() <= 4:
                root[max(find(a), find(b))] = min(find(a), find(b))
    got = near_duplicates.duplicate_groups(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    assert {r.fingerprint: r.root for r in got.collect()} == {v: find(v) for v in values}


def test_one_document_of_each_group_stays(spark, odd):
    kept = near_duplicates.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    # The empty texts form one group, as do the three copies.
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 6, 6]
    assert near_duplicates.drop_near_duplicates(odd.limit(0)).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_overlaps_match_a_window_scan(spark, odd, block_bytes):
    rng = random.Random(2)
    items = [words(rng, 25), words(rng, 10), words(rng, 12), "Short Item", None, ""]
    texts = [f"x {items[0]} y", " ".join(items[0].split()[3:15]).upper(), f"{items[1]}, {items[1]}", " ".join(items[2].split()[:9]), "a short-item b", words(rng, 40)]
    docs = docs_of(spark, texts).union(odd)
    bench = spark.createDataFrame([*enumerate(items), (0, items[0])], "item_id long, text string")
    got = decontamination.find_overlaps(docs, bench, "o", block_bytes=block_bytes).select("text", "o.*").collect()
    for r in got:
        own, hit, named = re.findall("[a-z0-9]+", (r.text or "").lower()), set(), set()
        for i, item in enumerate(items):
            w = re.findall("[a-z0-9]+", (item or "").lower())
            n = min(10, len(w))
            windows = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if n else set()
            for at in range(len(own) - n + 1):
                if tuple(own[at : at + n]) in windows:
                    hit.update(range(at, at + n))
                    named.add(str(i))
        assert (r.n_words, r.n_hit, r["items"]) == (len(own), len(hit), sorted(named))
    clean = decontamination.remove_contaminated(docs, bench)
    assert clean.columns == docs.columns and clean.count() == sum(r.n_hit == 0 for r in got)
    assert decontamination.remove_contaminated(docs, bench.limit(0)).count() == docs.count()


def test_shards_are_even_and_gapless(spark, odd):
    rng = random.Random(4)
    docs = docs_of(spark, [words(rng, rng.randint(1, 60)) for _ in range(600)] + ["the same text again"] * 300)
    got = sharding.assign_shards(docs, shards=5, range_rows=50).toPandas()
    assert len(got) == 900
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 5 and sizes.max() - sizes.min() <= 2 * got["size"].max()
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])
    assert sharding.assign_shards(odd).count() == odd.count()
    assert sharding.assign_shards(odd.limit(0)).count() == 0


def test_token_shards_round_trip(spark, odd):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    tricky = ["a  b", "a   b c", " lead", "trail ", "x\n  y", "x \n y", "don't, stop...  3.0 ", "é ü ñ", "tab\t tab", "<|endoftext|> a", "ab <|endoftext|> cd", "ab  <|endoftext|><|endoftext|>  .", "<|endof", "text|>", "  b  c", "\x1c d"]
    rng = random.Random(12)
    parts = [" ", " ", "\n", "\t", "a", "Bc", "é", "中", "\u3000", "\u00a0", "\u2003", "'", "'s", ".", ",", "7", "²", "_", "\x1c", "\x85", "<|endoftext|>", "\u0301"]
    tricky += ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000)]
    ids, counts = token_shards.PieceEncoder(path)([None, *tricky, ""])
    expected = [plain.encode(t, add_special_tokens=False).ids for t in ["", *tricky, ""]]
    assert counts.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]
    docs, folder = odd.union(docs_of(spark, tricky, range(20, 20 + len(tricky)))), run_folder(spark, "tokens")
    read = token_shards.read_token_shards(token_shards.write_token_shards(docs, folder, path, shard_tokens=1000), folder).orderBy("start").collect()
    assert [r.doc_id for r in read] == sorted((r.doc_id for r in docs.collect()), key=lambda i: -1 if i is None else i)
    assert [r.start for r in read] == np.cumsum([0] + [r.n_tokens for r in read])[:-1].tolist()
    lengths = Counter(len(plain.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    assert Counter(r.n_tokens for r in read) == lengths


def test_shard_answers_without_decoding():
    values = np.random.default_rng(0).integers(0, 40, 3000).astype(np.uint16)
    shard = token_shards.TokenShard(token_shards.write_shard(values, np.array([[7, 3000]]), 16))
    assert (shard.tokens() == values).all()
    assert [shard.token(i) for i in range(0, 3000, 97)] == values[::97].tolist()
    for token in (0, 17, 39, 41):
        places = np.flatnonzero(values == token)
        assert shard.count(token) == len(places) and shard.count(token, 100, 1999) == ((places >= 100) & (places < 1999)).sum()
        assert [shard.occurrence(token, n) for n in range(0, len(places), 20)] == places[::20].tolist()
        assert shard.occurrence(token, len(places)) is None


def test_packing_keeps_every_character_and_conflicts_apart(spark, odd):
    rng = random.Random(6)
    docs = docs_of(spark, [words(rng, rng.randint(1, 90)) for _ in range(200)], range(100, 300)).union(odd)
    got = packing.pack_documents(docs, capacity=500, group_pieces=80).toPandas()
    assert got["size"].sum() == sum(len(r.text or "") for r in docs.collect())
    for _, own in got.groupby("bin_id"):
        own = own.sort_values(["offset", "size"])
        assert own["size"].sum() <= 500 and not own["source"].dropna().duplicated().any()
        assert own["offset"].tolist() == (own["size"].cumsum() - own["size"]).tolist()
    whole = got[got.doc_id >= 100].sort_values(["doc_id", "start"]).groupby("doc_id")["text"].sum()
    assert whole.to_dict() == {r.doc_id: r.text for r in docs.where("doc_id >= 100").collect()}
    assert packing.pack_documents(odd.limit(0)).count() == 0


def test_tightest_compatible_bin_is_used():
    placed = packing.pack([6, 5, 4, 3], ["a", "b", "a", "c"], [None] * 4, 10)
    # The 4 fits the first bin exactly but shares its source; the 3 takes the tighter of both.
    assert placed == [(0, 0), (1, 0), (1, 5), (0, 6)]


def test_sequences_stay_full_with_one_large_source():
    rng = random.Random(15)
    sizes = [rng.randint(1, 400) for _ in range(2000)]
    for share in (0.1, 0.5, 0.9):
        sources = ["large" if rng.random() < share else f"s{rng.randrange(40)}" for _ in sizes]
        placed = packing.pack(sizes, sources, [None] * len(sizes), 1000, split_sources=True)
        assert sum(sizes) > 0.9 * 1000 * len({b for b, _ in placed})


def test_many_empty_texts_spread_over_ranges(spark, monkeypatch):
    ranges = []
    real = sharding._range_of
    monkeypatch.setattr(sharding, "_range_of", lambda key, splitters: ranges.append(splitters) or real(key, splitters))
    texts = [None] * 3000 + ["x" * 2000] * 100
    placed = sharding.assign_shards(docs_of(spark, texts), shards=4, range_rows=100).toPandas()
    # Equal texts share the first half of their key.
    assert len(ranges[0]) > 20 and max(Counter(key[:16] for key in ranges[0]).values()) > 10
    sizes = placed.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 2001 and len(placed) == 3100


PATTERNS = {
    0: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", 1: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    2: r"[0-9]([\x20-]?[0-9])+", 3: r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_certain_spans_match_the_plain_patterns():
    rng = random.Random(8)
    pieces = ["a.b@c.de", "@", ".", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111111111111112", "+1 (984) 555-5227", "_", " ", "-", "x", "7", "+", "@q.r"]
    for _ in range(3000):
        text, expected = "".join(rng.choices(pieces, k=rng.randint(1, 9))), []
        for kind, pattern in PATTERNS.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m.group())
                if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m.group().split("."))
                        or kind == 2 and 14 <= len(digits) <= 19 and personal_data.passes_luhn(digits) or kind == 3 and 10 <= len(digits) <= 15):
                    expected.append((m.start(), kind, m.end()))
        assert personal_data.certain_spans(text) == sorted(expected), text


def test_repeated_windows_cost_no_more_than_others():
    # An item and a text of one repeated word; every pair of places used to be compared.
    windows = decontamination.WindowSet([("a", "same " * 20_000), ("b", "same " * 12), ("c", "other words " * 6)])
    started = time.process_time()
    n, ranges, items = windows.find("same " * 20_000 + "x")
    assert (n, len(ranges), items) == (20_001, 19_991, {"a", "b"}) and time.process_time() - started < 2


def test_texts_with_thousands_of_secrets_are_redacted(spark):
    # Tokens are made up for the test.
    rng = random.Random(14)
    tokens = ["".join(rng.choices("abcdefghijkLMNOP0123456789", k=rng.randint(16, 40))) for _ in range(12_000)]
    text = "\U0001f511 " + " ".join(f"{words(rng, 1)} token = {t}" for t in tokens) + " end"
    docs = docs_of(spark, [text])
    got = secrets.find_candidates(docs).collect()
    assert [r.token for r in got] == tokens
    assert all(text[r.position - 1 :].startswith(r.token) and r.before == text[max(0, r.position - 41) : r.position - 1] for r in got)
    started = time.monotonic()
    assert secrets.redact_secrets(docs, 1.0).first().text.count("<secret>") == len(tokens)
    assert time.monotonic() - started < 15


def test_numbers_with_thousands_of_zeros_are_read():
    assert personal_data.certain_spans("0" * 5000 + ".1.1.1") == [(0, 1, 5006)]
    assert personal_data.certain_spans("1" * 5000 + ".1.1.1 and 1.2.3.256") == []


def test_disguised_personal_data_is_found_and_prose_is_not():
    rng = random.Random(12)

    def line():
        number = "".join(rng.choices("0123456789", k=10))
        value = rng.choice([f"{words(rng, 1)}.{words(rng, 1)}@{words(rng, 1)}.org", ".".join(str(rng.randrange(256)) for _ in range(4)), f"+1 ({number[:3]}) {number[3:6]}-{number[6:]}"])
        return f"{words(rng, 5)} {value} {words(rng, 4)} {rng.randrange(10**5)}"

    judge = personal_data.SpanJudge([line() for _ in range(900)])
    hidden = extra = total = 0
    for text in [line() for _ in range(200)]:
        certain = personal_data.certain_spans(text)
        extra += len(judge.further_spans(text, certain))
        text, spans = personal_data.disguise_all(text, certain)
        found = personal_data.certain_spans(text) + judge.further_spans(text, [])
        hidden += sum(any(k == kind and s < end and start < e for s, k, e in found) for start, kind, end in spans)
        total += len(spans)
    assert hidden > 0.9 * total and extra < 10


def test_personal_data_learns_from_certain_spans(spark, odd):
    rng = random.Random(9)
    texts = [f"{words(rng, 5)} call +1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} now" for _ in range(300)]
    texts += [f"{words(rng, 5)} part {rng.randint(10**7, 10**8)} {words(rng, 3)}" for _ in range(300)]
    judge = personal_data.SpanJudge(texts)
    got = docs_of(spark, [*texts, "call 1 (984) 555-5227 now"]).select("doc_id", personal_data.personal_data(judge).alias("f")).select("doc_id", "f.*").toPandas()
    assert got.n_phone.sum() == 300 and (got.spans[:300] != "").all() and (got.spans[300:600] == "").all()
    assert personal_data.redact("mail a@b.cd now", "email:5:11") == "mail <email> now"
    assert odd.select(personal_data.personal_data(judge)).count() == odd.count()


def test_licenses_that_differ_by_a_word_are_told_apart(spark):
    names = {"gpl-3": "GNU General", "lgpl-3": "GNU Lesser General", "agpl-3": "GNU Affero General"}
    texts = [f"It is licensed under the {name} Public License, version 3." for name in names.values()]
    texts += [f"You can redistribute it and/or modify it under the terms of the {name} Public License as published by the Free Software Foundation, either version 3" for name in names.values()]
    texts.append(" and ".join(texts[:3]))
    got = {r.doc_id: r.labels for r in licenses.find_licenses(docs_of(spark, texts)).collect()}
    assert [got[i] for i in range(7)] == [*names, *names, "agpl-3,gpl-3,lgpl-3"]


def test_base_labels_match_a_word_by_word_scan(spark):
    rng = random.Random(17)
    parts = ["under", "the", "MIT", "license", "Apache License", "version 2", "CC-BY-NC", "cc by", "nc", "under the mit license", "x"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(150)]
    for r in licenses.find_licenses(docs_of(spark, texts)).collect():
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[r.doc_id].lower())
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(found)) if found[i : i + len(phrase.split())] == phrase.split()]
        expected = (len(found), len(places), min(places, default=(None,))[0], max(places, default=(None,))[0], ",".join(sorted({x for _, x in places})))
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected


def test_licenses(spark, odd):
    texts = ["Released under the MIT License.", "Apache License, Version 2.0; apache license version 2", "under CC BY-NC 4.0", "the mit license",
             "Permission is hereby granted, free of charge, to any other person obtaining a copy of this software and its associated documentation files"]
    got = {r.doc_id: r for r in licenses.find_licenses(docs_of(spark, texts, range(100, 105)).union(odd)).collect() if (r.doc_id or 0) >= 100}
    assert [(got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels) for i in range(100, 105)] == [
        (1, 1, 1, "mit"), (2, 0, 5, "apache-2"), (1, 1, 1, "cc-by-nc"), (0, None, None, ""), (0, None, None, "")]
    assert got[104].labels == "mit" and 0 < got[104].score < 1
    assert licenses.find_licenses(odd).count() == odd.count()
    assert licenses.find_licenses(odd.limit(0)).count() == 0


def test_secrets_are_found_and_redacted(spark, odd):
    rng = random.Random(10)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    texts = [f'{words(rng, 6)} token = "{key()}" {words(rng, 4)}' for _ in range(150)] + [f"{words(rng, 6)} internationalisation {'ab' * 12} {words(rng, 4)}" for _ in range(150)]
    docs = docs_of(spark, texts)
    model = secrets.train_on_documents(docs)
    new = docs_of(spark, [f'my token = "{key()}" here', "an internationalisationable word"]).union(odd)
    got = secrets.redact_secrets(new, model)
    assert got.columns == new.columns and got.count() == new.count()
    assert [r.text for r in got.limit(2).collect()] == ['my token = "<secret>" here', "an internationalisationable word"]
    assert secrets.train_on_documents(odd.limit(0)) == 0.0


def test_each_place_of_a_secret_counts(spark):
    # Made-up credentials.
    key, longer = "0f3a9c7be1d24586a0b7", "0f3a9c7be1d24586a0b7c9"
    text = f'the value {key} was seen, so token = "{key}" \U0001f511 and secret: {longer}'
    docs = docs_of(spark, [text])
    places = [(m.group(), m.start() + 1, text[max(0, m.start() - 40) : m.start()]) for m in re.finditer("[0-9a-f]{16,}", text)]
    assert [tuple(r) for r in secrets.find_candidates(docs).select("token", "position", "before").collect()] == places
    model = secrets.train_forest(secrets.label_by_format(secrets.find_candidates(docs)))
    assert secrets.redact_secrets(docs, model).first().text == 'the value <secret> was seen, so token = "<secret>" \U0001f511 and secret: <secret>'


def test_rare_secrets_reach_the_forest(spark):
    # Made-up credentials.
    rng = random.Random(13)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    texts = [f"{words(rng, 6)} internationalisation {words(rng, 4)}" for _ in range(600)]
    texts[17], texts[400] = (f'{words(rng, 6)} token = "{key()}" {words(rng, 4)}' for _ in range(2))
    model = secrets.train_on_documents(docs_of(spark, texts), sample=20)
    new = docs_of(spark, [f'my token = "{key()}" here', "an internationalisationable word"])
    assert [r.text for r in secrets.redact_secrets(new, model).collect()] == ['my token = "<secret>" here', "an internationalisationable word"]


def test_toxic_documents_are_rejected(spark, odd):
    rng = random.Random(11)
    texts = [words(rng, 40) + (" zzinsult" + rng.choice(["a", "en", "s"]) if i % 3 == 0 else "") + " " + words(rng, 20) for i in range(600)]
    docs = docs_of(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic")).union(spark.createDataFrame([(None, 1), (1, None)], "doc_id long, toxic int"))
    model = toxicity.train_on_labels(docs, labels)
    held = docs.where(toxicity.held_out(F.col("doc_id")))
    kept = toxicity.remove_toxic(held, model)
    wrong = kept.where("doc_id % 3 = 0").count() + held.where("doc_id % 3 <> 0").count() - kept.where("doc_id % 3 <> 0").count()
    assert kept.columns == docs.columns and wrong <= 0.05 * held.count()
    assert toxicity.remove_toxic(odd.where("text is null or text = ''"), model).count() == 3
    assert toxicity.remove_toxic(odd, toxicity.train_on_labels(odd, labels.limit(0))).count() == odd.count()
