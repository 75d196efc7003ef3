"""The document operators against plain Python on small tables with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffhouse.llm import similarity_join
from staffhouse.llm.byte_pairs import BytePairTokenizer, default_tokenizer, tokenize_documents
from staffhouse.llm.exact_copies import drop_copies, find_copies, rice_decode, rice_encode
from staffhouse.llm.language import fit_language_model, identify_languages
from staffhouse.llm.mixing import mix_sources
from staffhouse.llm.secrets import RULES, SecretScanner, compile_rules, find_secrets
from staffhouse.llm.sharding import shard_documents
from staffhouse.llm.similarity_join import drop_similar, similar_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, file string, row int"
WORDS = [f"word{k}" for k in range(400)]


def _documents(spark, texts, sources=("a", "b", None)):
    """Rows with nulls, a repeated row and columns whose names the operators use themselves."""
    rows = [(k, text, None, sources[k % len(sources)], 1, "x", 2) for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[:1], (None, "no id", "en", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    long = " ".join(WORDS)
    near = [" ".join(w for w in WORDS if w != f"word{k}") for k in range(0, 400, 40)]
    chain = [" ".join(WORDS[k : k + 200]) for k in range(0, 60, 5)]
    return [None, "", " \n", "A", "a", "one two", "One  two", long, long, *near, *chain, "token=abcdef1 " * 3, "ß" * 9]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return _documents(spark, texts)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize(("width", "percent", "large"), [(3, 90, 1024), (5, 80, 150), (5, 80, 1)])
def test_components_equal_those_of_all_pairs(documents, monkeypatch, width, percent, large):
    monkeypatch.setattr(similarity_join, "_LARGE", large)
    rows = [(row["doc_id"], _shingles(row["text"], width)) for row in documents.collect()]
    groups = [{k} for k in range(len(rows))]
    for a, b in itertools.combinations(range(len(rows)), 2):
        common = len(rows[a][1] & rows[b][1])
        if common and common * 100 >= percent * len(rows[a][1] | rows[b][1]) and groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for k in groups[b]:
                groups[k] = groups[a]
    expected = [
        (i, len(s), min((rows[k][0] for k in groups[n] if rows[k][0] is not None), default=None))
        for n, (i, s) in enumerate(rows)
    ]
    found = similar_documents(documents, width, percent).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == Counter(expected)
    kept = drop_similar(documents, width, percent)
    assert kept.columns == documents.columns
    assert kept.count() == len({id(group) for group in groups}) == sum(row["first"] for row in found)


def test_copies_are_texts_equal_up_to_white_space(documents):
    groups = defaultdict(list)
    for row in documents.collect():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row["text"] or "")].append(row["doc_id"])
    expected = Counter(
        (i, min((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    )
    found = find_copies(documents).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == expected
    assert sum(row["kept"] for row in found) == len(groups) == drop_copies(documents).count()


def test_copies_made_from_one_stored_row_are_dropped(spark, tmp_path):
    spark.createDataFrame([(1, "a b"), (2, "c d")], "doc_id long, text string").write.parquet(str(tmp_path / "stored"))
    stored = spark.read.parquet(str(tmp_path / "stored"))
    doubled = stored.select("doc_id", "text", F.explode(F.array(F.lit(1), F.lit(1))).alias("part"))
    assert doubled.count() == 4 and drop_copies(doubled).count() == 2 and drop_similar(doubled).count() == 2


def test_rice_code_round_trip():
    random = np.random.default_rng(1)
    for size, top in ((1, 1), (1, 2**48), (5, 9), (3000, 2**48), (3000, 4000)):
        values = np.unique(random.integers(0, top, size))
        assert np.array_equal(rice_decode(len(values), *rice_encode(values)), values)


def test_shards_have_equal_rows_and_mixtures(documents):
    found = shard_documents(documents, shards=4).collect()
    assert len(found) == documents.count()
    assert {(r["doc_id"], r["text_crc32"]) for r in found} == {
        (r["doc_id"], zlib.crc32((r["text"] or "").encode())) for r in documents.collect()
    }
    counts = Counter(row["shard"] for row in found)
    assert max(counts.values()) - min(counts.values()) <= 1 and set(counts) == set(range(4))
    for shard, count in counts.items():
        assert sorted(row["slot"] for row in found if row["shard"] == shard) == list(range(count))


def test_mixture_lifts_small_sources_and_keeps_all_rows(spark):
    rows = [(k, "x" * 400, None, "large" if k < 3000 else f"small{k % 4}", 1, "", 0) for k in range(4000)]
    documents = spark.createDataFrame(rows, SCHEMA).withColumns({"_block": F.lit(1), "_source": F.lit(1), "pass": F.lit(9)})
    found = mix_sources(documents, evenness=0.99, most_passes=3).collect()
    assert {row["doc_id"] for row in found} == set(range(4000))
    counts = Counter(row["source"] for row in found)
    weights = {row["source"]: row["weight"] for row in found}
    assert counts["large"] == 3000 and all(row["pass"] <= 3 for row in found)
    for source, count in counts.items():
        assert abs(count / len(found) - weights[source]) < 0.01
    assert all(0 <= row["position"] <= 1 for row in found)


def test_tokens_equal_the_tokenizers_library(documents):
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(default_tokenizer())
    own = BytePairTokenizer(default_tokenizer())
    for text in ("", "Hello  world\n\n x", "<|endoftext|>a<|endoftext|>", "naïve 日本 ١٢ it's", "a" * 5000, "\x1c\x85 　"):
        ids = reference.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        assert own.decode(own.encode(text)) == text
    found = tokenize_documents(documents, default_tokenizer()).collect()
    assert all(row["decoded"] == (row["text"] or "") and row["n_tokens"] * 4 == len(row["token_ids"]) for row in found)


def test_languages_of_held_out_texts(spark):
    samples = {
        "en": "the cat and the dog were thinking of what they should do with their house",
        "de": "der hund und die katze wollten nicht mehr mit ihrem haus und garten sein",
    }
    rows = []
    for k in range(80):
        lang = ("en", "de")[k % 2]
        words = samples[lang].split()
        rows.append((k, " ".join(words[(k * j) % len(words)] for j in range(1, 9)), lang, "", 0, "", 0))
    table = spark.createDataFrame(rows, SCHEMA)
    model = fit_language_model(table.where("doc_id < 40"), max_rows=30)
    found = identify_languages(table.where("doc_id >= 40"), model).collect()
    assert sum(row["lang"] == row["lang_pred"] for row in found) >= 38
    odd = identify_languages(spark.createDataFrame([(1, None), (2, "12 ?"), (3, "")], "doc_id long, text string"), model)
    assert {(row["lang_pred"], row["rejected"]) for row in odd.collect()} == {("und", True)}


def test_secrets_equal_separate_searches():
    # Invented strings that look like credentials.
    pieces = ["password", "Token", "api_key", "=", ": ", "'", " ", "AKIA", "ABCDEF0123456789", "0123456789abcdef", "é", "=tok", "en", "a1b2c3"]
    scanner = SecretScanner(RULES, compile_rules(RULES))
    random = np.random.default_rng(2)
    for _ in range(3000):
        text = "".join(random.choice(pieces, random.integers(0, 20)))
        expected = []
        for order, rule in enumerate(RULES):
            for match in re.finditer(rule.pattern, text, re.ASCII):
                if len(match[rule.group]) >= rule.least:
                    expected.append((match.start(), order, rule.kind, match.end()))
        assert scanner.scan(text) == [(kind, start, end) for start, _, kind, end in sorted(expected)]


def test_empty_tables_give_empty_results(nothing):
    assert similar_documents(nothing).count() == 0
    assert find_copies(nothing).count() == 0
    assert shard_documents(nothing).count() == 0
    assert mix_sources(nothing).count() == 0
    assert tokenize_documents(nothing, default_tokenizer()).count() == 0
    assert find_secrets(nothing).count() == 0
    assert identify_languages(nothing, fit_language_model(nothing)).count() == 0
