"""Each query over a small folder of documents, against the same result in plain Python."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import tempfile
import zlib
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from roadlens.llm import queries

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_texts() -> list[str | None]:
    """Texts with copies, near copies, repeated lines and passages, and made-up personal data."""
    rng = random.Random(11)
    words = [f"{a}{b}" for a in ("road", "Été", "lane", "漢字", "x", "bridge") for b in ("", "s", "way", "-1", "ing")]
    odd = ["#", "|$", "\x85", " ", "\xa0", "\x1c", "\U0001f600", "\r", "\t", "\x0b", "''", "é", "<|endoftext|>"]
    data = [
        "ann.lee@mail.example.org", "a@b", "a@b.c.d.", "10.0.0.255", "1.2.3.4.5", "300.1.1.1", "4111 1111 1111 1111",
        "4111-1111-1111-1112", "+1 (555) 010-9999", "+44 20 7946 0958 12345678", "0000000000000", "+1.2.3.4",
    ]
    shared = [" ".join(rng.choices(words, k=9)) for _ in range(5)] + ["", " ", "short"]

    def line() -> str:
        kind = rng.random()
        if kind < 0.3:
            return rng.choice(["", " ", "\t"]) + rng.choice(shared) + rng.choice(["", "\r", " "])
        return rng.choice([" ", "  "]).join(rng.choices(words * 3 + odd + data, k=rng.randrange(25)))

    texts = ["\n".join(line() for _ in range(rng.randrange(1, 9))) for _ in range(70)]
    long = " ".join(rng.choices(words, k=4000))
    near = [long.replace(" ", "  ", n) for n in range(3)] + [long + " end", long.upper()]
    return [None, "", None, "\n", " \n ", "!!", *texts, *texts[:9], *texts[:4], long, *near]


@pytest.fixture(scope="module")
def documents():
    ids = random.Random(5).sample(range(10_000), 200)
    return dict(zip(ids, made_up_texts()))


@pytest.fixture(scope="module")
def folder(spark, documents):
    path = tempfile.mkdtemp(prefix="roadlens-queries-")
    rows = [(n, text, ["en", "fr", None][n % 3], "web", len(text or "")) for n, text in documents.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def rows_of(df, schema: str) -> list[tuple]:
    """The rows of the columns in ``schema``, whose names and types must come first."""
    expected = [tuple(column.split(" ")) for column in schema.split(", ")]
    assert df.dtypes[: len(expected)] == expected
    return sorted(tuple(row)[: len(expected)] for row in df.collect())


def test_exact_copies(spark, folder, documents):
    same = defaultdict(list)
    for n, text in documents.items():
        same[text or ""].append(n)
    expected = [(n, max(ids), len(ids), n == max(ids), sha(text)) for text, ids in same.items() for n in ids]
    found = queries.exact_copies(spark, folder)
    schema = "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string"
    assert rows_of(found, schema) == sorted(expected)


def test_languages(spark, folder, documents):
    found = rows_of(
        queries.document_languages(spark, folder), "doc_id bigint, held_out boolean, lang_pred string, score double"
    )
    assert [row[:2] for row in found] == [(n, zlib.crc32(str(n).encode()) % 4 == 2) for n in sorted(documents)]
    for n, _, language, score in found:
        letters = any(c.isalpha() for c in documents[n] or "")
        assert language in ("en", "fr") if letters else language == "und"
        assert 0 <= score <= 1


def test_tokens(spark, folder, documents, vocabularies):
    with open(os.path.join(vocabularies, "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    expected = []
    for n, text in documents.items():
        ids = plain.encode_ordinary(text or "")
        expected.append((n, len(ids), sha(",".join(map(str, ids))), sha(text or "")))
    found = queries.document_tokens(spark, folder)
    assert rows_of(found, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string") == sorted(expected)


def measured(text: str) -> tuple:
    words, lines = WORD.findall(text), text.split("\n")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)})
    copies = sum(1 for i, line in enumerate(lines) if WORD.search(line) and line in lines[:i])
    failed = len(words) < 20 or 100 * repeated > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, repeated, failed


def test_quality(spark, folder, documents):
    found = rows_of(
        queries.document_quality(spark, folder),
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean",
    )
    assert [row[:-1] for row in found] == sorted((n, *measured(text or "")) for n, text in documents.items())
    assert not any(failed and kept for *_, failed, kept in found) and any(row[-1] for row in found)


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


SURE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda match: all(int(part) <= 255 for part in match.split("."))),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 12 <= len(re.sub("[^0-9]", "", match)) <= 19 and passes_luhn(re.sub("[^0-9]", "", match)),
    ),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda match: 9 <= len(re.sub("[^0-9]", "", match)) <= 15),
}


def test_personal_data(spark, folder, documents):
    schema = "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    found = rows_of(queries.personal_data(spark, folder), schema)
    assert [row[0] for row in found] == sorted(documents)
    for n, *counts, digest, spans in found:
        sure = [
            (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
            for order, (kind, (pattern, valid)) in enumerate(SURE.items())
            for match in re.finditer(pattern, documents[n] or "")
            if valid(match[0])
        ]
        assert counts == [sum(order == kind for _, order, _ in sure) for kind in range(4)]
        assert digest == sha(",".join(span for *_, span in sorted(sure)))
        assert {span for *_, span in sure} <= set(spans.split(","))


def fingerprint(text: str) -> int:
    words = WORD.findall(text.translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(texts: dict[int, str | None]) -> dict[int, int]:
    """The smallest identifier that each one reaches over fingerprints that differ in 3 bits or fewer."""
    prints = {n: fingerprint(text or "") for n, text in texts.items()}
    component = {n: n for n in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            least = min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
            changed |= least < component[a]
            component[a] = min(component[a], least)
    return component


def test_near_copies(spark, folder, documents):
    component = components(documents)
    expected = sorted((n, f"{fingerprint(text or ''):016x}", component[n]) for n, text in documents.items())
    found = queries.near_copies(spark, folder)
    assert rows_of(found, "doc_id bigint, fingerprint string, component_id bigint") == expected


def check_packing(found: list[tuple], texts: dict[int, str], vocabularies: str) -> None:
    plain = Tokenizer.from_file(os.path.join(vocabularies, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for n, piece, start, length, crc, sequence, offset in found:
        pieces[n].append((piece, start, length, crc))
        sequences[sequence].append((offset, length))
    assert pieces.keys() == texts.keys()
    for n, parts in pieces.items():
        ids = [*plain.encode(texts[n], add_special_tokens=False).ids, 2]
        assert len(parts) == -(-len(ids) // 1024)
        end = 0
        for number, (piece, start, length, crc) in enumerate(sorted(parts)):
            assert (piece, start) == (number, end) and (number == 0 or length == 1024 or len(parts) == 1)
            assert crc == zlib.crc32(np.array(ids[start : start + length], "<u4").tobytes())
            end += length
        assert end == len(ids)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024


PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"


def test_packed_sequences(spark, folder, documents, vocabularies):
    found = rows_of(queries.packed_sequences(spark, folder), PIECES)
    check_packing(found, {n: text or "" for n, text in documents.items()}, vocabularies)


def test_lines_kept_once(spark, folder, documents):
    def key(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders = defaultdict(set)
    for n, text in documents.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(n)
    expected = []
    for n, text in documents.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or min(holders[key(line)]) == n]
        expected.append((n, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    found = queries.lines_kept_once(spark, folder)
    assert rows_of(found, "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string") == sorted(expected)


def test_pipeline_packs_one_document_of_each_group(spark, folder, documents):
    kept = {row["doc_id"] for row in queries.document_quality(spark, folder).where("kept").collect()}
    found = rows_of(corpus_pipeline.run(spark, folder), PIECES)
    packed = {row[0] for row in found}
    component = components({n: documents[n] for n in kept})
    assert sorted(component[n] for n in packed) == sorted(set(component.values()))
