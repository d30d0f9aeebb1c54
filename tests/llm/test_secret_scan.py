"""Secret scans against patterns applied one by one. All keys and passwords are made up for the test."""

import base64
import hashlib
import random
import re

from pyspark.sql import functions as F

from ledgerlens.llm.secret_scan import KINDS, document_secrets, find_secrets, running_sums
from tests.llm.rows import prose

ASSIGNED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)


def known(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def scan(docs, **options):
    return {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in find_secrets(docs, **options).collect()}


def test_known_formats(spark):
    rng = random.Random(1)
    pieces = ["token", "Token=", "PASSWORD:", "api_key", "apikey", '"', "'", " ", ": ", "= ", "==", "abc", "abcdef.1", "AKIA", "AKIA" + "X7" * 8]
    pieces += ["AKIA" + "Q" * 15, "0af9" * 6, "0af9" * 5 + "abc", "é\U0001f600", "\n", "secret=token: abcdefg", "ſecret=abcdefg"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(30))) for _ in range(600)]
    texts += ["", None, "token=" + "a" * 100_000, "token=abcdef\n" * 3000, "token=abcdef"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = scan(docs)
    for i, text in enumerate(texts):
        assert [s for s in found[i] if KINDS[s[1]] != "random"] == known(text or ""), text


def test_random_strings_are_found_and_ordinary_ones_are_not(spark):
    rng = random.Random(2)
    keys = [base64.b64encode(rng.randbytes(size)).decode().rstrip("=") for size in (24, 30, 48, 64) for _ in range(25)]
    keys += [rng.randbytes(24).hex().upper() for _ in range(25)]
    ordinary = ["state-of-the-art-data-processing", "https/www/example/com/articles/2026", "internationalization_of_everything"]
    ordinary += ["ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "0123456789ABCDEF0123456789ABCDEF", "=" * 40]
    ordinary += ["-" * 50, "A" * 44, "CustomerAccountNumberFactoryBuilder", "report_2026_quarter_3_final_version_2", "12345678901234567890"]
    ordinary += ["".join(prose(seed, 6).translate({48 + d: None for d in range(10)}).split()) for seed in range(300)]
    texts = [f"{prose(i, 20)} {word} {prose(i + 1, 9)}" for i, word in enumerate(keys + ordinary)]
    found = scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3))
    reported = {i for i, spans in found.items() if any(KINDS[s[1]] == "random" for s in spans)}
    assert len(reported & set(range(len(keys)))) >= 0.95 * len(keys)
    assert len(reported - set(range(len(keys)))) <= 0.02 * len(keys)
    for i in reported & set(range(len(keys))):
        start, _, end = found[i][-1]
        assert texts[i][start:end] == keys[i]


def test_numbers_by_format_do_not_depend_on_order(spark, workdir):
    texts = ["AKIA" + "X7" * 8, "0af9" * 6 + " token=abcdef", "token=abcdef secret=ghijkl passwd=mnopqr", "AKIA" + "Q" * 16 + " " + "12ab" * 6, None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    for row in document_secrets(spark, workdir).collect():
        spans = known(texts[row["doc_id"]] or "")
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [sum(s[1] == kind for s in spans) for kind in range(3)]
        listed = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()


def test_columns_and_rows_are_kept(spark):
    rows = [(None, "token=abcdef"), (None, "token=abcdef"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("secrets", F.lit("clash"))
    found = find_secrets(docs)
    assert found.columns == ["doc_id", "secrets", "secrets_"]
    assert sorted(len(r["secrets_"]) for r in found.collect()) == [0, 1, 1]
    assert find_secrets(docs.where("false")).count() == 0


def test_running_sums(spark):
    for n in (0, 1, 63, 64, 65, 5000):
        row = spark.range(1).select(running_sums(F.sequence(F.lit(1), F.lit(n)) if n else F.array().cast("array<bigint>")).alias("s")).first()
        assert row["s"] == [i * (i + 1) // 2 for i in range(1, n + 1)]
