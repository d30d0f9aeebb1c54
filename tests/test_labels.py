from pyspark.sql import functions as F

from ledgerlens.operators.labels import (
    attempt_numbering,
    dedupe_labels,
    label_transactions,
    read_pattern_blocks,
    typology_distribution,
)
from ledgerlens.operators.scan import Running, running_in_order
from ledgerlens.schemas import PATTERN_LINES_SCHEMA
from tests.helpers import line, raw_rows

# Five invented ledger lines, each written as its eleven comma-joined fields.
ROWS = [
    line(i, f"2026/02/0{i + 2} 10:00", "0001", f"S{i}", "2", f"T{i}", f"{i}.00", label="1") for i in range(5)
]
TEXT = [",".join(r[1:]) for r in ROWS]


def pattern_file(spark, partitions=1):
    lines = [
        TEXT[0],
        "BEGIN LAUNDERING ATTEMPT - FAN-OUT:  two receivers",
        TEXT[1] + "\r",
        "  " + TEXT[2],
        "END LAUNDERING ATTEMPT - FAN-OUT",
        "   ",
        TEXT[3],
        "BEGIN LAUNDERING ATTEMPT - CYCLE",
        TEXT[2],
        TEXT[4],
        "END LAUNDERING ATTEMPT - CYCLE",
    ]
    return spark.createDataFrame(list(enumerate(lines)), PATTERN_LINES_SCHEMA).repartition(partitions)


def test_blocks_number_attempts_and_carry_types(spark):
    for parts in (1, 4):
        got = {r["row_text"]: (r["pattern_type"], r["attempt_id"]) for r in read_pattern_blocks(pattern_file(spark, parts)).collect()}
        assert got == {
            TEXT[0]: (None, -1),
            TEXT[1]: ("FAN-OUT", 0),
            TEXT[2]: ("CYCLE", 1),
            TEXT[3]: (None, 0),
            TEXT[4]: ("CYCLE", 1),
        }
    numbered = {r["line_no"]: r for r in attempt_numbering(pattern_file(spark)).collect()}
    assert 5 not in numbered
    assert numbered[1]["kind"] == "begin" and numbered[1]["pattern_type"] == "FAN-OUT"
    assert numbered[4]["kind"] == "end" and numbered[4]["pattern_type"] is None
    times = {r["row_text"]: r["times_listed"] for r in dedupe_labels(attempt_numbering(pattern_file(spark))).collect()}
    assert times[TEXT[2]] == 2


def test_labels_only_go_to_illicit_lines(spark):
    ledger = raw_rows(
        spark,
        ROWS
        + [
            line(5, "2026/02/09 10:00", "0001", "X", "2", "Y", "9.00", label="1"),
            ROWS[1][:1] and (6,) + ROWS[1][1:11] + ("0",),
            (7,) + ROWS[4][1:5] + (None,) + ROWS[4][6:],
        ],
    )
    labelled = {r["line_no"]: (r["pattern_type"], r["attempt_id"]) for r in label_transactions(ledger, read_pattern_blocks(pattern_file(spark))).collect()}
    assert labelled[0] == (None, -1)
    assert labelled[1] == ("FAN-OUT", 0)
    assert labelled[3] == (None, 0)
    assert labelled[5] == ("UNSPECIFIED", -1)
    assert labelled[6] == ("NONE", -1)
    assert labelled[7] == ("UNSPECIFIED", -1)
    dist = {r["pattern_type"]: r["transfer_count"] for r in typology_distribution(label_transactions(ledger, read_pattern_blocks(pattern_file(spark)))).collect()}
    assert dist[None] == 2 and dist["UNSPECIFIED"] == 2


def test_running_aggregates_match_brute_force_across_blocks(spark):
    import random

    rng = random.Random(7)
    rows = [(i, rng.randint(0, 50), rng.random() < 0.3) for i in range(300)]
    df = spark.createDataFrame(rows, "n long, v long, flag boolean").repartition(5)
    out = running_in_order(
        df,
        "n",
        [
            Running("s", "sum", F.col("flag").cast("long")),
            Running("m", "max", F.col("v"), inclusive=False),
        ],
        block_lines=16,
    ).collect()
    got = {r["n"]: (r["s"], r["m"]) for r in out}
    total, best = 0, None
    for n, v, flag in rows:
        total += int(flag)
        assert got[n] == (total, best)
        best = v if best is None else max(best, v)
