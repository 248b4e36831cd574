"""Real CSV files, large ones split into blocks, against a plain scan for quotes."""

import os
import random

import pytest

from compare import diff
from sluice.plans import payment_files, payments
from sluice.sinks import tables as T
from sluice.sources.csv_inbox import csv_records, files_below

SUNDAY, MONDAY, TUESDAY = 1_704_614_400, 1_704_700_800, 1_704_787_200


def records_of(text: str) -> list[str]:
    """The records of a file: line breaks between quotes do not end one."""
    found, quoted = [""], False
    for c in text:
        quoted ^= c == '"'
        if c == "\n" and not quoted:
            found.append("")
        else:
            found[-1] += c
    return found if found[-1] or quoted else found[:-1]


def write(folder, name: str, text: str, seconds: int) -> None:
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    os.utime(path, (seconds, seconds))


@pytest.mark.parametrize("block", [64, 1000, 10**8])
def test_records_of_split_files(spark, tmp_path, block):
    draw = random.Random(block)
    parts = ['a', ',', '"x\ny"', '""', '"\n\n"', '\n', 'é', '"say ""hi""\n"', '\r\n', ' ' * 70]
    texts = {f"{i}/in box/f+{i}.csv": "".join(draw.choices(parts, k=draw.choice([0, 3, 400]))) for i in range(12)}
    for name, text in texts.items():
        write(tmp_path, name, text, MONDAY)
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        got = csv_records(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [(name, i, r) for name, text in texts.items() for i, r in enumerate(records_of(text), 1)]
    assert sorted(map(tuple, got)) == sorted(expected)
    files = {r.file: r for r in files_below(spark, str(tmp_path)).collect()}
    assert {name: r.bytes for name, r in files.items()} == {name: len(text.encode()) for name, text in texts.items()}
    assert {r.modified.timestamp() for r in files.values()} == {MONDAY}


def test_inbox_load(spark, tmp_path):
    inbox, root = tmp_path / "inbox", str(tmp_path / "out")
    write(inbox, "1/inbox/a/20240108/p.csv", 'id,Name\n1,"two\nlines, one ""record"""\n2,', MONDAY)
    write(inbox, "2/inbox/a/20240109/p.csv", " NAME\t,Id\nx y ,7\n,8", TUESDAY)
    write(inbox, "3/inbox/b/20240107/p.csv", 'id,name\n5,"a\n\nb"', SUNDAY)
    write(inbox, "4/p.csv", "", TUESDAY)
    write(inbox, "5/p.csv", "id, ID \n1,2", TUESDAY)
    write(inbox, "6/p.csv", "id,name", TUESDAY + 60)
    rows = {r.drop_id: r for r in payment_files.load_inbox(spark, str(inbox), root).collect()}
    assert {i: (r.outcome, r.records, r.weekday) for i, r in rows.items()} == {
        1: ("loaded", 2, 0), 2: ("loaded", 2, 1), 3: ("archived", 1, 6), 4: ("failed_empty", 0, 1),
        5: ("failed_collision", 0, 1), 6: ("skipped_empty", 0, 1)}
    assert rows[1].file_name == "inbox/a/20240108/p.csv" and rows[1].dropped_at.timestamp() == MONDAY
    assert {tuple(r) for r in T.read_current(spark, f"{root}/table").select("id", "name").collect()} == {("7", "x y "), ("8", "")}
    failures = dict(T.read_current(spark, f"{root}/failures").collect())
    assert set(failures) == {4, 5} and "'id'" in failures[5]
    archived = payment_files.csv_records(spark, f"{root}/archive").collect()
    assert {r.record for r in archived} == {"id,name", '5,"a\n\nb"'}


def test_every_loaded_drop_gets_types(spark, sf0001):
    lines, drops = payments.payment_lines(spark, sf0001), payments.payment_drops(spark, sf0001)
    types = {r.drop_id for r in payment_files.run_typed_load(spark, sf0001).collect()}
    loaded = payments.drop_outcomes(lines, drops).where("outcome = 'loaded'").select("drop_id").collect()
    assert diff([(i,) for i in types], map(tuple, loaded)) == ([], [])
