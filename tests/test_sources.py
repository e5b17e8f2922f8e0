"""Sources: a mail folder tree on disk, header CSV and plain split lines."""

from __future__ import annotations

import os

import pytest

from quarry.plans import mail
from quarry.sources.file_tree import read_file_tree
from quarry.sources.tables import read_csv_table, read_text_lines, split_lines

# Invented messages, made up for the test.
TREE = {
    "box-a/1.": "Date: Fri, 1 Feb 2002 10:00:00 -0800\nFrom: a@example.com\nTo: b@example.com\n\nhello\n",
    "box-a/10.": "Date: Sat, 2 Feb 2002 10:00:00 +0100\nFrom: a@example.com\nTo: c@example.com,\n\td@example.com\n\nhi\n",
    "box b+c%20/2.": "From: b@example.com\nDate: Sun, 3 Feb 2002 10:00:00 +0000\n\nno recipients\n",
}


def test_mail_tree_ingest(spark, scratch):
    for key, text in TREE.items():
        folder, name = key.split("/")
        os.makedirs(f"{scratch}/{folder}", exist_ok=True)
        with open(f"{scratch}/{folder}/{name}", "w", encoding="utf-8") as fh:
            fh.write(text)
    files = read_file_tree(spark, scratch)
    assert sorted(r.path for r in files.collect()) == sorted(TREE)
    msgs = {r.row_key: r for r in mail.message_table(files).collect()}
    assert set(msgs) == {"box-a/1.", "box-a/10."}
    assert msgs["box-a/10."].recipients == "c@example.com,d@example.com"
    assert msgs["box-a/1."].month == "2002-02"
    assert [r.reason for r in mail.rejects(files).collect()] == ["no_to"]


def write_files(root: str, files: dict[str, bytes]) -> None:
    for path, content in files.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "wb") as file:
            file.write(content)


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_every_file_of_a_tree_is_read(spark, scratch, scheme):
    names = ["_a", ".b", "c", "SUCCESS", "_SUCCESS", "é ü%20+.", "x=1"]
    files = {f"{folder}/{name}": f"{name}\r\nend\n".encode() for folder in ["_box", ".box", "box", "k=v"] for name in names}
    files |= {"box/empty": b"", "box/long": b"0123456789" * 1_000_000}
    write_files(scratch, files | {"beside": b"x", "box/inner/deeper": b"x"})
    got = {r.path: r.content.encode() for r in read_file_tree(spark, f"{scheme}{scratch}").collect()}
    assert got == files


def test_loading_a_folder_again_replaces_files(spark, scratch):
    tree, table = f"{scratch}/tree", f"{scratch}/table"
    write_files(tree, {"a/_1": b"old", "a/.2": b"same"})
    os.utime(f"{tree}/a/_1", (1_000_000_000, 1_000_000_000))
    mail.load_folder(spark, tree, table, 1)
    write_files(tree, {"a/_1": b"new", "b/3": b"added"})
    for batch in (2, 2, 3):
        mail.load_folder(spark, tree, table, batch)
        assert sorted((r.path, r.content) for r in mail.read_raw_mail(spark, table).collect()) == [
            ("a/.2", "same"), ("a/_1", "new"), ("b/3", "added")]


def test_csv_keeps_codes_as_text(spark, scratch):
    with open(f"{scratch}/t.csv", "w") as fh:
        fh.write('ID,IUCR,Block\n1,0110,"001XX N A, ST"\n2,031A,002XX S B AVE\n')
    df = read_csv_table(spark, f"{scratch}/t.csv", "ID long, IUCR string, Block string")
    assert [tuple(r) for r in df.orderBy("ID").collect()] == [(1, "0110", "001XX N A, ST"),
                                                             (2, "031A", "002XX S B AVE")]


def test_split_lines_drops_every_header(spark, scratch):
    with open(f"{scratch}/l.txt", "w") as fh:
        fh.write("a,b\n1,2\na,b\n3,\n")
    rows = [r.fields for r in split_lines(read_text_lines(spark, f"{scratch}/l.txt"), ",", "a,b").collect()]
    assert sorted(rows) == [["1", "2"], ["3", ""]]
