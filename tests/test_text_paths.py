"""Jobs from text paths to text, with made-up lines."""

import pytest
from tallyframe.sources.lines import read_text_lines

CUSTOMERS = ["1,Ann,10,female,1,5.0", "", "2,Zo\u00eb \u6f22,20,female,2,6.5\r", "bad", "3,Cy,30,male,2,7.0"]
PURCHASES = ["1,1,10.5,3,first", "2,1,x,3,bad amount", "3,2,4.0,2,second", "4,9,1.0,1,unknown buyer"]


def _write(folder, name, lines):
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes("".join(line + "\n" for line in lines).encode())


def test_byte_offsets_over_several_blocks(spark, tmp_path):
    lines = CUSTOMERS * 20
    _write(tmp_path / "in", "a.txt", lines)
    _write(tmp_path / "in", "b.txt", lines[::-1])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        got = {(r["file"], r["line_no"]): r["line"] for r in read_text_lines(spark, str(tmp_path / "in"), True).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == 2 * len(lines)
    for name in ("a.txt", "b.txt"):
        raw = (tmp_path / "in" / name).read_bytes()
        assert all(raw[at:].split(b"\n")[0].decode() == line for (file, at), line in got.items() if file == name)
