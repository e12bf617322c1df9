import os

import pytest
from flowtally.sources.ranges import list_files, read_encoded_lines, read_heads


@pytest.fixture()
def folder(tmp_path):
    return tmp_path / "odd name %20 é"


def test_head_of_a_huge_file_is_read_alone(spark, folder):
    folder.mkdir()
    # A sparse file: 3 GB long, of which only the head takes space.
    with open(folder / "huge", "wb") as file:
        file.write("héllo\n".encode("utf-16-be"))
        os.truncate(file.name, 3 << 30)
    (folder / "short").write_bytes(b"\x00a\xd8\x00")
    got = {r.path.rsplit("/", 1)[1]: (r.length, r.text) for r in read_heads(list_files(spark, str(folder.parent)), 12).collect()}
    assert got == {"huge": (3 << 30, "héllo\n"), "short": (4, "a�")}


@pytest.mark.parametrize("charset", ["UTF-8", "UTF-16BE", "UTF-16LE", "UTF-32BE"])
@pytest.mark.parametrize("block_bytes", [4, 8, 64, 1 << 20])
def test_lines_of_blocks_are_those_of_the_file(spark, folder, charset, block_bytes):
    folder.mkdir()
    # U+0100 before U+0A05 holds the bytes of a UTF-16BE newline across two characters.
    texts = {"a": "one\n\nĀਅ two\n" + "long " * 30 + "\nlast", "b": "\n", "c": "x", "d": "\n\n😀\n"}
    for name, text in texts.items():
        (folder / name).write_bytes(text.encode(charset.lower().replace("be", "-be").replace("le", "-le")))
    want = sorted((name, i, line) for name, text in texts.items()
                  for i, line in enumerate(text.removesuffix("\n").split("\n"), 1))
    rows = read_encoded_lines(spark, str(folder.parent), charset, block_bytes=block_bytes).collect()
    assert sorted((r.path.rsplit("/", 1)[1], r.line_no, r.value) for r in rows) == want
    plain = read_encoded_lines(spark, str(folder.parent), charset, numbered=False, block_bytes=block_bytes)
    assert plain.columns == ["path", "value"]
    assert sorted(r.value for r in plain.collect()) == sorted(line for _, _, line in want)
