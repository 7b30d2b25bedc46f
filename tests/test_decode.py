"""Finding and decoding replay files: whatever is wrong with one file rejects that file alone."""

import pyarrow as pa
from pyspark.sql import types as T

from replaylens.sources.decode import decode_replays, decoded_files, find_replays, split_relations

KILLS = T.StructType().add("tick", T.LongType()).add("weapon", T.StringType()).add("more", T.StringType())


def decoder(content, properties):
    """Made up for the test: a file's text says which columns its kills have."""
    columns = content.decode().split()
    return "de_test", {"raw_kills": pa.table({c: [1, 2] if c == "tick" else ["a", "b"] for c in columns})}


def test_faults_stay_with_their_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("replaylens.sources.decode.REQUIRED", {"raw_kills": {"tick": "integer", "weapon": "text"}})
    files = {"cup-1/a.dem": b"tick weapon more", "cup-1/b.dem": b"tick weapon", "cup-2/c.dem": b"tick", "cup-2/_d.dem": b"\xff", "cup-2/e.dem": b"",
             "cup-2/f.txt": b"tick weapon", "g.dem": b"tick weapon"}
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    found = find_replays(spark, str(tmp_path))
    assert {r.demo_key: r.length for r in found.collect()} == {k: len(v) for k, v in files.items() if "/" in k and k.endswith(".dem")}
    decoded = decode_replays(found, decoder, {"raw_kills": KILLS}).cache()
    assert {r.demo_key: (r.map_name, r.decoder_error is None) for r in decoded_files(decoded).collect()} == {
        "cup-1/a.dem": ("de_test", True), "cup-1/b.dem": ("de_test", True), "cup-2/c.dem": (None, False), "cup-2/_d.dem": (None, False), "cup-2/e.dem": (None, False)}
    rows = sorted(map(tuple, split_relations(decoded, {"raw_kills": KILLS})["raw_kills"].collect()), key=str)
    assert rows == [("cup-1/a.dem", 0, 1, "a", "a"), ("cup-1/a.dem", 1, 2, "b", "b"), ("cup-1/b.dem", 0, 1, "a", None), ("cup-1/b.dem", 1, 2, "b", None)]
    assert find_replays(spark, str(tmp_path / "cup-1")).collect() == []
