"""Archives are an exact round trip, and each frame can be read on its own."""

from __future__ import annotations

import hashlib
import io
import struct
from pathlib import Path

import zstandard

from marquee.llm import warc_bundles as warc


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 5000)
    big, bigger = "é\r\n\r\n" * 300, "x" * 100_000
    rows = [(1, "http://a.example/\r\nX: 1", big), (2, None, big), (3, "u", "small"), (4, "u", "small"),
            (5, "u", None), (6, "u", ""), (7, "u", bigger), (9, "u", big), (9, "u", big), (None, "u", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as digest")
    folder = str(tmp_path / "out")
    index = warc.write_bundles(pages.repartition(2), folder)
    got = warc.read_records(index, folder).collect()
    assert len(got) == len(rows)
    html = {i: (h or "").encode() for i, _, h in rows}
    for r in got:
        assert (r.payload_bytes, r.payload_digest) == (len(html[r.page_id]), hashlib.sha1(html[r.page_id]).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 9) if r.page_id in (1, 2) else ("response", None))
        assert r.payload == (None if r.refers_to else html[r.page_id])
    for file in Path(folder).glob("*.zst"):
        data = file.read_bytes()
        count, _, magic = struct.unpack("<IBI", data[-9:])
        assert magic == warc.SEEK_END
        sizes = [struct.unpack_from("<II", data, len(data) - 9 - 8 * (count - k)) for k in range(count)]
        whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
        assert len(whole) == sum(plain for _, plain in sizes) and (not count or whole.startswith(b"WARC/1.1"))
    assert warc.read_records(warc.write_bundles(pages.where("false"), folder), folder).count() == 0
