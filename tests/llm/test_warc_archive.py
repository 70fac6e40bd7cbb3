"""Round trips through WARC files, with payloads made up to look like records."""

import hashlib

from demandtree.llm.warc_archive import archived_pages

FAKE = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


def expected(pages):
    out = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        first = min((p for p, _, h in pages if h == html and p is not None), default=None) if len(data) >= 100 else page_id
        again = page_id is not None and first != page_id
        out.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first if again else None))
    return sorted(out, key=str)


def run(spark, pages):
    frame = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, at int")
    return sorted(map(tuple, archived_pages(frame).collect()), key=str)


def test_round_trip(spark):
    pages = [(i, f"http://x.org/{i}", "<p>é\r\n\r\n" * (i % 40)) for i in range(300)]
    pages += [(300, None, None), (301, "a b\r\nc", ""), (302, "u", FAKE), (303, "u", FAKE * 50 + "WARC/1.0\r\n"), (304, "u", "WARC/1.0\r\n" * 3),
              (305, "u", "x" * 3_000_000), (None, "u", "y" * 200), (306, "u", "y" * 200), pages[7], pages[7]]
    assert run(spark, pages) == expected(pages)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert run(spark, pages[250:305]) == expected(pages[250:305])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_impossible_lengths_inside_payloads(spark):
    """Headers made up to overflow, to point at themselves or back, and to leap over the next records."""
    lengths = [9223372036854775807, 9223372036854775000, 10**30, -37, -38, -1000, 0, 150, 4000, "", "12x"]
    pages = [(i, "u", f"before WARC/1.0\r\nContent-Length: {n}\r\n\r\n" * (1 + i % 3)) for i, n in enumerate(lengths * 3)]
    assert run(spark, pages) == expected(pages)


def test_payload_that_reads_like_another_record(spark):
    import tempfile
    from demandtree.llm.warc_archive import read_archives, write_archives
    folder = tempfile.mkdtemp(prefix="demandtree-test-")
    first = spark.createDataFrame([(1, "u", "short")], "page_id long, url string, html string")
    write_archives(first, f"{folder}/first")
    record = spark.read.text(f"{folder}/first", wholetext=True).first().value
    both = first.union(spark.createDataFrame([(2, "u", record * 2)], first.schema)).coalesce(1)
    write_archives(both, f"{folder}/both")
    payloads = sorted(r.payload for r in read_archives(spark, f"{folder}/both").collect())
    assert payloads == sorted(["short", record * 2])


def test_no_pages(spark):
    assert run(spark, []) == []
